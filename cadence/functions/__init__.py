"""Column expressions for calendars and scoring rules."""
