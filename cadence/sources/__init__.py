"""Readers with declared schemas, loaders that clean and store the shop tables."""
