"""End-to-end jobs: stored model table, models, stacking, runs and backtests."""
