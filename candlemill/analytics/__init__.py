"""Market analytics over cleaned silver-layer bars, with one row per symbol and day."""
