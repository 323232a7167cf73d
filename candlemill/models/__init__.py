"""Models fitted to clean bars: forecasts, segments, regimes and anomaly scores."""
