"""Event detection and statistics for temperature time series."""
