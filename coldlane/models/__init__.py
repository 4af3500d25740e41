"""Models fitted to sensor readings: trends, forecasts, classifiers and outlier scores."""
