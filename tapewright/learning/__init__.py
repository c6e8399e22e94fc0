"""Models fitted to the market data: forecasts, classifiers, clusters, factors and anomaly scores."""
