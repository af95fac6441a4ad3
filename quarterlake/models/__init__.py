"""Fitted models: trends, forecasts, factors, clusters, peers and revision risk."""
