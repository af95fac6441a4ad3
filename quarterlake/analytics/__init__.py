"""Descriptive statistics and time-series reports over the cleaned observations."""
