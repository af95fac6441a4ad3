"""Data quality checks and reports for the input data."""
