"""Data quality checks for the three sources: rejected rows, status code audits, profiles and approximate metrics."""
