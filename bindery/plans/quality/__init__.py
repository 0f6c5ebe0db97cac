"""Data quality checks that run across all feeds."""
