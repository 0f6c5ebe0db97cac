"""Spark ML models trained on the feeds, each evaluated on held-out data."""
