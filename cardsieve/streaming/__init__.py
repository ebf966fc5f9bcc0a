"""Structured Streaming ingestion and alerting that handle out-of-order and arbitrarily late data."""
