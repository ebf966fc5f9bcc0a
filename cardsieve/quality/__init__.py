"""Data quality checks for sources, loads and history tables."""
