"""A card-fraud warehouse on Spark: feed ingestion, SCD Type 2 tables, fraud rules and analytics."""

__version__ = "0.1.0"
