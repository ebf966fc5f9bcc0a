"""Data sources and sinks: Parquet, JDBC, feed files and the warehouse folder."""
