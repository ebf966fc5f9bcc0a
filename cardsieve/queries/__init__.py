"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is read-only and holds the warehouse tables, bank extracts and pending feeds, each as
``<table>.parquet``. A query that runs a job creates an isolated warehouse under
``spark.checkpoint.dir`` and returns the job's output. Its keyword arguments override fields
of :class:`cardsieve.settings.Settings`; pass ``warehouse=...`` to resume in an existing warehouse.

Most modules have a ``*_sql`` counterpart with a reference implementation in plain DuckDB SQL, which
uses self-joins and recursion and is not optimized for performance. The tests compare the two.
"""
