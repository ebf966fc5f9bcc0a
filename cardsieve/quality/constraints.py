"""Validate sources against the warehouse's key, not-null and length constraints before a load.

Each check takes a mapping from table definition to source DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.session import union_all
from cardsieve.tables import Table

Sources = Mapping[Table, DataFrame]


def check_empty_sources(sources: Sources) -> DataFrame:
    """Report whether each source is empty. Each scan stops at the first row."""
    return union_all(
        df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"'{table.name}' AS table_name", f"{df.isEmpty()} AS is_empty"
        )
        for table, df in sources.items()
    )


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate keys (per file for feeds), with their total and distinct row counts."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        [key] = table.key
        path_sql = "source_path" if "source_path" in df.columns else "''"
        variants = df.where(f"{key} IS NOT NULL").groupBy(*df.columns).count()
        return variants.groupBy(
            *exprs(
                f"'{table.name}' AS table_name",
                f"{path_sql} AS source_path",
                f"{key} AS key_value",
            )
        ).agg(*exprs("sum(count) AS row_count", "count(*) AS variant_count"))

    results = (check_table(table, df) for table, df in sources.items() if table.key)
    return union_all(results).where("row_count > 1")


def count_nulls(sources: Sources) -> DataFrame:
    """Count the nulls in each key or required column."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        check_exprs = (
            f"struct('{name}' AS column_name, count(*) AS row_count, "
            f"count_if({name} IS NULL) AS null_count)"
            for name in (*table.key, *table.not_null)
        )
        return _aggregate_checks(table, df, ", ".join(check_exprs))

    results = (
        check_table(table, df)
        for table, df in sources.items()
        if table.key or table.not_null
    )
    return union_all(results).selectExpr("*", "null_count = 0 AS passed")


def check_text_lengths(sources: Sources) -> DataFrame:
    """Count the values that exceed each column's length limit, ignoring trailing spaces."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        check_exprs = (
            f"struct('{name}' AS column_name, {limit} AS char_limit, "
            f"count_if(length(rtrim({name})) > {limit}) AS too_long_count, "
            f"max(length(rtrim({name}))) AS max_length)"
            for name, limit in table.limits.items()
        )
        return _aggregate_checks(table, df, ", ".join(check_exprs))

    return union_all(
        check_table(table, df) for table, df in sources.items() if table.limits
    )


def _aggregate_checks(table: Table, df: DataFrame, checks_sql: str) -> DataFrame:
    """Evaluate all of a table's check expressions in a single scan."""
    results_df = df.agg(expr(f"array({checks_sql}) AS findings"))
    return results_df.selectExpr(f"'{table.name}' AS table_name", "inline(findings)")
