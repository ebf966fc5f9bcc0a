"""Audit and reconcile transaction feed loads.

``feed_df`` holds the raw rows of the files selected for loading, with their ``business_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.amounts import (
    MONEY_TYPE,
    amount_status,
    clean_amount,
    sum_amounts,
)
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import parse_timestamp
from cardsieve.operators.facts import IdRangeFilter
from cardsieve.operators.screening import validate_rows, settle_keys
from cardsieve.operators.skew import skew_join
from cardsieve.settings import TRANSACTION_FILES, Feed
from cardsieve.tables import TRANSACTION_COLUMNS


def parse_amounts_with_status(feed_df: DataFrame) -> DataFrame:
    """Add the ``cleaned`` amount string, the parsed ``amt`` and the parse ``status``."""
    return (
        feed_df.withColumn("cleaned", clean_amount("amount"))
        .selectExpr("*", f"try_cast(cleaned AS {MONEY_TYPE}) AS amt")
        .withColumn("status", amount_status("cleaned", "amt"))
    )


def audit_load(
    feed_df: DataFrame, fact_df: DataFrame, feed: Feed = TRANSACTION_FILES
) -> DataFrame:
    """Count the invalid, conflicting, duplicate, previously loaded and added rows per file."""
    validated_df = validate_rows(feed_df, feed.source, feed.clean)
    resolved_keys = settle_keys(
        validated_df, feed.source, ["business_date", "source_path"]
    )
    existing_keys = _prune_fact_by_feed_ids(fact_df, validated_df).selectExpr(
        "trans_id AS key_value", "true AS in_fact"
    )
    # Each id now has at most one row per file, which bounds both the join and the window size.
    first_date_sql = (
        "min(IF(accepted, business_date, NULL)) OVER (PARTITION BY key_value)"
    )
    return (
        resolved_keys.join(existing_keys, "key_value", "left")
        .selectExpr(
            "*",
            f"accepted AND in_fact IS NULL AND business_date = {first_date_sql} AS added",
        )
        .groupBy(expr("business_date AS file_date"), "source_path")
        .agg(
            *exprs(
                "sum(valid_rows + invalid_rows) AS rows_read",
                "sum(invalid_rows) AS invalid_rows",
                "sum(IF(conflict, valid_rows, 0)) AS conflict_rows",
                "sum(IF(accepted, valid_rows - 1, 0)) AS repeat_rows",
                "count_if(accepted AND NOT added) AS known_rows",
                "count_if(added) AS added_rows",
            ),
            sum_amounts("record.amount", "added").alias("added_amt"),
        )
    )


def reconcile(
    feed_df: DataFrame, fact_df: DataFrame, feed: Feed = TRANSACTION_FILES
) -> DataFrame:
    """Find valid feed rows that differ from the fact row with the same id, listing changed columns."""
    compare_cols = [name for name in TRANSACTION_COLUMNS if name != "trans_id"]
    validated_df = validate_rows(feed_df, feed.source, feed.clean)
    incoming_df = (
        validated_df.where("reason IS NULL")
        .selectExpr("record.*", "business_date AS file_date")
        .withColumnsRenamed(dict(feed.mapping))
    )
    pruned_df = _prune_fact_by_feed_ids(fact_df, validated_df)
    loaded_df = pruned_df.selectExpr(
        "trans_id", f"struct({', '.join(compare_cols)}) AS loaded"
    )
    diff_sql = ", ".join(
        f"IF({name} <=> loaded.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        skew_join(incoming_df, loaded_df, ["trans_id"])
        .selectExpr(
            "trans_id",
            "file_date",
            f"concat_ws(',', {diff_sql}) AS changed_columns",
            "loaded.amt AS fact_amt",
            "amt AS feed_amt",
        )
        .where("changed_columns <> ''")
        .distinct()
    )


def summarize_lateness(feed_df: DataFrame) -> DataFrame:
    """Count late, on-time and early rows by file date and transaction date.

    Late-arriving rows fall before the watermark, so the nightly rules never evaluate them.
    """
    event_date = parse_timestamp("transaction_date").cast("date").alias("event_date")
    return (
        feed_df.groupBy(expr("business_date AS file_date"), event_date)
        .agg(
            *exprs(
                "count(*) AS row_count", "count(DISTINCT transaction_id) AS id_count"
            )
        )
        .where("event_date IS NOT NULL")
        .selectExpr(
            "file_date",
            "event_date",
            "datediff(file_date, event_date) AS days_late",
            """CASE WHEN file_date > event_date THEN 'late'
                    WHEN file_date < event_date THEN 'early'
                    ELSE 'on_time' END AS timing""",
            "row_count",
            "id_count",
        )
    )


def _prune_fact_by_feed_ids(fact_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    return IdRangeFilter(validated_df.select("record.transaction_id")).narrow(
        fact_df, "trans_id"
    )
