"""Audit the offices' feed file deliveries and their load results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.session import union_all
from cardsieve.settings import FEEDS, Feed
from cardsieve.sources.feeds import filter_landing_files
from cardsieve.sources.warehouse import Warehouse
from cardsieve.tables import LOADED_FILES, TRANSACTIONS, Table


def build_delivery_calendar(
    files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the file count and the file selected for loading per office, delivered date and feed.

    Only the paths are read. ``load_order`` numbers each office's dates from 1.
    """
    feed_stats_sql = ", ".join(
        f"""struct('{feed.name}' AS feed,
                   count_if(feed = '{feed.name}') AS file_count,
                   max(IF(feed = '{feed.name}', file_path, NULL)) AS chosen_path)"""
        for feed in feeds
    )
    load_order = (
        "row_number() OVER (PARTITION BY office ORDER BY business_date) AS load_order"
    )
    return (
        filter_landing_files(files.select("file_path"), feeds)
        .where("business_date IS NOT NULL")
        .groupBy("office", "business_date")
        .agg(expr(f"array({feed_stats_sql}) AS feeds"))
        .selectExpr("*", load_order)
        .selectExpr("office", "business_date", "inline(feeds)", "load_order")
    )


def summarize_loads(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS, after: int = 0
) -> DataFrame:
    """Summarize the loads since warehouse version ``after`` by business date and feed.

    ``rows_added`` counts new fact rows. ``rows_unexamined`` counts added transactions whose
    timestamp is null or before their file's date, which the rules' watermark filter excludes.
    """

    def select_metrics(feed: Feed, table: Table, *metric_exprs: str) -> DataFrame:
        df = warehouse.read(table, after=after).where("business_date IS NOT NULL")
        return df.selectExpr("business_date", f"'{feed.name}' AS feed", *metric_exprs)

    statuses = ("staged", "superseded", "unreadable")
    file_metrics = warehouse.read(LOADED_FILES, after=after).selectExpr(
        "business_date",
        "feed",
        *(f"int(status = '{status}') AS files_{status}" for status in statuses),
        "row_count AS rows_read",
    )
    dfs = [
        file_metrics,
        *(
            select_metrics(feed, feed.quarantine, "1 AS rows_rejected")
            for feed in feeds
        ),
    ]
    for feed in feeds:
        if "business_date" in feed.target.columns:
            late_sql = (
                "IF(trans_date >= business_date, 0, 1)"
                if feed.target is TRANSACTIONS
                else "0"
            )
            metric_exprs = ["1 AS rows_added", f"{late_sql} AS rows_unexamined"]
            dfs.append(select_metrics(feed, feed.target, *metric_exprs))
    metrics_df = union_all(dfs, fill_missing=True)
    totals = exprs(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics_df.columns[2:])
    )
    return (
        metrics_df.groupBy("business_date", "feed")
        .agg(*totals)
        .orderBy("business_date", "feed")
    )
