"""Current and historical reports on clients, accounts and cards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.operators.activity import Activity
from cardsieve.operators.history import (
    get_current_versions,
    merge_periods,
    get_versions_as_of,
)
from cardsieve.operators.skew import skew_join
from cardsieve.rules.directory import ReferenceData
from cardsieve.tables import VERSION_COLUMNS


def get_client_card_pairs(
    cards_df: DataFrame, reference_data: ReferenceData
) -> DataFrame:
    """Return each current client's raw card numbers, including those no longer on their accounts."""
    clients_df = (
        get_current_versions(reference_data.clients).select("client_id").distinct()
    )
    accounts_df = (
        get_current_versions(reference_data.accounts)
        .select("account_num", "client_id")
        .distinct()
    )
    client_accounts_df = skew_join(accounts_df, clients_df, ["client_id"], "left_semi")
    return (
        skew_join(cards_df, client_accounts_df, ["account_num"])
        .groupBy("client_id", "cards_num")
        .agg(expr("any(NOT deleted_flg) AS is_current"))
    )


def build_ownership_timeline(reference_data: ReferenceData) -> DataFrame:
    """Return the maximal contiguous ownership periods for each card, client and passport."""
    periods_df = merge_periods(
        reference_data.owners_over_time, ["card", "client_id", "passport"]
    )
    column_mapping = {"effective_from": "period_from", "effective_to": "period_to"}
    return periods_df.withColumnsRenamed(column_mapping)


def build_change_log(history_df: DataFrame, key_col: str) -> DataFrame:
    """Return the date, old value and new value of each column change between adjacent versions.

    Both sides are deduplicated before the join so that duplicate versions do not cause fan-out.
    Apart from unchanged values, every joined row becomes a change log entry.
    """
    tracked_cols = [
        name for name in history_df.columns if name not in (key_col, *VERSION_COLUMNS)
    ]
    stack_args = ", ".join(f"'{name}', string({name})" for name in tracked_cols)
    versions_df = history_df.where("effective_from < effective_to")

    def unpivot_versions(date_col: str, value_col: str) -> DataFrame:
        stack_expr = (
            f"stack({len(tracked_cols)}, {stack_args}) AS (column_name, {value_col})"
        )
        return versions_df.selectExpr(
            key_col, f"{date_col} AS change_date", stack_expr
        ).distinct()

    return skew_join(
        unpivot_versions("effective_to", "old_value"),
        unpivot_versions("effective_from", "new_value"),
        [key_col, "change_date", "column_name"],
    ).where("NOT old_value <=> new_value")


def summarize_portfolios(reference_data: ReferenceData, as_of_date: date) -> DataFrame:
    """Count each client's accounts, expired accounts and cards on ``as_of_date``."""
    accounts_df = (
        get_versions_as_of(reference_data.accounts, as_of_date)
        .groupBy("client_id", "account_num")
        .agg(expr(f"any(valid_to <= DATE '{as_of_date}') AS expired"))
    )
    account_counts_df = accounts_df.groupBy("client_id").agg(
        *exprs(
            "count(*) AS account_count", "count_if(expired) AS expired_account_count"
        )
    )
    card_counts_df = (
        skew_join(
            get_versions_as_of(reference_data.cards, as_of_date),
            accounts_df,
            ["account_num"],
        )
        .groupBy("client_id")
        .agg(expr("count(DISTINCT card) AS card_count"))
    )
    return (
        get_versions_as_of(reference_data.clients, as_of_date)
        .select("client_id")
        .distinct()
        .join(account_counts_df, "client_id", "left")
        .join(card_counts_df, "client_id", "left")
        .fillna(0)
    )


def find_expiring_cards(
    activity: Activity,
    reference_data: ReferenceData,
    as_of_date: date,
    notice_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find cards whose contract or passport expires within ``notice_period``, with usage stats."""
    expiring_df = (
        reference_data.current_owners.selectExpr(
            "card",
            "client_id",
            "stack(2, 'contract', valid_to, 'passport', passport_valid_to) AS (reason, expiry)",
        )
        .where(
            f"expiry >= DATE '{as_of_date}' AND expiry < DATE '{as_of_date + notice_period}'"
        )
        .groupBy("card", "client_id", "reason")
        .agg(expr("min(expiry) AS expires_on"))
    )
    usage_df = activity.rows.groupBy("card").agg(
        *exprs("count(*) AS transaction_count", "max(trans_date) AS last_used_at")
    )
    return skew_join(expiring_df, usage_df, ["card"], "left").fillna(
        {"transaction_count": 0}
    )
