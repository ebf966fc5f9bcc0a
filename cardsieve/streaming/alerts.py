"""Streaming fraud rules. Transaction ids must be unique and the dimension histories static.

The final alerts are the same for any order and batching of the rows.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsieve.functions.amounts import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_amounts
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import micros
from cardsieve.operators.activity import Activity
from cardsieve.operators.chains import ChainRule, find_chain_members
from cardsieve.operators.proximity import Visits, find_cross_city_visits
from cardsieve.operators.skew import Lookup, skew_join
from cardsieve.plans.upkeep import draft_upsert
from cardsieve.rules.directory import ReferenceData
from cardsieve.rules.visits import build_current_lookups
from cardsieve.session import run_concurrently
from cardsieve.settings import Thresholds
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.streaming.jobs import StreamJob, AffectedTimeBuckets
from cardsieve.tables import Table


def _daily_partitioned_table(
    name: str, time: str = "event_dt", **columns: str
) -> Table:
    return Table(
        name,
        {**columns, "event_date": "date"},
        partition_by=("event_date",),
        computed={"event_date": f"CAST({time} AS DATE)"},
    )


_TIMESTAMP_TYPE = "timestamp_ntz"
_ATTEMPT_COLUMNS = {
    "trans_id": "string",
    "card": "string",
    "event_dt": _TIMESTAMP_TYPE,
    "amt": MONEY_TYPE,
    "oper_result": "string",
}
_BLACKLIST_COLUMNS = {"passport": "string", "entry_date": "date"}

CONTRACT_ALERTS = Table(
    "alerts_invalid_contract",
    {
        "trans_id": "string",
        "account_num": "string",
        "client_id": "string",
        "event_dt": _TIMESTAMP_TYPE,
        "amt": MONEY_TYPE,
        "valid_to": "date",
    },
)
PASSPORT_ALERTS = Table(
    "alerts_blocked_passport",
    {"trans_id": "string", **_BLACKLIST_COLUMNS, "event_dt": _TIMESTAMP_TYPE},
)
CITY_ALERTS = _daily_partitioned_table(
    "alerts_two_cities", trans_id="string", passport="string", event_dt=_TIMESTAMP_TYPE
)
GUESSING_ALERTS = _daily_partitioned_table("alerts_amount_guessing", **_ATTEMPT_COLUMNS)
WINDOW_COUNTS = _daily_partitioned_table(
    "terminal_windows",
    time="window_start",
    terminal="string",
    window_start=_TIMESTAMP_TYPE,
    transaction_count="bigint",
    reject_count="bigint",
    rejected_amt=MONEY_TOTAL_TYPE,
)

# State tables persisted across micro-batches.
SEEN_BLACKLIST_ENTRIES = Table("stream_listings", _BLACKLIST_COLUMNS)
SEEN_BANS = Table(
    "stream_bans", {"card": "string", **_BLACKLIST_COLUMNS, "banned_from": "date"}
)
SEEN_CARD_USES = _daily_partitioned_table("stream_card_uses", **_ATTEMPT_COLUMNS)
SEEN_ATTEMPTS = _daily_partitioned_table("stream_attempts", **_ATTEMPT_COLUMNS)
SEEN_VISITS = _daily_partitioned_table(
    "stream_visits",
    trans_id="string",
    passport="string",
    city="string",
    event_dt=_TIMESTAMP_TYPE,
    micros="bigint",
)


def invalid_contracts(
    warehouse: Warehouse, transactions: DataFrame, reference_data: ReferenceData
) -> StreamJob:
    """Alert on transactions under an expired contract, once per transaction, account and client."""
    per_contract = reference_data.current_owners.groupBy(
        "card", "account_num", "client_id"
    )
    expiry_dates = per_contract.agg(expr("min(valid_to) AS valid_to")).where(
        "valid_to IS NOT NULL"
    )
    contracts = Lookup.of(expiry_dates, "card")

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        activity = Activity(batch)
        alerts = contracts.attach(activity.rows, activity.hot_cards).where(
            "valid_to <= trans_date"
        )
        return [
            warehouse.draft(
                CONTRACT_ALERTS, alerts.withColumnRenamed("trans_date", "event_dt")
            )
        ]

    return StreamJob("invalid_contracts", warehouse, transactions, process_batch)


def blocked_passports(
    warehouse: Warehouse,
    transactions: DataFrame,
    blacklist: DataFrame,
    reference_data: ReferenceData,
) -> StreamJob:
    """Alert once per transaction and blacklist entry for the card owner's passport.

    New transactions are joined with all entries, and new entries with earlier transactions, so each
    pair is matched exactly once regardless of arrival order. An entry is joined with the owners once
    and stored as card bans. For new bans, only partitions from the earliest start date on are read.
    """
    owners = reference_data.owners.rows

    def find_alerts(card_uses: DataFrame, bans: Lookup) -> DataFrame:
        activity = _to_activity(card_uses)
        alerts = bans.attach(activity.rows, activity.hot_cards).where(
            "banned_from <= trans_date"
        )
        return alerts.selectExpr(
            "trans_id", *_BLACKLIST_COLUMNS, "trans_date AS event_dt"
        )

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        seen_entries = warehouse.read(SEEN_BLACKLIST_ENTRIES)
        new_entries = (
            batch.select(*_BLACKLIST_COLUMNS)
            .dropna()
            .distinct()
            .join(seen_entries, list(_BLACKLIST_COLUMNS), "anti")
        )
        staged_uses, staged_entries = run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.draft, SEEN_CARD_USES, _to_attempts(batch)),
                partial(warehouse.draft, SEEN_BLACKLIST_ENTRIES, new_entries),
            ],
        )
        staged_bans = StagedWrite(SEEN_BANS)
        if not warehouse.preview(staged_entries).isEmpty():
            banned_cards = (
                skew_join(owners, warehouse.preview(staged_entries), ["passport"])
                .groupBy("card", *_BLACKLIST_COLUMNS)
                .agg(expr("min(least(entry_date, passport_valid_to)) AS banned_from"))
            )
            staged_bans = warehouse.draft(SEEN_BANS, banned_cards)
        new_bans = warehouse.preview(staged_bans)
        bans = Lookup.of_stored(warehouse.read(SEEN_BANS).unionByName(new_bans), "card")
        alerts = find_alerts(warehouse.preview(staged_uses), bans)
        [(earliest_ban,)] = new_bans.selectExpr("string(min(banned_from))").collect()
        stored_days = warehouse.published(SEEN_CARD_USES).values("event_date")
        if affected_days := [
            day for day in stored_days if earliest_ban and day >= earliest_ban
        ]:
            stored_uses = warehouse.read_partitions(
                SEEN_CARD_USES, event_date=affected_days
            )
            alerts = alerts.unionByName(
                find_alerts(stored_uses, bans.narrowed(new_bans))
            )
        return [
            staged_uses,
            staged_entries,
            staged_bans,
            warehouse.draft(PASSPORT_ALERTS, alerts),
        ]

    combined_stream = transactions.unionByName(
        blacklist.select(*_BLACKLIST_COLUMNS), allowMissingColumns=True
    )
    return StreamJob("blocked_passports", warehouse, combined_stream, process_batch)


def two_cities(
    warehouse: Warehouse,
    transactions: DataFrame,
    reference_data: ReferenceData,
    max_gap: timedelta = Thresholds.city_limit,
) -> StreamJob:
    """Alert once per transaction and passport with a visit to another city within ``max_gap``.

    New visits are compared with stored visits close in time, and both sides of a match are flagged.
    """
    passports, cities = build_current_lookups(warehouse.spark, reference_data)

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        activity = Activity(batch)
        with_city = cities.attach(activity.timeline, activity.hot_terminals)
        visits = passports.attach(with_city, activity.hot_cards)
        staged_visits = warehouse.draft(
            SEEN_VISITS, visits.withColumnRenamed("trans_date", "event_dt")
        )
        new_visits = warehouse.preview(staged_visits)
        buckets = AffectedTimeBuckets(
            warehouse, new_visits, "passport", max_gap, radius=1
        )
        candidates = new_visits.unionByName(
            buckets.within(SEEN_VISITS).drop("distance")
        )
        existing_alerts = buckets.on_its_days(CITY_ALERTS)
        new_alerts = (
            find_cross_city_visits(Visits.split(candidates), max_gap)
            .select("trans_id", "passport", "event_dt")
            .distinct()
            .join(existing_alerts, ["trans_id", "passport", "event_dt"], "left_anti")
        )
        return [staged_visits, warehouse.draft(CITY_ALERTS, new_alerts)]

    return StreamJob("two_cities", warehouse, transactions, process_batch)


def amount_guessing(
    warehouse: Warehouse, transactions: DataFrame, rule: ChainRule = ChainRule()
) -> StreamJob:
    """Maintain one alert per flagged transaction; late rows can add or retract alerts.

    Whether a transaction is flagged depends only on its card's rows within one ``rule.span`` of it,
    so alerts within one span of a new row are recomputed from the rows within two spans.
    """

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        staged_attempts = warehouse.draft(SEEN_ATTEMPTS, _to_attempts(batch))
        new_attempts = warehouse.preview(staged_attempts).selectExpr(
            "*", "0 AS distance"
        )
        buckets = AffectedTimeBuckets(
            warehouse, new_attempts, "card", rule.span, radius=2
        )
        attempts = new_attempts.unionByName(buckets.within(SEEN_ATTEMPTS))
        flagged = find_chain_members(_to_activity(attempts), rule).where(
            "flagged AND distance <= 1"
        )
        flagged = flagged.withColumnRenamed("trans_date", "event_dt")
        affected_alerts = buckets.within(GUESSING_ALERTS).where("distance <= 1")
        stale_ids = affected_alerts.select("trans_id")
        return [
            staged_attempts,
            draft_upsert(
                warehouse, GUESSING_ALERTS, flagged, stale_ids, search=affected_alerts
            ),
        ]

    return StreamJob("amount_guessing", warehouse, transactions, process_batch)


def count_terminal_windows(
    warehouse: Warehouse,
    transactions: DataFrame,
    window_duration: timedelta = timedelta(minutes=20),
    slide_duration: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Count each terminal's transactions and rejects per sliding window.

    Each micro-batch appends partial counts to :data:`WINDOW_COUNTS`. They are summed during
    compaction and by :func:`window_totals`, which must be used when reading the table.
    """
    window = F.window(
        "trans_date",
        *(
            f"{micros(duration)} microseconds"
            for duration in (window_duration, slide_duration)
        ),
    )

    def process_batch(batch: DataFrame) -> list[StagedWrite]:
        counts = (
            Activity(batch)
            .rows.where("terminal IS NOT NULL")
            .groupBy("terminal", window.start.alias("window_start"))
            .agg(
                *exprs(
                    "count(*) AS transaction_count",
                    "count_if(rejected) AS reject_count",
                ),
                sum_amounts("amt", "rejected").alias("rejected_amt"),
            )
        )
        return [warehouse.draft(WINDOW_COUNTS, counts)]

    return StreamJob(
        "terminal_windows",
        warehouse,
        transactions,
        process_batch,
        combine=window_totals,
    )


def window_totals(counts: DataFrame) -> DataFrame:
    """Sum the partial counts in :data:`WINDOW_COUNTS` into one row per terminal and window."""
    metric_columns = ("transaction_count", "reject_count", "rejected_amt")
    by_window = counts.groupBy("terminal", "window_start", "event_date")
    return by_window.agg(*exprs(*(f"sum({name}) AS {name}" for name in metric_columns)))


def find_reject_bursts(
    counts: DataFrame, min_rejects: int = 3, min_reject_rate: float = 0.5
) -> DataFrame:
    """Return the :data:`WINDOW_COUNTS` windows that meet the reject count and rate thresholds."""
    return window_totals(counts).where(
        f"reject_count >= {min_rejects} AND reject_count >= {min_reject_rate} * transaction_count"
    )


def _to_attempts(transactions: DataFrame) -> DataFrame:
    return Activity(transactions).timeline.withColumnRenamed("trans_date", "event_dt")


def _to_activity(attempts: DataFrame) -> Activity:
    return Activity(
        attempts.withColumnsRenamed({"card": "card_num", "event_dt": "trans_date"})
    )
