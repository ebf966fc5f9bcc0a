"""The nightly job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from itertools import chain, islice

from pyspark.sql import SparkSession

from cardsieve.plans.archive import draft_archive
from cardsieve.plans.bank_sync import draft_bank_sync
from cardsieve.plans.feed_loads import prepare_dates, publish_date
from cardsieve.plans.provisioning import stage_fact_repartition, open_warehouse
from cardsieve.plans.reporting import UNREPORTED, report_pending
from cardsieve.session import run_concurrently
from cardsieve.settings import Settings
from cardsieve.sources.warehouse import Warehouse
from cardsieve.tables import LOADED_FILES

# Progress marker holding the date of a run that has synced the bank tables but not finished.
OPEN_RUN = "open_run"

log = logging.getLogger(__name__)


def run_nightly(
    spark: SparkSession,
    settings: Settings,
    on_loaded: Callable[[date, int], None] | None = None,
) -> Warehouse:
    """Sync the bank's tables, load every pending business date, report fraud, archive the files.

    Each step publishes its tables together with its progress, so an interrupted run resumes from
    the stored state. Rerunning without new input leaves the histories, facts and report unchanged.
    After each business date is loaded, ``on_loaded`` is called with that date and the number of
    dates remaining.
    """
    warehouse = open_warehouse(spark, settings)
    resumed = warehouse.mark(OPEN_RUN) == str(settings.run_date)
    pending_loads = prepare_dates(warehouse, settings)
    # The feeds do not depend on the bank's tables, so their first pass is prepared concurrently.
    sync_writes, first_load, repartition_writes = run_concurrently(
        spark,
        [
            lambda: [] if resumed else draft_bank_sync(warehouse, settings),
            lambda: list(islice(pending_loads, 1)),
            lambda: stage_fact_repartition(warehouse),
        ],
    )
    warehouse.publish(
        *sync_writes, *repartition_writes, **{OPEN_RUN: str(settings.run_date)}
    )

    for prepared in chain(first_load, pending_loads):
        publish_date(warehouse, prepared)
        log.info(
            "loaded the files of %s; %d dates left", prepared.day, prepared.dates_left
        )
        if on_loaded and prepared.makes_batch:
            on_loaded(prepared.day, prepared.dates_left)
        if len(warehouse.mark(UNREPORTED, [])) >= settings.dates_per_pass:
            report_pending(warehouse, settings)
    report_pending(warehouse, settings)

    warehouse.publish(
        draft_archive(warehouse, warehouse.read(LOADED_FILES)), **{OPEN_RUN: None}
    )
    log.info("finished the run of %s", settings.run_date)
    return warehouse
