"""Mark feed files as processed.

Files are never moved or deleted here. The warehouse records each processed file with its backup
path; moving the file there is left to the owner of the landing directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.paths import backup_path
from cardsieve.operators.skew import skew_join
from cardsieve.session import run_concurrently, materialize
from cardsieve.settings import FEEDS, Feed
from cardsieve.sources.feeds import FILE_IDENTITY, filter_landing_files
from cardsieve.sources.warehouse import StagedWrite, Warehouse
from cardsieve.tables import ARCHIVE_LOG, ARCHIVED_FILES


def find_unarchived_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the unarchived ``files`` that have a business date, with their backup paths."""
    dated_files = files.where("business_date IS NOT NULL")
    archived = warehouse.read(ARCHIVED_FILES).select(*FILE_IDENTITY)
    pending = skew_join(
        dated_files, archived, FILE_IDENTITY, "left_anti", nulls_equal=True
    )
    return pending.withColumn("archive_path", backup_path("office", "file_path"))


def draft_archive(warehouse: Warehouse, files: DataFrame) -> StagedWrite:
    """Stage archive records for the ``files`` that are not archived yet."""
    return warehouse.draft(ARCHIVED_FILES, find_unarchived_files(warehouse, files))


def archive_deliveries(
    warehouse: Warehouse, landing: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Archive the pending files in the ``landing`` table and return their archive log entries.

    ``state`` compares a file with its existing backup: ``new`` if there is none, otherwise ``same``
    or ``changed``. When files share a backup path, ``is_kept`` is true for the greatest file path.
    Contents are compared by SHA-256 digest to avoid shuffling file bytes.
    """
    metadata_exprs = [
        "sha2(file_bytes, 256) AS digest",
        "length(file_bytes) AS size_bytes",
    ]
    files = filter_landing_files(landing, feeds).selectExpr(
        "* EXCEPT (file_bytes)", *metadata_exprs
    )
    pending = materialize(find_unarchived_files(warehouse, files))
    backups = landing.where("file_path LIKE '%.backup'").selectExpr(
        "file_path AS archive_path", "sha2(file_bytes, 256) AS backup_digest"
    )
    retained_paths = pending.groupBy("archive_path").agg(
        expr("max(file_path) AS keeper")
    )
    log = skew_join(
        pending, retained_paths.join(backups, "archive_path", "left"), ["archive_path"]
    )
    log = log.selectExpr(
        "*",
        """CASE WHEN backup_digest IS NULL THEN 'new'
                WHEN backup_digest = digest THEN 'same'
                ELSE 'changed' END AS state""",
        "file_path = keeper AS is_kept",
    )
    log_write, archive_write = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.draft(ARCHIVE_LOG, log),
            lambda: warehouse.draft(ARCHIVED_FILES, pending),
        ],
    )
    warehouse.publish(log_write, archive_write)
    return warehouse.preview(log_write)
