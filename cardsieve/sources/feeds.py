"""Discover daily feed files, select the ones to load, and read their rows.

A file's ``status`` is the first that applies:

``ignored``     its base name matches no feed pattern
``bad_date``    its name does not contain a valid date
``superseded``  a lexicographically greater path, new or known, has the same office, feed and date;
                or the file is a full snapshot that arrives after a later one has been applied
``unreadable``  it is corrupt or is missing the feed's columns
``staged``      its rows are loaded

A delivery is identified by its path and content digest, and is ingested only once. Modification
time only determines whether a file needs hashing, so touching or restoring it has no effect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    when,
)

from cardsieve.functions.paths import (
    parse_filename_date,
    is_in_drop_folder,
    name_matches,
    extract_office,
)
from cardsieve.functions.sql import exprs
from cardsieve.functions.times import (
    date_array_sql,
    is_in_dates,
    parse_date,
    micros_to_timestamp,
)
from cardsieve.operators.skew import skew_join
from cardsieve.session import (
    resolve_hadoop_path,
    list_input_files,
    materialize,
    read_files,
    union_all,
)
from cardsieve.settings import FEEDS, Feed, Settings
from cardsieve.sources.delimited import read_text_files, read_text_lines
from cardsieve.sources.relational import ParquetSource
from cardsieve.sources.workbooks import read_workbooks
from cardsieve.tables import LANDING_FILES

# Files are deduplicated by slot. The selected file occupies its slot even if it is unreadable.
SLOT_KEY = ["business_date", "feed", "office"]
HOLDS_SLOT = "status IN ('staged', 'unreadable')"

FILE_IDENTITY = ["file_path", "digest", "feed"]
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def identify_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add ``feed`` and ``business_date``, parsed from the base name of ``file_path`` or null."""
    feed_cols = [
        when(name_matches("file_path", feed.pattern), feed.name) for feed in feeds
    ]
    date_cols = [parse_filename_date("file_path", feed.pattern) for feed in feeds]
    return files.withColumns(
        {"feed": coalesce(*feed_cols), "business_date": coalesce(*date_cols)}
    )


def filter_landing_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the files under ``<office>/data/``, with their office, feed and business date."""
    landing_files = files.where(is_in_drop_folder("file_path")).withColumn(
        "office", extract_office("file_path")
    )
    return identify_files(landing_files, feeds)


def select_pending_files(
    listing: DataFrame, known_files: DataFrame, applied: Mapping[str, date]
) -> DataFrame:
    """Return listed deliveries not in ``known_files``, with their status assuming they are readable.

    A known file keeps its slot if the new path sorts before its own. ``applied`` maps feed names
    to cutoff dates; files dated before their feed's cutoff are superseded.
    """
    pending = skew_join(
        listing, known_files.select(*FILE_IDENTITY), FILE_IDENTITY, "left_anti", True
    )
    candidates = (
        df.select(*SLOT_KEY, "file_path")
        for df in (pending, known_files.where(HOLDS_SLOT))
    )
    max_paths = (
        union_all(candidates).groupBy(*SLOT_KEY).agg(expr("max(file_path) AS winner"))
    )
    stale_predicates = (
        f"feed = '{feed}' AND business_date < DATE '{cutoff}'"
        for feed, cutoff in applied.items()
    )
    return skew_join(pending, max_paths, SLOT_KEY, nulls_equal=True).selectExpr(
        *listing.columns,
        f"""CASE WHEN feed IS NULL THEN 'ignored'
                 WHEN business_date IS NULL THEN 'bad_date'
                 WHEN {" OR ".join(["file_path < winner", *stale_predicates])} THEN 'superseded'
                 ELSE 'staged' END AS status""",
    )


def select_latest_file_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed table's rows from the maximum source path of each ``business_date``."""
    max_paths = (
        df.select("source_path")
        .distinct()
        .groupBy(
            parse_filename_date("source_path", feed.pattern).alias("business_date")
        )
        .agg(expr("max(source_path) AS file_path"))
    )
    # Null out undated paths: a filter would be pushed down and run the regex on every feed row.
    dated_path_expr = "IF(business_date IS NULL, NULL, file_path) AS source_path"
    # At most one file is selected per calendar day, which bounds the broadcast size.
    return df.join(
        broadcast(max_paths.selectExpr(dated_path_expr, "business_date")), "source_path"
    )


def read_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's files, given as ``file_path`` and ``file_bytes``, into records."""
    reader = read_text_files if feed.file_format == "text" else read_workbooks
    return _with_feed_metadata(reader(files, feed), feed)


def extract_feed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Expand a feed's valid records into named columns, with source path and business date."""
    column_types = feed.source.columns
    df = records.where(f"feed = '{feed.name}' AND reason IS NULL").selectExpr(
        "file_path AS source_path",
        "business_date",
        *(f"fields[{i}] AS {name}" for i, name in enumerate(column_types)),
    )
    return df.withColumns(
        {
            name: parse_date(name)
            for name in column_types
            if column_types[name] == "date"
        }
    )


def extract_read_errors(records: DataFrame) -> DataFrame:
    """Return the error records for malformed lines and unreadable files."""
    return records.where("reason IS NOT NULL").drop("fields")


class Delivery(ABC):
    """A batch of pending ``files`` with their status, and any read errors in ``faults``."""

    def __init__(self, files: DataFrame, read_errors: DataFrame | None = None):
        self.files, self.faults = files, read_errors

    @cached_property
    def calendar(self) -> dict[date, dict[str, str]]:
        """Each feed's maximum staged path, keyed by pending business date in ascending order."""
        max_paths = (
            self.files.where("business_date IS NOT NULL")
            .groupBy("business_date", "feed")
            .agg(expr("max(IF(status = 'staged', file_path, NULL))"))
        )
        paths_by_date = defaultdict(dict)
        for day, feed, path in max_paths.collect():
            paths_by_date[day].update({feed: path} if path else {})
        return dict(sorted(paths_by_date.items()))

    @abstractmethod
    def rows(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Return the feed's staged rows for ``dates``, with source path and business date."""


class TableDelivery(Delivery):
    """Pending files whose rows are stored in feed tables."""

    def __init__(self, files: DataFrame, source: ParquetSource):
        super().__init__(files)
        self._folder = source

    def rows(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        # A literal path list is pushed down to the Parquet scan, which skips other files' rows.
        paths = [self.calendar[day][feed.name] for day in dates]
        date_by_path = map_from_arrays(lit(paths), expr(date_array_sql(dates)))
        df = self._folder.read(feed.delivered).where(col("source_path").isin(paths))
        return df.withColumn("business_date", date_by_path[col("source_path")])


class FileDelivery(Delivery):
    """Pending files that have been parsed into ``records``."""

    def __init__(self, files: DataFrame, records: DataFrame):
        super().__init__(files, extract_read_errors(records))
        self.records = records

    def rows(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        return extract_feed_rows(self.records, feed).where(
            is_in_dates("business_date", dates)
        )


class TableFeedSource:
    """Source for pre-extracted feeds, stored as one table per feed with a ``source_path`` column.

    A path permanently identifies one delivery, so a corrected file needs a path that sorts later.
    """

    def __init__(self, source: ParquetSource, feeds: Sequence[Feed] = FEEDS):
        self._folder, self.feeds = source, feeds

    def fetch(
        self, known_files: DataFrame, applied: Mapping[str, date]
    ) -> TableDelivery:
        """Return the pending files, as determined by :func:`select_pending_files`."""

        def read_source_paths(feed: Feed) -> DataFrame:
            df = self._folder.read(feed.delivered)
            return df.selectExpr("source_path AS file_path", f"'{feed.name}' AS origin")

        path_counts = (
            union_all(map(read_source_paths, self.feeds))
            .groupBy("file_path", "origin")
            .count()
        )
        # A path is valid only in the table of the feed that its file name matches.
        listing = identify_files(path_counts, self.feeds).selectExpr(
            "file_path",
            "count",
            *(
                f"IF(feed = origin, {name}, NULL) AS {name}"
                for name in ("feed", "business_date")
            ),
            "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at",
            "string(NULL) AS digest",
            "string(NULL) AS office",
        )
        files = select_pending_files(
            materialize(listing), known_files, applied
        ).selectExpr(
            "* EXCEPT (count)", "IF(status = 'staged', count, NULL) AS row_count"
        )
        return TableDelivery(materialize(files), self._folder)


class FileFeedSource(ABC):
    """Base source for feeds that arrive as files in per-office drop folders."""

    def __init__(self, feeds: Sequence[Feed]):
        self.feeds = feeds

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``file_path`` and ``modified_at`` of every file."""

    @abstractmethod
    def records(self, selected_files: DataFrame, feed: Feed) -> DataFrame:
        """Read records from ``selected_files``, which are listing rows with a business date."""

    @abstractmethod
    def with_digests(self, files: DataFrame) -> DataFrame:
        """Add a content ``digest`` for each dated feed file in the given listing rows."""

    def fetch(
        self, known_files: DataFrame, applied: Mapping[str, date]
    ) -> FileDelivery:
        """Find pending files with :func:`select_pending_files` and parse each staged file once."""
        join_keys = ["file_path", "modified_at", "feed"]
        known_mtimes = known_files.where("modified_at IS NOT NULL").select(*join_keys)
        listing = filter_landing_files(self.listing(), self.feeds)
        new_or_modified = skew_join(
            listing, known_mtimes, join_keys, "left_anti", nulls_equal=True
        )
        files = materialize(
            select_pending_files(
                self.with_digests(new_or_modified), known_files, applied
            )
        )
        staged_files = files.where("status = 'staged'")
        records = materialize(
            union_all(
                self.records(staged_files.where(f"feed = '{feed.name}'"), feed)
                for feed in self.feeds
            )
        )
        read_stats = records.groupBy("file_path").agg(
            expr("count_if(reason IS NULL) AS rows_read"),
            expr("any(reason = 'unreadable_file') AS failed"),
        )
        files = files.join(read_stats, "file_path", "left").selectExpr(
            "* EXCEPT (status, rows_read, failed)",
            "IF(failed, 'unreadable', status) AS status",
            "IF(failed OR status <> 'staged', NULL, coalesce(rows_read, 0)) AS row_count",
        )
        return FileDelivery(files, records)


class LandingTable(FileFeedSource):
    """Drop folders stored as a table with one whole file per row."""

    def __init__(self, files: DataFrame, feeds: Sequence[Feed] = FEEDS):
        super().__init__(feeds)
        self._files = files

    def listing(self) -> DataFrame:
        return self._files.select("file_path", "modified_at")

    def with_digests(self, files: DataFrame) -> DataFrame:
        digests = self._files.selectExpr(
            "file_path", "modified_at", "sha2(file_bytes, 256) digest"
        )
        return skew_join(files, digests, ["file_path", "modified_at"], nulls_equal=True)

    def records(self, selected_files: DataFrame, feed: Feed) -> DataFrame:
        feed_files = self._files.where(name_matches("file_path", feed.pattern))
        return read_records(
            feed_files.join(selected_files, "file_path", "left_semi"), feed
        )


class LandingFolders(FileFeedSource):
    """File system drop folders at ``<root>/<office>/data/``, or ``<root>/data/`` for office ``.``.

    The folders are listed once, and only new or modified files are opened. Text files are read in
    splits regardless of size. Spark treats names that start with ``_`` or ``.`` as hidden, so
    senders can use them for uploads in progress.
    """

    def __init__(self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS):
        super().__init__(feeds)
        file_system, path = resolve_hadoop_path(spark, root)
        self._spark = spark
        self._root = file_system.makeQualified(path)
        folder_glob = self._root.toString().rstrip("/") + "/{data,*/data}"
        self._files = spark.read.load(
            folder_glob, "binaryFile", recursiveFileLookup=True
        )

    def listing(self) -> DataFrame:
        # Scans skip empty files, so those come from Spark's file listing, with a null modified_at.
        paths = list_input_files(self._files).select(self._file_path("uri"))
        modified_at = micros_to_timestamp("unix_micros(modificationTime)").alias(
            "modified_at"
        )
        mtimes = self._files.select(self._file_path("_metadata.file_path"), modified_at)
        return paths.join(mtimes, "file_path", "left")

    def with_digests(self, files: DataFrame) -> DataFrame:
        def compute_digests(feed: Feed) -> DataFrame:
            feed_files = files.where(
                f"feed = '{feed.name}' AND business_date IS NOT NULL"
            )
            if feed.file_format != "text":
                return self._contents(feed_files).selectExpr(
                    "file_path", "sha2(file_bytes, 256) digest"
                )
            # Summing line hashes allows partial aggregation per split; line order is irrelevant.
            digest_expr = "string(sum(CAST(xxhash64(line) AS DECIMAL(28)))) AS digest"
            return self._lines(feed_files).groupBy("file_path").agg(expr(digest_expr))

        files = materialize(files)
        return materialize(
            files.join(union_all(map(compute_digests, self.feeds)), "file_path", "left")
        )

    def records(self, selected_files: DataFrame, feed: Feed) -> DataFrame:
        if feed.file_format == "text":
            records = read_text_lines(self._lines(selected_files), feed)
        else:
            records = read_workbooks(self._contents(selected_files), feed)
        empty_file_errors = selected_files.where("modified_at IS NULL").selectExpr(
            "file_path", "'unreadable_file' AS reason", "'empty file' AS detail"
        )
        return _with_feed_metadata(
            union_all([records, empty_file_errors], fill_missing=True), feed
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        lines = read_files(self._locations(files), "text", "value string", lineSep="\n")
        order_expr = "struct(_metadata.file_block_start, monotonically_increasing_id()) AS line_order"
        return lines.select(
            self._file_path("_metadata.file_path"), *exprs("value AS line", order_expr)
        )

    def _contents(self, files: DataFrame) -> DataFrame:
        binary_files = read_files(self._locations(files), "binaryFile", _BINARY_FILE)
        return binary_files.select(
            self._file_path("_metadata.file_path"), expr("content AS file_bytes")
        )

    def _locations(self, files: DataFrame) -> DataFrame:
        root = lit(self._root.toString().rstrip("/") + "/")
        return files.select(concat(root, regexp_replace("file_path", r"^\./", "")))

    def _file_path(self, uri_col: str) -> Column:
        """Convert a file URI column to a path relative to the root."""
        escaped_path = (
            f"replace(regexp_replace({uri_col}, '^[^/]*(//[^/]*)?', ''), '+', '%2B')"
        )
        root = self._root.toUri().getPath().rstrip("/") + "/"
        relative_path = expr(f"substr(url_decode({escaped_path}), {len(root) + 1})")
        return regexp_replace(relative_path, "^data/", "./data/").alias("file_path")


def open_feeds(
    spark: SparkSession, settings: Settings
) -> TableFeedSource | FileFeedSource:
    """Create the daily feed source configured in ``settings``."""
    if settings.landing_format == "folders":
        return LandingFolders(spark, settings.landing, settings.feeds)
    if settings.landing_format == "file_table":
        files = spark.read.schema(LANDING_FILES.schema).parquet(settings.landing)
        return LandingTable(files, settings.feeds)
    if settings.landing_format == "feed_tables":
        source = ParquetSource(spark, settings.landing, settings.table_names)
        return TableFeedSource(source, settings.feeds)
    raise ValueError(f"unknown landing format {settings.landing_format!r}")


def _with_feed_metadata(records: DataFrame, feed: Feed) -> DataFrame:
    business_date = parse_filename_date("file_path", feed.pattern)
    return records.withColumns({"feed": lit(feed.name), "business_date": business_date})
