"""Read full tables from Parquet or JDBC using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import materialize
from cardsieve.settings import Settings
from cardsieve.tables import Table

# PostgreSQL expression for a non-null, non-negative hash of a text key. Text keys have no numeric
# range to partition on, so each connection reads one hash bucket.
POSTGRES_KEY_HASH = "abs(hashtext(coalesce({key}, ''))::bigint)"


class ParquetSource:
    """A folder that stores each table as ``<name>.parquet``, either a file or a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._names = names or {}

    def location(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{self._names.get(table.name, table.name)}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def stream(self, table: Table, **options: str | int) -> DataFrame:
        """Stream the table's files; ``options`` such as ``maxFilesPerTrigger`` limit the rate."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        folder, _, name = self.location(table).rpartition("/")
        reader = self.spark.readStream.schema(table.schema).options(**options)
        return reader.parquet(f"{folder}/{{{name}}}")


class JdbcSource:
    """JDBC source that reads each table over ``numPartitions`` connections (8 by default).

    Set the ``keyHash`` option to override :data:`POSTGRES_KEY_HASH` for other databases. The
    connections do not share a transaction, so use a replica or snapshot that is not being updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._url = url
        self._options = {"numPartitions": "8", "fetchsize": "10000", **(options or {})}
        self._key_hash = self._options.pop("keyHash", POSTGRES_KEY_HASH)
        self._names = names or {}

    def predicates(self, table: Table) -> list[str]:
        """Return one predicate per partition; each row matches exactly one, even with a null key."""
        num_partitions = int(self._options["numPartitions"])
        key_hash = self._key_hash.format(key=table.key[0])
        return [
            f"mod({key_hash}, {num_partitions}) = {bucket}"
            for bucket in range(num_partitions)
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the full table, materializing it to shared storage so the database is read once."""
        table_name = self._names.get(table.name, table.name)
        df = self.spark.read.jdbc(
            self._url,
            table_name,
            predicates=self.predicates(table),
            properties=self._options,
        )
        cast_exprs = (
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in table.types.items()
        )
        return materialize(df.selectExpr(*cast_exprs))


def open_bank(spark: SparkSession, settings: Settings) -> ParquetSource | JdbcSource:
    """Create the bank table source configured in ``settings``."""
    if settings.bank.startswith("jdbc:"):
        return JdbcSource(
            spark, settings.bank, settings.bank_options, settings.table_names
        )
    return ParquetSource(spark, settings.bank, settings.table_names)
