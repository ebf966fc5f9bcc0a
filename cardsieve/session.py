"""Spark session setup and utilities shared by all jobs."""

from __future__ import annotations

import json
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property, reduce
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, regexp_replace

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default codegen cache holds; streams share them too.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; jobs also run on any other session."""
    builder = SparkSession.builder.appName("cardsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for expensive stages."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_scala_seq(spark: SparkSession, array: Any) -> Any:
    """Wrap a Java array as a Scala sequence without fetching its elements into Python."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = to_scala_seq(spark, df._jdf.inputFiles())
    jdf = spark._jsparkSession.createDataset(uris, _string_encoder(spark)).toDF()
    return DataFrame(jdf, spark).toDF("uri")


def read_files(
    paths_df: DataFrame, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Read exactly the files listed in a one-column DataFrame. The file list stays in the JVM."""
    spark = paths_df.sparkSession
    escaped_paths = paths_df.toDF("path").select(
        regexp_replace("path", r"[\\{}\[\]*?]", r"\\$0")
    )
    paths = getattr(escaped_paths._jdf, "as")(_string_encoder(spark)).collect()
    reader = spark.read.format(file_format).schema(schema).options(**options)
    return DataFrame(reader._jreader.load(paths), spark)


def _string_encoder(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder in the shared directory given by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary directory; on a cluster
    such a directory would be a different one on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cardsieve-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, while downstream steps keep
    column pruning and get accurate size statistics. The folder is deleted when the application
    exits, or earlier if created within :func:`temporary_steps`.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "step")
    df.write.parquet(folder)
    _schedule_cleanup(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_bucketed(
    df: DataFrame, bucket_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``bucket_cols`` so joins on them don't shuffle ``df``.

    Spark tracks bucketing only in the catalog, so this creates a table and drops it as soon as its
    scan is resolved. The table is external, so its files remain.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "step")
    table = f"cardsieve_step_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, *bucket_cols).write.bucketBy(
        num_buckets, *bucket_cols
    )
    writer.saveAsTable(table, format="parquet", path=folder)
    _schedule_cleanup(spark, folder)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _schedule_cleanup(spark: SparkSession, folder: str) -> None:
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.append(folder)
    else:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)


def materialize_and_sum(df: DataFrame, value_expr: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also sum the SQL expression ``value_expr`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, expr(f"coalesce(sum({value_expr}), 0) AS total"))
    )
    return materialized, observation.get["total"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    return materialize_and_sum(df, "1")


@contextmanager
def temporary_steps(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the folders that :func:`materialize` created inside the block.

    With ``keep_last``, the last folder is kept as the block's result and its cleanup is deferred to
    the enclosing scope.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        if keep_last and folders:
            _schedule_cleanup(spark, folders.pop())
        for folder in folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property, computed only once even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of settings or control rows without using a Python worker."""
    rows_json = lit(json.dumps(list(rows), default=str))
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def runs_on_executors(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
