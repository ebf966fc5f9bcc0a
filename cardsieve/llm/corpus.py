"""Shared utilities for corpus operators: document keys, batched text UDFs and lookup joins.

Unless an operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD. Texts
  are never truncated.
- A document is identified by its id and text. Rows with the same id and text are one document, and
  each gets that document's result. Different texts with the same id are different documents.
- Documents are ordered by id, nulls last. A hash of the text breaks ties, so results do not depend
  on row order or partitioning.
- Extra columns are never read, regardless of their names. Operators that filter or rewrite
  documents pass them through unchanged; reporting operators drop them.
- Empty input produces an empty result with the usual schema.
- Operators that send texts to Python set :data:`BATCH_BYTES_CONF` if it is unset in the session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    explode,
    expr,
    spark_partition_id,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.words import split_by_weight
from cardsieve.operators.skew import HotKeys, Lookup, row_bytes_sql, skew_join
from cardsieve.session import materialize_and_sum, materialize_bucketed, get_parallelism

MAX_DOC_ID = 2**63 - 1
DOC_KEY = ("doc", "variant")
DOC_KEY_EXPRS = (
    f"coalesce(bigint(doc_id), {MAX_DOC_ID}) AS doc",
    "xxhash64(text) AS variant",
)
TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"

# Approximate size of the batches sent to Python. A task holds several copies of its batch, all
# off-heap, and the JVM retains much of that memory after the task finishes.
BATCH_BYTES = 2 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Process texts in chunks of about this many bytes to keep temporary arrays small.
CHUNK_BYTES = 2**19
ROW_BYTES = 64

# Maximum lookup size per task for a shuffle hash join; larger lookups use a sort-merge join.
HASHED_BYTES = 64 * 2**20

Columns = Mapping[str, Any]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :data:`DOC_KEY` columns and a non-null ``text``."""
    return docs.selectExpr("doc_id", *DOC_KEY_EXPRS, f"{TEXT_EXPR} AS text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select :data:`DOC_KEY` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.selectExpr(*DOC_KEY_EXPRS, "struct(*) AS row")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``chunk_bytes`` bytes."""
    return split_by_weight(pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF and return a struct column."""
    _set_arrow_batch_limit(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            for chunk in iter_chunks(batch, chunk_bytes):
                columns = func(batch[chunk].cast(pa.string()))
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()

    return arrow_udf(apply, spark_schema)(expr(TEXT_EXPR))


def report(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and expand the ``result`` struct into top-level columns."""
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches.

    ``func`` may yield any number of batches, each as a mapping from column names to values.
    """
    _set_arrow_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    input_schema = to_arrow_schema(df.schema)
    output_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch.cast(input_schema) for batch in _iter_with_memory_release(batches)
        ):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(apply, spark_schema)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def _iter_with_memory_release(batches: Iterator[Any]) -> Iterator[Any]:
    """Release unused Arrow memory around each batch; a reused worker would otherwise retain it."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch
    pa.default_memory_pool().release_unused()


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` at full parallelism, even if the data is small enough to coalesce."""
    return df.repartition(get_parallelism(df.sparkSession), *key_cols)


def materialize_lookup(df: DataFrame, join_keys: Sequence[str]) -> Lookup:
    """Materialize a lookup that scales with the corpus and estimate its size, including arrays."""
    size_exprs = [row_bytes_sql(df)]
    for name, sql_type in df.dtypes:
        if sql_type.startswith("array"):
            element_type = df.schema[name].dataType.elementType
            words_per_element = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            size_exprs.append(f"{8 * words_per_element}L * size({name})")
    materialized_df, size_bytes = materialize_and_sum(df, " + ".join(size_exprs))
    return Lookup(materialized_df, list(join_keys), size_bytes)


def attach(df: DataFrame, lookup: Lookup, how: str = "inner") -> DataFrame:
    """Broadcast-join ``lookup`` if it is small enough, otherwise use a skew-safe shuffle join."""
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.rows), lookup.on, how)
    return skew_join(df, lookup.rows, lookup.on, how)


@dataclass(frozen=True)
class TextJoiner:
    """Joins successive lookups on :data:`DOC_KEY` to keyed ``rows`` that contain the texts.

    The rows are not shuffled as long as the lookups can be broadcast. For the first lookup that
    cannot, they are shuffled once and materialized into ``buckets``, salting the ``hot`` keys of
    heavily duplicated rows. From then on only lookups are shuffled, and the rows have an additional
    ``salt`` column.
    """

    rows: DataFrame
    hot: HotKeys | None = None
    buckets: int = 0

    def ready_for(self, lookup: Lookup) -> TextJoiner:
        """Return a joiner whose rows are bucketed if joining ``lookup`` would shuffle them."""
        if self.buckets or lookup.fits_broadcast:
            return self
        spark = self.rows.sparkSession
        hot_keys = HotKeys(self.rows, DOC_KEY)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_buckets = min(get_parallelism(spark), max_buckets)
        # Salt by source partition id, since nothing else distinguishes duplicate rows.
        salted_df = hot_keys.salted(
            self.rows.withColumn("salt", spark_partition_id()), "salt"
        )
        return TextJoiner(
            materialize_bucketed(salted_df, [*DOC_KEY, "salt"], n_buckets),
            hot_keys,
            n_buckets,
        )

    def attach(self, lookup: Lookup, how: str = "inner") -> TextJoiner:
        """Join ``lookup`` to the rows with an inner or left join, preserving their bucketing."""
        if lookup.fits_broadcast or not self.buckets:
            return replace(self, rows=attach(self.rows, lookup, how))
        join_hint = (
            "shuffle_hash" if lookup.size <= HASHED_BYTES * self.buckets else "merge"
        )
        replicated_df = self.hot.copied(lookup.rows).hint(join_hint)
        return replace(
            self, rows=self.rows.join(replicated_df, [*DOC_KEY, "salt"], how)
        )

    def rewritten(self, text: Column) -> TextJoiner:
        """Replace the ``text`` column, keeping the original document keys."""
        # Using explode makes Spark evaluate the expression once instead of inlining it at each use.
        return replace(self, rows=self.rows.withColumn("text", explode(array(text))))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for model fitting, taking the smallest hashes.

    A hash threshold first reduces the input to about twice that many rows in total, so the final
    task does not receive ``max_rows`` rows from every upstream task.
    """
    row_hash = xxhash64(*df.columns)
    threshold = min(2**64 * 2 * max_rows // max(df.count(), 1), 2**64 - 1) - 2**63
    return df.where(row_hash <= threshold).distinct().orderBy(row_hash).limit(max_rows)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
