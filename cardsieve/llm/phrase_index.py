"""A positional inverted index for phrase and proximity search over a corpus.

The index is a table with one row per segment and term, where a segment is a few megabytes of
consecutive documents. Posting lists therefore do not grow with the corpus, even for frequent terms,
and building the index requires no shuffle. A search joins the postings with the query terms and
intersects the posting lists within each segment.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
)

from cardsieve.llm.corpus import (
    CHUNK_BYTES,
    DOC_KEY,
    TEXT_EXPR,
    Columns,
    attach,
    iter_chunks,
    select_keyed_texts,
    map_batches,
    materialize_lookup,
    repartition_by_key,
)
from cardsieve.llm.words import (
    WordSpans,
    counts_to_offsets,
    lists,
    counts_to_group_ids,
    split_by_weight,
    concat_ranges,
)
from cardsieve.operators.skew import skew_join
from cardsieve.session import materialize, materialize_and_sum

# After lowercasing A-Z, terms consist of ASCII letters, digits and any non-ASCII characters.
TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

SEGMENT_BYTES = 4 * 2**20
BLOCK_WORDS = 250_000
CANDIDATES_PER_STEP = 500_000

POSTINGS_SCHEMA = (
    "segment long, term string, positions array<int>,"
    " documents array<struct<doc_id long, doc long, variant long, n_words long>>"
)
MATCH_COLUMNS = ("segment", "ordinal", "item", "item_start", "start", "end")

# Reserved term whose row lists a segment's documents, with their boundary offsets as positions.
BOUNDARY_TERM = ""

# Greater than every position in a segment.
SENTINEL_POSITION = 2**32


@dataclass(frozen=True)
class PhraseIndex:
    """The stored ``postings`` of a corpus. Every input row is indexed, including duplicates."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word of ``docs`` to a new ``path``, or to shared scratch space by default."""
        index_batches = partial(_index_segments, segment_bytes=segment_bytes)
        postings = map_batches(select_keyed_texts(docs), index_batches, POSTINGS_SCHEMA)
        if path is None:
            return cls(materialize(postings))
        postings.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an index written by :meth:`build`."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``ordinal``, ``doc_id``, key and ``n_words``.

        ``ordinal`` is the row's position within its segment.
        """
        return (
            self.postings.where(col("term") == BOUNDARY_TERM)
            .selectExpr("segment", "posexplode(documents) AS (ordinal, document)")
            .selectExpr("segment", "bigint(ordinal) AS ordinal", "document.*")
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Find all document matches for any ``window`` consecutive words of an item's ``text``.

        A shorter item is one window, and an item without words has none. Words must match in order,
        with at most ``slop`` intervening words in total. Each row has ``doc_id``, ``item_id``, the
        window's ``item_start``, the match's ``start`` and earliest exclusive ``end`` (all
        zero-based word offsets), and an ``exact`` flag for exact phrase matches.
        """
        matches = self.occurrences(items, window, slop, block_words)
        return skew_join(matches, self.documents(), ["segment", "ordinal"]).select(
            "doc_id", "item_id", "item_start", "start", "end", "exact"
        )

    def occurrences(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Return the :meth:`search` matches, with documents keyed by ``segment`` and ``ordinal``.

        Items are searched in blocks of about ``block_words`` words, so a task holds only one
        segment's postings and one block in memory, regardless of the number of items.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window needs a word, and slop cannot be negative")
        lowercased = translate(
            expr(TEXT_EXPR), string.ascii_uppercase, string.ascii_lowercase
        )
        terms = regexp_extract_all(lowercased, lit(f"{TERM_CHARACTER}+"), 0).alias(
            "terms"
        )
        tokenized_items, n_words = materialize_and_sum(
            items.select("item_id", terms, monotonically_increasing_id().alias("item")),
            "size(terms)",
        )
        item_index = _build_item_index(
            tokenized_items, math.ceil(max(n_words, 1) / block_words)
        )
        matched_postings = attach(
            self.postings.drop("documents"), materialize_lookup(item_index, ["term"])
        )

        def search_segment(group: pa.Table) -> pa.Table:
            return _find_matches(group, window, slop)

        matches = (
            repartition_by_key(matched_postings, "segment", "block")
            .groupBy("segment", "block")
            .applyInArrow(
                search_segment, ", ".join(f"{name} long" for name in MATCH_COLUMNS)
            )
        )
        widths = tokenized_items.selectExpr(
            "item", "item_id", f"least(size(terms), {window}) AS width"
        )
        joined = skew_join(matches, widths, ["item"])
        return joined.withColumn("exact", expr("`end` - start = width")).drop(
            "item", "width"
        )


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[Columns]:
    """Tokenize texts in chunks and yield each segment's postings. Segments can span batches."""
    chunk_bytes = min(segment_bytes, CHUNK_BYTES)
    segment = TaskContext.get().partitionId() << 32
    terms = []
    documents = []
    buffered_bytes = 0
    for sub_batch in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunks(batch["text"], chunk_bytes)
    ):
        words = WordSpans.of(pc.ascii_lower(sub_batch["text"]), TERM_CHARACTER)
        terms.append(words.strings())
        metadata = sub_batch.select(["doc_id", *DOC_KEY]).append_column(
            "n_words", pa.array(words.counts)
        )
        documents.append(metadata.to_struct_array())
        buffered_bytes += sub_batch.nbytes
        if buffered_bytes >= segment_bytes:
            yield from _build_postings(segment, terms, documents)
            segment = segment + 1
            terms = []
            documents = []
            buffered_bytes = 0
    if documents:
        yield from _build_postings(segment, terms, documents)


def _build_postings(
    segment: int, terms: list[pa.Array], documents: list[pa.Array]
) -> Iterator[Columns]:
    """Build one segment's postings from the terms and document metadata of its chunks."""
    encoded = pa.concat_arrays(terms).dictionary_encode()
    metadata = pa.concat_arrays(documents)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    n_terms = len(encoded.dictionary)
    positions = np.sort(term_ids * SENTINEL_POSITION + np.arange(len(term_ids))).astype(
        np.int32
    )
    yield {
        "segment": np.full(n_terms, segment),
        "term": encoded.dictionary,
        "positions": lists(positions, counts_to_offsets(np.bincount(term_ids))),
        "documents": pa.nulls(n_terms),
    }
    yield {
        "segment": [segment],
        "term": [BOUNDARY_TERM],
        "positions": [
            counts_to_offsets(metadata.field("n_words").to_numpy()).astype(np.int32)
        ],
        "documents": lists(metadata, np.array([0, len(metadata)])),
    }


def _build_item_index(items: DataFrame, n_blocks: int) -> DataFrame:
    """Build a positional index of the query items, keyed by ``block`` and ``term``."""
    term_positions = items.selectExpr(
        f"pmod(hash(item), {n_blocks}) AS block",
        "item",
        "size(terms) AS n_words",
        "posexplode(terms) AS (place, term)",
    )
    boundary_rows = items.sparkSession.range(n_blocks, numPartitions=1).select(
        col("id").cast("int").alias("block"), lit(BOUNDARY_TERM).alias("term")
    )
    return (
        term_positions.groupBy("block", "term")
        .agg(expr("collect_list(struct(item, place, n_words)) AS slots"))
        .unionByName(boundary_rows.withColumn("slots", array()))
    )


def _find_matches(group: pa.Table, window: int, slop: int) -> pa.Table:
    """Match one block's windows against one segment, skipping windows with terms it lacks."""
    is_boundary = pc.equal(group["term"], BOUNDARY_TERM)
    doc_offsets = group["positions"].filter(is_boundary)[0].values.to_numpy()
    term_rows = group.filter(pc.invert(is_boundary))
    postings = _Postings(term_rows["positions"].combine_chunks())
    item_postings = term_rows["slots"].combine_chunks()
    item, position, n_words = (
        field.to_numpy() for field in item_postings.flatten().flatten()
    )
    order = np.lexsort((position, item))
    item = item[order]
    position = position[order]
    widths = np.minimum(n_words[order], window)
    term_ids = counts_to_group_ids(item_postings.value_lengths().to_numpy())[order]

    matches = [np.zeros((len(MATCH_COLUMNS), 0), np.int64)]
    for width in np.unique(widths).tolist():
        first = np.flatnonzero(widths[: max(len(widths) - width + 1, 0)] == width)
        last = first + width - 1
        first = first[
            (item[last] == item[first])
            & (position[last] - position[first] == width - 1)
        ]
        for phrase_ids, start, end in postings.find(
            term_ids[first[:, None] + np.arange(width)], slop
        ):
            ordinal = np.searchsorted(doc_offsets, start, side="right") - 1
            posting_ids = first[phrase_ids]
            doc_start = doc_offsets[ordinal]
            segment = np.full(len(posting_ids), group["segment"][0].as_py())
            columns = (
                segment,
                ordinal,
                item[posting_ids],
                position[posting_ids],
                start - doc_start,
                end - doc_start,
            )
            matches.append(np.stack(columns)[:, end <= doc_offsets[ordinal + 1]])
    return pa.table(dict(zip(MATCH_COLUMNS, np.hstack(matches))))


class _Postings:
    """Posting lists for a subset of one segment's terms, packed into a single sorted array."""

    def __init__(self, positions: pa.ListArray):
        self.frequency = positions.value_lengths().to_numpy().astype(np.int64)
        self.bounds = counts_to_offsets(self.frequency)
        entries = (
            counts_to_group_ids(self.frequency) * SENTINEL_POSITION
            + positions.flatten().to_numpy()
        )
        self.entries = np.append(entries, np.iinfo(np.int64).max)

    def next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= ``min_position``, or :data:`SENTINEL_POSITION`."""
        entry = self.entries[
            np.searchsorted(self.entries, term_ids * SENTINEL_POSITION + min_position)
        ]
        return np.minimum(entry - term_ids * SENTINEL_POSITION, SENTINEL_POSITION)

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (row index in ``phrases``, start, end) arrays.

        Candidate starts come from the rarest term's positions minus its offset in the phrase. The
        other terms, rarest first, prune candidates where they do not occur within the allowed slop.
        """
        width = phrases.shape[1]
        frequency_order = np.argsort(self.frequency[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for chunk in split_by_weight(
            self.frequency[rarest_terms] * (slop + 1), CANDIDATES_PER_STEP
        ):
            counts = self.frequency[rarest_terms[chunk]]
            phrase_ids = chunk.start + counts_to_group_ids(counts)
            anchor = (
                self.entries[concat_ranges(self.bounds[rarest_terms[chunk]], counts)]
                % SENTINEL_POSITION
            )
            starts = (anchor - frequency_order[phrase_ids, 0])[:, None] - np.arange(
                slop + 1
            )
            candidates = np.unique(
                (phrase_ids[:, None] * SENTINEL_POSITION + starts)[starts >= 0]
            )
            phrase_ids, start = np.divmod(candidates, SENTINEL_POSITION)
            for rank in range(1, width):
                offset = frequency_order[phrase_ids, rank]
                min_position = start + offset
                within_slop = (
                    self.next_position(phrases[phrase_ids, offset], min_position)
                    <= min_position + slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            end = start + 1
            for offset in range(1, width):
                end = self.next_position(phrases[phrase_ids, offset], end) + 1
            first_term_matches = (
                self.next_position(phrases[phrase_ids, 0], start) == start
            )
            is_match = first_term_matches & (end - start <= width + slop)
            yield phrase_ids[is_match], start[is_match], end[is_match]
