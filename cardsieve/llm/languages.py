"""Word-based language identification with backoff to progressively shorter character n-grams.

The method is that of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cardsieve.functions.sql import exprs
from cardsieve.llm.corpus import (
    TEXT_EXPR,
    Columns,
    iter_chunks,
    map_batches,
    apply_text_udf,
    report,
    repartition_by_key,
)
from cardsieve.llm.words import (
    WordSpans,
    counts_to_offsets,
    hash_spans,
    lists,
    counts_to_group_ids,
    concat_ranges,
    sum_by_group,
    get_utf8_buffers,
)
from cardsieve.operators.skew import skew_join
from cardsieve.session import materialize, temporary_steps, union_all

UNDETERMINED = "und"

# A level is an n-gram length, or WORD_LEVEL for whole words. Levels are listed in backoff order.
WORD_LEVEL = 0
NGRAM_LEVELS = (WORD_LEVEL, 5, 4, 3, 2, 1)

# Maximum number of entries serialized with a task. A larger model is stored in a table and joined.
MAX_ENTRIES = 4_000_000

# Smoothing: a feature unseen in a language is this many times rarer than the rarest of its level.
UNSEEN_FACTOR = 4

# Use large chunks, because each distinct word is processed only once per chunk.
CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-frequency gains of known words and n-grams over an unseen feature.

    ``features`` holds the feature hashes and ``bounds`` the offsets of each feature's entries. An
    entry is an index into ``languages`` and a ``gain``. Languages are sorted by training word
    count, descending.

    If the model is too large for memory, these arrays hold only its frequent words, and ``stored``
    holds the per-language ``gains`` for every ``level`` and ``feature``.
    """

    languages: list[str]
    features: np.ndarray
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    stored: DataFrame | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, using only its text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. Ties are broken by training word count descending, then language name ascending.
        """
        return report(
            docs,
            apply_text_udf(
                self._identify, "lang_pred string, score double", CHUNK_BYTES
            ),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def _identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        vocabulary = _Vocabulary(texts)
        n_words = vocabulary.sum_by_text(np.ones(len(vocabulary.words)))
        gains = np.column_stack(
            list(map(vocabulary.sum_by_text, self._gains(vocabulary.words).T))
        )
        # Apply temperature scaling, because the words of a text are not independent evidence.
        logits = (gains - gains.max(axis=1)[:, None]) / np.sqrt(np.maximum(n_words, 1))[
            :, None
        ]
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[np.where(n_words > 0, gains.argmax(axis=1), -1)],
            "score": (n_words > 0) / np.exp(logits).sum(axis=1),
        }

    def _gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's mean gain per language at the first level with a known feature."""
        n_languages = len(self.languages)
        gains = np.zeros((len(words), n_languages), np.float32)
        pending = np.arange(len(words))
        for level in NGRAM_LEVELS:
            hashes, word_ids = _hash_features(words.take(pending), level)
            feature_ids = self._index.get_indexer(hashes)
            feature_ids, word_ids = (
                feature_ids[feature_ids >= 0],
                word_ids[feature_ids >= 0],
            )
            counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
            entries = concat_ranges(self.bounds[feature_ids], counts)
            flat_indices = (
                np.repeat(word_ids, counts) * n_languages + self.language[entries]
            )
            sums = np.bincount(
                flat_indices, self.gain[entries], len(pending) * n_languages
            ).reshape(-1, n_languages)
            n_known = np.bincount(word_ids, minlength=len(pending))
            gains[pending] = sums / np.maximum(n_known, 1)[:, None]
            pending = pending[n_known == 0]
        return gains

    def _common(self, texts: pa.Array) -> Columns:
        """Sum each text's gains for in-memory words and list its remaining words in ``rest``."""
        vocabulary = _Vocabulary(texts)
        is_common = (
            self._index.get_indexer(_hash_features(vocabulary.words, WORD_LEVEL)[0])
            >= 0
        )
        gains = np.zeros((len(is_common), len(self.languages)), np.float32)
        gains[is_common] = self._gains(vocabulary.words.filter(is_common))
        sums = np.column_stack(list(map(vocabulary.sum_by_text, gains.T)))
        return {
            "n_words": vocabulary.sum_by_text(np.ones(len(is_common))),
            "common": lists(
                sums.ravel(), np.arange(len(texts) + 1) * len(self.languages)
            ),
            "rest": vocabulary.list_by_text(np.flatnonzero(~is_common)),
        }


class _DistributedModel(LanguageModel):
    """A model with ``stored`` gains. Keeps join logic out of the class serialized with tasks."""

    def identify(self, docs: DataFrame) -> DataFrame:
        """Score frequent words map-side, then add the other words' gains from the stored table."""
        schema = "n_words double, common array<double>, rest array<string>"
        local_model = LanguageModel(
            self.languages, self.features, self.bounds, self.language, self.gain
        )
        scored = report(docs, apply_text_udf(local_model._common, schema, CHUNK_BYTES))
        labels = array(*map(lit, self.languages))
        prediction = labels[expr("int(array_position(gains, best)) - 1")]
        normalizer = "aggregate(gains, 0D, (total, gain) -> total + exp((gain - best) / sqrt(n_words)))"
        with temporary_steps(docs.sparkSession, keep_last=True):
            partial_scores = materialize(
                scored.withColumn("row", monotonically_increasing_id())
            )
            rare_words = partial_scores.selectExpr("row", "explode(rest) AS word")
            rare_words = rare_words.withColumn("key", xxhash64("word"))
            word_gains = self._stored_gains(rare_words.select("key", "word").distinct())
            row_gains = (
                skew_join(rare_words, word_gains, ["key"])
                .groupBy("row")
                .agg(self._each("sum"))
            )
            return materialize(
                partial_scores.drop("rest")
                .join(row_gains, "row", "left")
                .withColumn(
                    "gains", expr("transform(common, (g, n) -> g + nvl(gains[n], 0))")
                )
                .withColumn("best", array_max("gains"))
                .select(
                    "doc_id",
                    when(col("n_words") > 0, prediction)
                    .otherwise(UNDETERMINED)
                    .alias("lang_pred"),
                    expr(f"IF(n_words > 0, 1 / {normalizer}, 0) AS score"),
                )
            )

    def _stored_gains(self, words: DataFrame) -> DataFrame:
        """Compute :meth:`_gains` by ``key`` for each distinct ``word`` with a known feature."""
        level_gains = []
        for level in NGRAM_LEVELS:
            words = materialize(words)
            features = map_batches(
                words, partial(_explode_features, level), "key long, feature long"
            )
            matched = skew_join(
                features, self.stored.where(f"level = {level}"), ["feature"]
            )
            mean_gains = matched.groupBy("key").agg(self._each("avg"))
            level_gains.append(
                materialize(mean_gains.select("key", col("gains").cast("array<float>")))
            )
            words = words.join(level_gains[-1], "key", "left_anti")
        return union_all(level_gains)

    def _each(self, agg_func: str) -> Column:
        """Aggregate the ``gains`` arrays element-wise, giving one value per language."""
        agg_exprs = (
            expr(f"{agg_func}(gains[{i}])") for i in range(len(self.languages))
        )
        return array(*agg_exprs).alias("gains")


def train_language_model(
    docs: DataFrame, max_entries: int = MAX_ENTRIES
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every ``text`` with a non-null ``lang``.

    No counts are pruned. ``max_entries`` only limits how many are held in memory, and does not
    affect predictions.
    """
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang)", f"{TEXT_EXPR} AS text"
    )
    word_counts = map_batches(
        labelled, _count_words, "lang string, word string, n long"
    )
    word_counts = repartition_by_key(
        word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word"
    )
    feature_counts = materialize(
        map_batches(
            word_counts, _count_features, "lang string, level int, feature long, n long"
        )
        .groupBy("lang", "level", "feature")
        .agg(F.sum("n").alias("n"))
    )
    agg_exprs = exprs(
        "sum(n) AS total", "min(n) / sum(n) AS rarest", "count(*) AS n_entries"
    )
    stats = materialize(feature_counts.groupBy("lang", "level").agg(*agg_exprs))
    sorted_stats = sorted(stats.collect(), key=lambda row: (-row.total, row.lang))
    n_words = {row.lang: row.total for row in sorted_stats if row.level == WORD_LEVEL}
    min_frequencies = stats.groupBy("level").agg(F.min("rarest").alias("rarest"))
    entries = (
        feature_counts.join(
            broadcast(stats.select("lang", "level", "total")), ["lang", "level"]
        )
        .join(broadcast(min_frequencies), "level")
        .withColumn("gain", expr(f"float(ln({UNSEEN_FACTOR} * (n / total) / rarest))"))
    )
    if sum(row.n_entries for row in sorted_stats) <= max_entries:
        return _build_model(list(n_words), entries)

    # Words that meet this threshold always fit in max_entries, even with one entry per language.
    is_common = col("n") * (max_entries / len(n_words)) >= sum(n_words.values())
    word_entries = entries.where(f"level = {WORD_LEVEL}")
    common_words = (
        word_entries.groupBy("feature").agg(F.sum("n").alias("n")).where(is_common)
    )
    model = _build_model(
        list(n_words), word_entries.join(common_words, "feature", "left_semi")
    )
    gain_exprs = (
        F.max(col("gain") * (col("lang") == lang).cast("float")) for lang in n_words
    )
    stored = entries.groupBy("level", "feature").agg(array(*gain_exprs).alias("gains"))
    return _DistributedModel(**vars(model) | {"stored": materialize(stored)})


def _build_model(languages: list[str], entries: DataFrame) -> LanguageModel:
    table = entries.select("feature", "lang", "gain").toArrow().sort_by("feature")
    features, counts = np.unique(table["feature"].to_numpy(), return_counts=True)
    lang_ids = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    return LanguageModel(
        languages,
        features,
        counts_to_offsets(counts),
        lang_ids,
        table["gain"].to_numpy(),
    )


class _Vocabulary:
    """The lowercased, mostly deduplicated ``words`` (runs of letters and marks) of a text batch.

    Texts are first tokenized at the byte level on non-letter ASCII characters. Only the distinct
    tokens that are not purely alphabetic are then split by Unicode category.
    """

    def __init__(self, texts: pa.Array):
        spans = WordSpans.of(pc.ascii_lower(texts), r"[a-z\x80-\U0010FFFF]")
        encoded = spans.strings().dictionary_encode()
        tokens = pc.utf8_lower(encoded.dictionary)
        is_alpha = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
        alpha_ids = np.flatnonzero(is_alpha)
        mixed_ids = np.flatnonzero(~is_alpha)
        subtokens = pc.split_pattern_regex(tokens.take(mixed_ids), r"[^\p{L}\p{M}]+")
        is_word = pc.match_substring_regex(subtokens.flatten(), r"\p{L}")
        parent_indices = subtokens.value_parent_indices().filter(is_word).to_numpy()
        self.words = pa.concat_arrays(
            [tokens.take(alpha_ids), subtokens.flatten().filter(is_word)]
        )
        self._token_of_word = np.concatenate([alpha_ids, mixed_ids[parent_indices]])
        self._n_tokens = len(tokens)
        self._tokens = encoded.indices.to_numpy().astype(np.int64)
        self._bounds = spans.bounds

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each entry in ``words`` across all texts."""
        return np.bincount(self._tokens)[self._token_of_word]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per entry in ``words``, over the words of each text."""
        token_sums = np.bincount(self._token_of_word, values, self._n_tokens)
        return sum_by_group(token_sums[self._tokens], self._bounds, float)

    def list_by_text(self, word_ids: np.ndarray) -> pa.ListArray:
        """List each text's occurrences of the ``words`` indexed by ``word_ids``."""
        word_ids = word_ids[np.argsort(self._token_of_word[word_ids])]
        words_per_token = np.bincount(
            self._token_of_word[word_ids], minlength=self._n_tokens
        )
        counts = words_per_token[self._tokens]
        indices = word_ids[
            concat_ranges(counts_to_offsets(words_per_token)[self._tokens], counts)
        ]
        return lists(self.words.take(indices), counts_to_offsets(counts)[self._bounds])


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's feature hashes and their word indices. Spaces mark word boundaries."""
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise("", words, "", " "))
    if level == WORD_LEVEL:
        starts = offsets[:-1]
        ends = offsets[1:]
        word_ids = np.arange(len(words))
    else:
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = np.searchsorted(char_offsets, offsets)
        counts = np.maximum(np.diff(offsets) - level + 1, 0)
        first_chars = concat_ranges(offsets[:-1], counts)
        word_ids = counts_to_group_ids(counts)
        starts = char_offsets[first_chars]
        ends = char_offsets[first_chars + level]
    has_letter = (ends - starts > 1) | (data[starts] != ord(" "))
    hashes = hash_spans(data, starts[has_letter], ends[has_letter]) + np.uint64(level)
    return hashes.view(np.int64), word_ids[has_letter]


def _explode_features(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["word"])
    ):
        hashes, word_ids = _hash_features(sub_batch["word"], level)
        yield {"key": sub_batch["key"].take(word_ids), "feature": hashes}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks(texts, CHUNK_BYTES):
                vocabulary = _Vocabulary(texts[chunk])
                words = vocabulary.words
                counts = vocabulary.occurrences()
                yield {"lang": pa.repeat(lang, len(words)), "word": words, "n": counts}


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["word"])
    ):
        for level in NGRAM_LEVELS:
            hashes, word_ids = _hash_features(sub_batch["word"], level)
            lang = sub_batch["lang"].take(word_ids)
            counts = sub_batch["n"].take(word_ids)
            table = pa.table({"lang": lang, "feature": hashes, "n": counts})
            sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            lang, hashes, counts = (column.combine_chunks() for column in sums.columns)
            yield {
                "lang": lang,
                "level": np.full(len(sums), level),
                "feature": hashes,
                "n": counts,
            }
