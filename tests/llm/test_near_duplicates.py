"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cardsieve.llm import queries
from cardsieve.llm.minhash import MinHash
from cardsieve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_random_words,
    shingles,
)
from tests.support import assert_same_rows, create_df, session_settings


def compute_expected_clusters(rows, width):
    distinct_rows = corpora.deduplicate_and_sort(rows)
    shingle_sets = [shingles(text, width) for _, text in distinct_rows]
    root_ids = [
        distinct_rows[root][0]
        for root in corpora.compute_jaccard_components(shingle_sets)
    ]
    results = {
        row: (len(shingle_set), root_id)
        for row, shingle_set, root_id in zip(distinct_rows, shingle_sets, root_ids)
    }
    return [(row[0], *results[row], row[0] == results[row][1]) for row in rows]


def generate_near_duplicate_texts():
    """Generate exact duplicates, variants above and below the threshold, and a long edit chain."""
    rng = random.Random(3)
    original = generate_random_words(rng, 40)
    base = generate_random_words(rng, 60)
    chain = [generate_random_words(rng, 50)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 2))
    variants = [edited(rng, base, rng.choice([1, 2, 2, 2, 3, 3])) for _ in range(60)]
    boundary_cases = [list("abcde"), list("abcdef"), list("uvwx"), list("uvwxy")]
    texts = [
        " ".join(words) for words in [original] * 30 + variants + chain + boundary_cases
    ]
    texts += ["\n".join(original).upper(), "Ünï CODE", "ünï code", "Ünï code"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(spark):
    rows = (
        generate_near_duplicate_texts()
        + make_edge_case_rows()
        + [(7, "another text under a used id"), (None, "ONE")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups = find_near_duplicate_groups(
            documents(spark, rows), MinHash(2), block_texts=8
        )
        assert_same_rows(groups, compute_expected_clusters(rows, 2))


def test_query_matches_brute_force_on_generated_documents(spark, data_root):
    expected = compute_expected_clusters(corpora.read_texts(data_root / "sf0.01"), 2)
    assert sum(not is_kept for *_, is_kept in expected) > 100
    assert_same_rows(
        queries.near_duplicates(spark, str(data_root / "sf0.01")), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    words = generate_random_words(rng, 200)
    text, similar, dissimilar = (
        " ".join(edited(rng, words, n_edits)) for n_edits in (0, 2, 30)
    )
    expected = [
        (2, similar),
        (3, dissimilar),
        (4, None),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    docs = documents(
        spark, [*expected, (2, similar), (8, text), (None, text), (None, "alone")]
    )
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(1, hashes=1024, bits=bits)
    words = [f"w{n}" for n in range(1000)]
    texts = [" ".join(words[shift : shift + 450]) for shift in (0, 50, 150, 450)]
    signatures = minhash.sketch(pa.array(texts))["signature"].to_pylist()
    assert len(signatures[0]) * 64 == 1024 * bits
    pairs = create_df(
        spark, "a array<long>, b array<long>", [(signatures[0], b) for b in signatures]
    )
    estimates = [
        row[0] for row in pairs.selectExpr(minhash.estimate("a", "b")).collect()
    ]
    assert estimates == pytest.approx([1, 0.8, 0.5, 0], abs=0.08)


def test_lsh_miss_rate_at_threshold_matches_theoretical_rate():
    minhash = MinHash(1, hashes=64, miss_rate=0.02)
    texts = [
        " ".join(f"{i}.{n}" for n in range(size))
        for i in range(4000)
        for size in (8, 10)
    ]
    bands = minhash.sketch(pa.array(texts))["bands"].to_pylist()
    n_missed = sum(
        not set(left) & set(right) for left, right in zip(bands[::2], bands[1::2])
    )
    n_bands, rows_per_band = minhash.banding()
    assert n_missed / 4000 == pytest.approx(
        (1 - 0.8**rows_per_band) ** n_bands, abs=0.005
    )
    assert n_missed / 4000 <= minhash.miss_rate


def test_rejects_too_few_hashes_for_target_recall():
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.05, hashes=64)
