import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import jaccard_join as joining
from forecourt.llm import minhash
from forecourt.llm.batches import rebatch_by_key
from forecourt.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from forecourt.llm.sieve import bloom_might_contain
from forecourt.session import overriding
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.llm.graphs import get_degrees_and_components


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    nodes = get_degrees_and_components(
        np.array([[len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets])
    )
    return [
        (doc_id, cluster_id, degree, cluster_id == doc_id)
        for doc_id, (degree, cluster_id) in enumerate(nodes)
    ]


def generate_near_duplicate_corpus() -> list[str]:
    """Generate a large near-threshold cluster, exact duplicates, a chain, small clusters and texts sharing a prefix."""
    rng = random.Random(7)

    def replace_words(original: list[str], edits: int) -> str:
        replacements = dict(
            zip(rng.sample(range(len(original)), edits), words(rng, edits, "de"))
        )
        return " ".join(
            replacements.get(position, word) for position, word in enumerate(original)
        )

    base_words = words(rng, 120)
    chain = words(rng, 400)
    passage = generate_text(rng, 70)
    texts = [replace_words(base_words, rng.randint(1, 3)) for _ in range(150)] + [
        " ".join(base_words)
    ] * 100
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_words(original, edits)
        for original in (words(rng, 90) for _ in range(30))
        for edits in (0, 1, 2)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size", [16, 1024])
def test_matches_brute_force_across_block_sizes(spark, nothing_is_small, block_size):
    texts = generate_near_duplicate_corpus()
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = sort_rows(
            jaccard_join(
                documents(spark, enumerate(texts)), JoinSettings(block_size=block_size)
            )
        )
    assert actual == sort_rows(brute_force_clusters(texts))


def test_handles_edge_case_rows_and_exact_threshold(spark):
    rng = random.Random(8)
    prefix = generate_text(rng, 20_000)
    suffix = generate_text(rng, 40_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n ",
                "Two  Words",
                "two words\n",
                "two",
                "a b c d e f g h",
                "a b c d e f g h i",
            ]
        ),
        *enumerate(
            [
                f"{prefix} {suffix}",
                f"{prefix} {generate_text(rng, 40_000)}",
                f"other beginning {prefix} {suffix}",
            ],
            start=8,
        ),
        *[
            (20, "twice over"),
            (20, "twice over"),
            (None, "twice over"),
            (None, "alone"),
        ],
    ]
    expected = [
        (0, 0, 2),
        (1, 0, 2),
        (2, 0, 2),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
        (6, 6, 1),
        (7, 6, 1),
        (8, 8, 1),
    ]
    expected += [
        (9, 9, 0),
        (10, 8, 1),
        (20, 20, 2),
        (20, 20, 2),
        (None, 20, 2),
        (None, None, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert sort_rows(jaccard_join(docs_df)) == sort_rows(
        (*row, row[0] == row[1]) for row in expected
    )
    expected_deduplicated = [
        (doc_id, *CLASHING_COLUMNS) for doc_id in (0, 3, 5, 6, 8, 9, 20, None)
    ]
    assert sort_rows(drop_near_duplicates(docs_df).drop("text")) == sort_rows(
        expected_deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_posterior_tail_probability_matches_beta_distribution():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert minhash.posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(("shared", "share_kept"), [(80, 1), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, share_kept
):
    unions = np.random.default_rng(9).integers(0, 2**64, (2000, 100), np.uint64)
    size = (100 + shared) // 2
    hasher = minhash.MinHasher(128)
    left = np.arange(2000)
    signatures = np.array(
        [
            hasher.signature(shingles)
            for shingles in [*unions[:, :size], *unions[:, -size:]]
        ]
    )
    retained, _ = minhash.prune_pairs(
        signatures,
        left,
        left + 2000,
        0 * left,
        minhash.required_matches(0.8, 1e-6, 128),
    )
    assert len(retained) / 2000 == share_kept


@pytest.mark.parametrize("union", [10, 250, 5000])
def test_bin_screening_keeps_pairs_at_threshold_across_set_sizes(union):
    unions = np.random.default_rng(10).integers(0, 2**64, (1000, union), np.uint64)
    size, left = union * 9 // 10, np.arange(1000)
    sets = np.sort([*unions[:, :size], *unions[:, -size:]])
    minima = np.array(list(map(minhash.binned_minima, sets))).view(np.uint64)
    assert minhash.screen_pairs_by_bins(
        minima, left, left + 1000, minhash.required_bin_matches(0.8, 1e-6)
    ).all()


def test_most_texts_sharing_only_a_long_passage_skip_verification(spark, monkeypatch):
    rng = random.Random(11)
    verify = joining._verify
    row_counts = []
    passage = generate_text(rng, 150)
    docs_df = documents(
        spark,
        ((doc_id, f"{passage} {generate_text(rng, 50)}") for doc_id in range(3000)),
    )
    monkeypatch.setattr(
        joining,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or verify(df, *args),
    )
    assert (
        jaccard_join(docs_df).filter("n_links > 0").isEmpty() and row_counts[0] < 1000
    )


def test_candidate_lists_are_complete_for_sparse_pairs_and_capped_for_dense_clusters(
    spark, monkeypatch
):
    rng = random.Random(12)
    verify = joining._verify
    captured_dfs = []
    base_text = generate_text(rng, 200)
    originals = [generate_text(rng, 200) for _ in range(50)]
    texts = [
        f"{original} {suffix}" for original in originals for suffix in ("one", "two")
    ]
    texts += [f"{base_text} {index}" for index in range(400)]
    monkeypatch.setattr(
        joining,
        "_verify",
        lambda df, *args: captured_dfs.append(df) or verify(df, *args),
    )
    result_df = jaccard_join(documents(spark, enumerate(texts)))
    assert sort_rows(result_df.groupBy("n_links").count()) == sort_rows(
        [(1, 100), (399, 400)]
    )
    listed_pair_counts = dict(
        captured_dfs[0].groupBy("in_crowd").agg(F.sum(F.size("partners"))).collect()
    )
    assert (
        listed_pair_counts[False] == 50
        and listed_pair_counts[True] <= joining._MAX_LISTED_PARTNERS * 400
    )


def test_pruned_pairs_are_not_verified():
    tile = pa.record_batch(
        {
            "node": [9, 7, 8],
            "side": [1] * 3,
            "in_crowd": [False] * 3,
            "partners": [[8], [], []],
        }
    )
    equal_sets = [np.arange(5, dtype=np.uint64)] * 3
    assert joining._verify_listed_pairs(tile, equal_sets, 0.8).T.tolist() == [[0, 2]]
    assert joining._verify_dense_pairs(tile, equal_sets, 0.8).size == 0


def test_rebatch_splits_on_key_boundaries():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [3], [3, 4]))
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3, 3],
        [4],
    ]


@pytest.mark.parametrize(
    ("max_words", "most_false"), [(1 << 22, 200), (30, 8000), (1, 9000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most_false):
    filtered_df = spark.range(10_000).filter(
        bloom_might_contain(F.col("id"), spark.range(1000), max_words)
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.count() <= 1000 + most_false
    )
