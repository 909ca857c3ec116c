import random
import zlib
from collections import Counter, defaultdict

import pytest

from forecourt.llm import queries, sharding
from forecourt.llm.shard_quotas import Move, Quotas, compute_balancing_splits
from forecourt.llm.sharding import (
    ShardSettings,
    assign_shards,
    edge_cut_ratio,
    write_shards,
)
from tests.llm.corpus import (
    sort_rows,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def check_and_get_shard_sizes(manifest, rows) -> Counter:
    """Assert that each row has exactly one slot and each shard's slots are contiguous, then return bytes per shard."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        sort_rows((row.doc_id, row.size, row.text_crc32) for row in manifest)
        == expected
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def count_shards_per_text(manifest) -> Counter:
    return Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in manifest}
    )


def test_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    manifest = queries.balanced_shards(spark, data_dir).collect()
    shard_sizes = check_and_get_shard_sizes(
        manifest,
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect(),
    )
    assert [shard_sizes[shard] for shard in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.02
    )
    assert set(count_shards_per_text(manifest).values()) == {1}
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}


def test_oversized_duplicate_group_spans_few_shards_without_skew(
    spark, nothing_is_small
):
    rows = [
        (doc_id, "copy" * 5 if doc_id % 3 == 0 else f"{doc_id // 2:020}")
        for doc_id in range(6000)
    ]
    manifest = assign_shards(
        documents(spark, rows), settings=ShardSettings(shards=8)
    ).collect()
    shard_sizes = check_and_get_shard_sizes(manifest, rows)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.007
    )
    assert count_shards_per_text(manifest)[zlib.crc32(b"copy" * 5)] <= 4


def test_label_propagation_finds_communities_when_all_documents_are_linked(spark):
    rng = random.Random(1)
    rows = [(doc_id, f"{doc_id:05}") for doc_id in range(800)]
    edges = [
        (src, rng.randrange(src % 4, 800, 4)) for src in range(800) for _ in range(6)
    ]
    links_df = spark.createDataFrame(
        [(i, node) for i, edge in enumerate(edges) for node in edge], ["link", "doc_id"]
    )
    cut_ratios = []
    for rounds in (0, 12):
        manifest_df = assign_shards(
            documents(spark, rows),
            links_df,
            ShardSettings(4, slack=0.05, max_rounds=rounds),
        )
        assert list(
            check_and_get_shard_sizes(manifest_df.collect(), rows).values()
        ) == pytest.approx([1200] * 4, rel=0.05)
        shard_by_doc = dict(manifest_df.select("doc_id", "shard").collect())
        is_cut = [
            shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges if src != dst
        ]
        cut_ratios.append(
            edge_cut_ratio(links_df.distinct().join(manifest_df, "doc_id"))
        )
        assert cut_ratios[-1] == pytest.approx(sum(is_cut) / len(is_cut))
    assert cut_ratios[0] > 0.7 and cut_ratios[1] < 0.2


def test_edge_case_rows_are_assigned_slots_and_written_per_manifest(spark, tmp_path):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é🚗"),
        (None, "b"),
        (3, "same"),
        (3, "same"),
        (4, "same"),
        (5, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "7 AS shard", "7 AS size", "7 AS link"
    )
    manifest_df = assign_shards(docs_df, settings=ShardSettings(shards=3))
    assert check_and_get_shard_sizes(manifest_df.collect(), rows).keys() <= {0, 1, 2}
    write_shards(docs_df, manifest_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sort_rows(written_df["doc_id", "text"]) == sort_rows(rows)
    assert sort_rows(written_df["doc_id", "shard", "slot"]) == sort_rows(
        manifest_df["doc_id", "shard", "slot"]
    )


def test_empty_input_returns_empty_manifest(spark):
    assert assign_shards(documents(spark, [])).isEmpty()


def test_sharding_uses_no_python_udfs_and_is_independent_of_input_partitioning(
    spark, small_dir, monkeypatch
):
    plans, materialize = [], sharding.materialize
    monkeypatch.setattr(
        sharding,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert sort_rows(assign_shards(docs_df)) == sort_rows(
        assign_shards(docs_df.repartition(7))
    )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_quotas_allow_swaps_between_full_shards_and_reject_lowest_gain_first():
    outbound = Move(2, 0, 0, 1, 30)
    inbound = Move(0, 0, 1, 0, 30)
    extra = Move(1, 0, 0, 1, 10)
    assert Quotas(100, 0.05, ballast=0).refuse(
        [outbound, inbound, extra], [100, 100]
    ) == ([extra], [100, 100])


def test_shard_outflow_is_limited_to_what_unlinked_documents_can_refill():
    moves = [Move(0, 0, 0, target, 10) for target in (1, 2)]
    assert Quotas(100, 0.1, ballast=0).refuse(moves, [100, 100, 100])[1] == [
        90,
        100,
        110,
    ]
    assert Quotas(100, 0.1, ballast=30).refuse(moves, [90, 90, 90])[1] == [70, 100, 100]
    assert compute_balancing_splits([70, 120, 80], 30) == [20, 20]
