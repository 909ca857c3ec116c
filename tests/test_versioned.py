from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.session import overriding
from forecourt.sources.versioned import VersionedTable
from tests.damage import unreadable
from tests.rows import to_multiset, make_df


def count_input_file_rows(spark, rows) -> int:
    """Return the total row count of a DataFrame's input files."""
    return spark.read.parquet(*rows.inputFiles()).count()


def totals(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize("bucket_rows", [1000, 8])
def test_upsert_replaces_all_rows_for_a_key_across_compactions(
    spark, tmp_path, bucket_rows
):
    table = VersionedTable(
        spark, str(tmp_path), "key string, value int", ["key"], bucket_rows=bucket_rows
    )
    expected = {}
    bulk_changes = {str(i): [i] for i in range(30)}
    batches = [
        {"a": [1, 2], None: [3], **bulk_changes},
        {"a": [4], "b": [5]},
        {None: [6, 7]},
        {},
        {"b": [8], **bulk_changes},
    ]
    for version, changes in enumerate(batches):
        table.upsert(
            make_df(
                table.ddl, ((key, value) for key in changes for value in changes[key])
            ),
            version,
        )
        expected.update(changes)
        assert to_multiset(table.read()) == {
            (key, value): 1 for key in expected for value in expected[key]
        }
        assert set(
            to_multiset(table.read(only=make_df("key string", [(None,)])), "value")
        ) == set(expected[None])
    assert len(table.expired()) == len(batches) - 1


def test_small_batches_have_low_read_and_write_amplification(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], bucket_rows=1000
    )
    table.upsert(spark.range(60_000).selectExpr("id AS key", "0 AS value"), 0)
    for version in range(1, 9):
        table.upsert(make_df(table.ddl, [(version, version), (500, version)]), version)

    result_df = table.read(only=make_df("key int", [(3,), (500,)]))
    assert (
        to_multiset(result_df) == {(3, 3): 1, (500, 8): 1}
        and count_input_file_rows(spark, result_df) < 2200
    )
    rows_written = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count()
    assert (
        rows_written < 60_100
        and len({Path(file).parent.parent for file in table.read().inputFiles()}) <= 4
    )


def test_uncommitted_versions_are_ignored_and_committed_versions_are_immutable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "value int")
    table.replace(make_df(table.ddl, [(1,)]), 0)
    # Simulate the partial output of an interrupted write.
    uncommitted_dir = tmp_path / "version=000000000001-0-1-1" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.latest_version(), to_multiset(table.read()), table.expired()) == (
        0,
        {1: 1},
        [],
    )
    table.replace(make_df(table.ddl, [(2,)]), 1)
    table.replace(make_df(table.ddl, [(3,)]), 1)
    assert to_multiset(table.read()) == {2: 1}


def test_narrow_key_range_lookup_scans_under_ten_percent_of_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["id"], ranged=True)
    table.upsert(spark.range(4_000_000), 0)
    result_df = table.read(only=spark.range(3_990_000, 4_000_000, 10))
    assert (
        result_df.count() == 1000 and count_input_file_rows(spark, result_df) < 400_000
    )


def test_rows_are_aggregated_exactly_once_across_versions_and_retries(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "value bigint, key int", ["key"], fold=totals
    )
    expected = Counter()
    for version, keys in enumerate(
        [[*range(20), None, None], [1, 1, None], [1, 30], [], range(10, 40)]
    ):
        for _ in range(2):
            table.upsert(make_df(table.ddl, ((1, key) for key in keys)), version)
        expected.update(keys)
        assert to_multiset(table.read(), "key", "value") == Counter(expected.items())
        assert to_multiset(table.read(only=make_df("key int", [(None,)])), "value") == {
            expected[None]: 1
        }


def test_aggregating_upsert_of_scattered_keys_does_not_read_existing_rows(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], fold=totals
    )
    table.upsert(spark.range(4_000_000).selectExpr("id AS key", "1 AS value"), 0)
    with unreadable(tmp_path):
        for version in (1, 2):
            table.upsert(
                spark.range(0, 4_000_000, 4000).selectExpr("id AS key", "1 AS value"),
                version,
            )
    assert to_multiset(table.read().groupBy("value").count()) == {
        (1, 3_999_000): 1,
        (3, 1000): 1,
    }


@pytest.mark.parametrize(("fold", "updated"), [(None, 5), (totals, 6)])
def test_read_after_small_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, fold, updated
):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], fold=fold
    )
    table.upsert(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key", "1 AS value"), 0
    )
    table.upsert(make_df(table.ddl, [(None, 5), (7, 5), (-1, 9)]), 1)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        result_df = table.read()
        plan = result_df._jdf.queryExecution().executedPlan().inputPlan()
        assert "hashpartitioning" not in plan.children().last().toString()
        assert to_multiset(result_df.groupBy("value").count()) == {
            (1, 19_998): 1,
            (updated, 2): 1,
            (9, 1): 1,
        }


def test_similar_sized_batches_are_compacted_in_groups(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        ["key"],
        bucket_rows=2000,
        fold=totals,
    )
    for version in range(8):
        keys_df = spark.range(version * 1000, version * 1000 + 1001)
        table.upsert(keys_df.selectExpr("xxhash64(id) AS key", "1 AS value"), version)
    assert to_multiset(table.read().groupBy("value").count()) == {
        (1, 7994): 1,
        (2, 7): 1,
    }
    lookup_keys_df = spark.range(0, 8001, 1000).selectExpr("xxhash64(id) AS key")
    assert to_multiset(table.read(only=lookup_keys_df), "value") == {1: 2, 2: 7}
    rows_written = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count()
    assert (
        rows_written < 2 * 8001
        and len({Path(file).parent.parent for file in table.read().inputFiles()}) <= 4
    )
