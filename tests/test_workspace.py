"""Tests for intermediate table storage and query plan properties that must hold at any data size."""

from types import SimpleNamespace

import pytest

from forecourt import workspace
from forecourt.operators import comparables, supply
from forecourt.plans.inputs import read_clean, read_market, value_cars
from forecourt.session import overriding
from tests.rows import RUN_DATE


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = workspace.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file_path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(supply.series_counts(read_clean(spark, data_dir, RUN_DATE)))
    assert (
        "LessThan(mile,50.0)" in plan
        and "GreaterThanOrEqual(update_time,2017-10-01" in plan
    )
    assert "color" not in plan


def test_comparables_does_not_shuffle_listings_above_broadcast_threshold(
    spark, data_dir, plan_of
):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        plan = plan_of(comparables.comparables(*read_market(spark, data_dir, RUN_DATE)))
    assert "SortMergeJoin" not in plan and plan.count("listings.parquet") == 1


def test_valuation_avoids_python_udfs_and_forced_broadcasts(
    spark, small_dir, nothing_is_small, plan_of
):
    plan = plan_of(value_cars(spark, small_dir, RUN_DATE))
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "Broadcast", "Cartesian")
        if keyword in plan
    ]
