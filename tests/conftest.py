import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session, overriding
from tests.comparison import write_tables
from tests.crowded import generate_dense_tables

TABLES = (
    *(
        "listings",
        "trim_catalog",
        "project_config",
        "inventory",
        "financials",
        "adhoc_requests",
        "price_rates",
    ),
    *(
        "inventory_previous",
        "project_config_previous",
        "adhoc_history_primary",
        "adhoc_history_replica",
    ),
)
# Columns that are never null in any source.
_NON_NULL_COLUMNS = {
    "listings": {"load_time"},
    "trim_catalog": {"id_che300"},
    "price_rates": {"series", "province", "base_ratio", "per_year", "per_mile"},
    "adhoc_history_primary": {"add_date"},
    "adhoc_history_replica": {"add_date"},
}
_KEYED_TABLES = ("trim_catalog", "price_rates")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Write tables with nulls in about 1 in 30 cells, plus exact duplicates and duplicates with different nulls."""
    folder = tmp_path_factory.mktemp("rough")
    for table in TABLES:
        source = duckdb.read_parquet(f"{data_dir}/{table}.parquet")
        projection = ", ".join(
            (
                name
                if name in _NON_NULL_COLUMNS.get(table, ())
                else f"if(hash(concat(line, '{name}', variant)) % 30 = 0, NULL, {name}) AS {name}"
            )
            for name in source.columns
        )
        variants = (
            "[1]"
            if table in _KEYED_TABLES
            else "if(hash(line) % 20 = 0, [1, 1, 2], [1])"
        )
        with_duplicates = source.project("*, row_number() OVER () AS line").project(
            f"*, unnest({variants}) AS variant"
        )
        with_duplicates.project(projection).write_parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def crowded_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_dense_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        duckdb.read_parquet(f"{small_dir}/{table}.parquet").limit(0).write_parquet(
            f"{folder}/{table}.parquet"
        )
    return str(folder)


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that every operator uses its large-table code path."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
