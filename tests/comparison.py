"""Comparing a query's result with what DuckDB makes of the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Store hand-built tables as a data folder."""
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Same columns in the same order and types, and the same bag of rows up to `tolerance` in doubles."""
    found = actual.toArrow()
    assert [(field.name, field.type) for field in found.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _normalize_and_sort(found),
        _normalize_and_sort(expected),
        rtol=1e-9,
        atol=tolerance,
    )


def _normalize_and_sort(table: pa.Table) -> pd.DataFrame:
    """Everything but doubles becomes text, which compares exactly and sorts the same from either engine."""
    doubles = [field.name for field in table.schema if pa.types.is_floating(field.type)]
    exact = [name for name in table.column_names if name not in doubles]
    as_text = pa.schema(
        [
            (name, pa.float64() if name in doubles else pa.string())
            for name in table.column_names
        ]
    )
    frame = table.cast(as_text).to_pandas()
    order = frame.assign(
        **{name: (frame[name] + np.pi).round(6) for name in doubles}
    ).sort_values(exact + doubles)
    return frame.loc[order.index].reset_index(drop=True)
