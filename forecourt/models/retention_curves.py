"""File-based price model using median market retention by age, per series and province.

`save_curves` trains it on Spark. `load_curves` and `price_by_curves` are its setup and scoring functions,
and neither depends on Spark. The run configuration references them like any other custom model.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import DAYS_PER_YEAR
from forecourt.models.scoring import AUCTION_FACTOR
from forecourt.operators.ranking import exact_quantiles
from forecourt.workspace import materialize_table

_CURVE_POINTS_NAME = "curve_points"
# Maps each series to a list of (province, ages, retentions) curves.
Curves = dict[str, list[tuple[str, list[float], list[float]]]]


def curve_points(clean_df: DataFrame) -> DataFrame:
    """Compute median `retention` per series, province and one-year age bucket, with `age` at the bucket midpoint."""
    bucketed = clean_df.dropna(subset=["series", "province"]).withColumn(
        "age", F.floor("user_years") + 0.5
    )
    keys = ["series", "province", "age"]
    return exact_quantiles(bucketed, keys, "quotes_p", retention=0.5).select(
        *keys, "retention"
    )


def save_curves(clean_df: DataFrame, model_dir: str) -> DataFrame:
    """Write the `curve_points` to `model_dir` and return them."""
    return materialize_table(curve_points(clean_df), _CURVE_POINTS_NAME, model_dir)


def load_curves(folder: Path) -> Curves:
    """Load the curves from a local copy of the model files."""
    points = pq.read_table(folder / f"{_CURVE_POINTS_NAME}.parquet").sort_by("age")
    grouped = points.group_by(["series", "province"], use_threads=False)
    curves: Curves = {}
    for row in grouped.aggregate([("age", "list"), ("retention", "list")]).to_pylist():
        curves.setdefault(row["series"], []).append(
            (row["province"], row["age_list"], row["retention_list"])
        )
    return curves


def price_by_curves(requests: pd.DataFrame, curves: Curves) -> pd.DataFrame:
    """Multiply the new-car price by each retention curve of the series, linearly interpolated and clamped at the ends."""
    valid = requests.dropna(
        subset=[
            "series",
            "model_price",
            "select_regdate",
            "select_partition_month",
            "select_mile",
        ]
    )
    days = (valid["select_partition_month"] - valid["select_regdate"]).to_numpy(
        "timedelta64[D]"
    )
    ages = days.astype(float) / DAYS_PER_YEAR
    new_prices = valid["model_price"].to_numpy(float)
    predictions = [
        (indices, province, new_prices[indices] * np.interp(ages[indices], *points))
        for series, indices in valid.groupby("series").indices.items()
        for province, *points in curves.get(series, ())
    ]
    if not predictions:
        return pd.DataFrame()
    request_indices, provinces, prices = zip(*predictions)
    row_provinces = pa.array(provinces).take(
        np.repeat(np.arange(len(predictions)), list(map(len, request_indices)))
    )
    list_prices = np.concatenate(prices)
    columns = {
        "province": pd.arrays.ArrowExtensionArray(row_provinces),
        "fb": list_prices,
        "pm": AUCTION_FACTOR * list_prices,
    }
    return pd.DataFrame(columns, valid.index[np.concatenate(request_indices)])
