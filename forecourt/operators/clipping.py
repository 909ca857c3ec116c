"""Iterative sigma clipping: remove each trim's price outliers until none remain.

One Spark pass per iteration would be slow, and one task per trim would be unbounded in size. Each
pass therefore aggregates a trim's remaining prices into a fixed number of buckets. Iterating on the
bucket statistics is exact as long as every clipping bound falls between buckets. When a bound falls
inside a bucket, that trim needs another pass over the narrowed price range.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.asking_prices import PRICE_TOLERANCE
from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.workspace import materialize, prepare_lookup_for_join

_PASSTHROUGH_COLUMNS = ["id_che300", "listings", "rounds"]
_STATE_SCHEMA = (
    "id_che300 bigint, listings bigint, kept bigint, rounds int, mean_quotes double, min_quotes double,"
    " max_quotes double, settled boolean"
)


def sigma_clip_prices(
    clean_df: DataFrame, deviations: float = 3, num_buckets: int = 16_384
) -> DataFrame:
    """Return each trim's retained price count, mean and range, and the number of iterations that removed prices."""
    prices = materialize(
        collapse(clean_df.dropna(subset="id_che300"), "id_che300", "quotes")
    )
    pending = prices.groupBy("id_che300").agg(
        F.sum(WEIGHT_COLUMN).alias("listings"),
        F.lit(0).alias("rounds"),
        F.min("quotes").alias("min_quotes"),
        F.max("quotes").alias("max_quotes"),
    )
    converged_dfs = []
    while not converged_dfs or not pending.isEmpty():
        summaries = _summarise_buckets(prices, pending, num_buckets)
        state = materialize(
            summaries.mapInPandas(partial(_clip_batches, deviations), _STATE_SCHEMA)
        )
        converged_dfs.append(state.where("settled").drop("settled"))
        pending = state.where("NOT settled")
    return reduce(DataFrame.union, converged_dfs)


def _summarise_buckets(
    prices: DataFrame, ranges: DataFrame, num_buckets: int
) -> DataFrame:
    """Return one row per trim, with arrays of statistics for at most `num_buckets` + 1 buckets.

    The arrays hold each bucket's count, mean, sum of squared deviations, minimum and maximum.
    """
    price, weight, low, high = (
        F.col(name) for name in ("quotes", WEIGHT_COLUMN, "min_quotes", "max_quotes")
    )
    width = (high - low) / num_buckets
    lower_edge = low + F.zeroifnull(F.floor(F.try_divide(price - low, width))) * width
    offset = price - F.col("edge")
    count = F.sum(weight)
    offset_sum = F.sum(offset * weight)
    bucket_stats = {
        "counts": count,
        "means": F.col("edge") + offset_sum / count,
        "squares": F.greatest(
            F.sum(offset * offset * weight) - offset_sum * offset_sum / count,
            F.lit(0.0),
        ),
        "lows": F.min(price),
        "highs": F.max(price),
    }
    return (
        prices.join(prepare_lookup_for_join(ranges), "id_che300")
        .where(price.between(low, high))
        .withColumn("edge", lower_edge)
        .groupBy(*_PASSTHROUGH_COLUMNS, "edge")
        .agg(
            F.struct(
                *(value.alias(name) for name, value in bucket_stats.items())
            ).alias("bucket")
        )
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(F.collect_list("bucket").alias("buckets"))
        .select(*_PASSTHROUGH_COLUMNS, *(f"buckets.{name}" for name in bucket_stats))
    )


def _clip_batches(
    deviations: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [
                (trim.id_che300, trim.listings, *_clip(trim, deviations))
                for trim in batch.itertuples()
            ]
        )


def _clip(trim, deviations: float) -> tuple:
    """Clip until convergence or until a bound splits a bucket. Return the state fields from `kept` onwards."""
    buckets = np.stack([trim.counts, trim.means, trim.squares, trim.lows, trim.highs])
    iterations = trim.rounds
    while True:
        counts, means, sum_squares, lows, highs = buckets
        total = int(counts.sum())
        mean = counts @ means / total
        variance = (
            (sum_squares.sum() + counts @ (means - mean) ** 2) / (total - 1)
            if total > 1
            else np.inf
        )
        threshold = deviations * np.sqrt(variance) + PRICE_TOLERANCE
        low = max(lows.min(), mean - threshold)
        high = min(highs.max(), mean + threshold)
        in_bounds = (lows >= low) & (highs <= high)
        if in_bounds.all():
            return total, iterations, mean, low, high, True
        iterations += 1
        if (~in_bounds & (highs >= low) & (lows <= high)).any():
            return total, iterations, mean, low, high, False
        buckets = buckets[:, in_bounds]
