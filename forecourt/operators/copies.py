"""Frequency weights: an optional `copies` column holds the number of identical rows each row represents.

Operators that count or average apply these weights, so a job can pre-aggregate its input before a
shuffle or a model call without changing any result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "copies"


def copies(df: DataFrame) -> Column:
    """Return the weight column, or a literal 1 if the DataFrame is unweighted."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def row_count(df: DataFrame) -> Column:
    """Return an aggregate expression for the weighted row count."""
    return F.sum(copies(df))


def collapse(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Aggregate to one weighted row per combination of `columns`. Hot keys are combined before the shuffle."""
    return df.groupBy(*columns).agg(row_count(df).alias(WEIGHT_COLUMN))


def repeat(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times, dropping it if `count` is 0 or null. Intended for small counts."""
    return df.withColumn(
        "repeat", F.explode(F.array_repeat(F.lit(True), count.cast("int")))
    ).drop("repeat")
