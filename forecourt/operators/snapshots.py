"""Load health checks and price stability metrics over the history of published snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.copies import WEIGHT_COLUMN, collapse

# Flag a load if its duplicate rate or its shortfall against the baseline row count exceeds this fraction.
ANOMALY_THRESHOLD = 0.2
_NEIGHBOUR_SNAPSHOTS = 3


def check_load_health(history: DataFrame, interval_days: int = 7) -> DataFrame:
    """Compare each snapshot's row count with a baseline and flag load anomalies.

    No reference copy of the table is required. `usual_rows` is the median distinct row count over the
    snapshot and the three on either side. `runs_missed` counts the runs missed since the previous snapshot.
    `finding` is 'repeated' for a duplicated or retried load and 'short' for an incomplete load.
    """
    row_counts = (
        collapse(history, *history.columns)
        .groupBy("add_date")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("row_count"), F.count("*").alias("distinct_rows")
        )
    )
    # An unpartitioned window is safe because there is at most one row per day.
    window = Window.orderBy("add_date")
    baseline = F.percentile("distinct_rows", 0.5).over(
        window.rowsBetween(-_NEIGHBOUR_SNAPSHOTS, _NEIGHBOUR_SNAPSHOTS)
    )
    runs_missed = F.zeroifnull(
        F.floor(
            (F.datediff("add_date", F.lag("add_date").over(window)) - 1) / interval_days
        )
    )
    row_threshold = F.col("distinct_rows") / (1 - ANOMALY_THRESHOLD)
    finding = F.when(row_threshold < F.col("row_count"), "repeated").when(
        row_threshold < F.col("usual_rows"), "short"
    )
    return row_counts.withColumns(
        {"usual_rows": baseline, "runs_missed": runs_missed}
    ).withColumn("finding", finding)


def summarise_price_revisions(
    history: DataFrame, keys: Sequence[str], change_threshold: float = 0.05
) -> DataFrame:
    """Summarise, per snapshot, how many priced keys have an earlier price and how much their prices changed.

    A key's price is its lowest positive `pm_price`. Changes are relative to the key's most recent earlier
    price. `large_changes` counts changes whose absolute value exceeds `change_threshold`.
    """
    quotes = (
        history.filter("pm_price > 0")
        .groupBy(*keys, "add_date")
        .agg(F.min("pm_price").alias("price"))
    )
    previous_price = F.lag("price").over(Window.partitionBy(*keys).orderBy("add_date"))
    return (
        quotes.withColumn("change", F.col("price") / previous_price - 1)
        .groupBy("add_date")
        .agg(
            F.count("*").alias("quotes"),
            F.count("change").alias("repeated_quotes"),
            F.avg("change").alias("mean_change"),
            F.avg(F.abs("change")).alias("mean_abs_change"),
            F.count_if(F.abs("change") > change_threshold).alias("large_changes"),
        )
    )
