"""Backfill the history of the market metrics, which the weekly run overwrites."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.market_history import weekly_dates, compute_weekly_metrics
from forecourt.plans import RUN_DATE
from forecourt.schemas import LOADED_LISTINGS, MARKET_HISTORY, PROJECT_CONFIG
from forecourt.sources.store import FolderStore, Store, read_tables
from forecourt.workspace import make_scratch_path


def market_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first_run_date: date | None = None,
    history_store: Store | None = None,
) -> DataFrame:
    """Recompute each week's market metrics from the listings known at the time, and return the full history.

    The backfill runs from `first_run_date` (default: 51 weeks earlier) to `run_date`. Each week overwrites
    only its own snapshot, so the backfill is idempotent and can run in batches, in any order.
    """
    first_run_date = first_run_date or run_date - timedelta(weeks=51)
    history_store = history_store or FolderStore(
        spark, make_scratch_path(spark, "history")
    )
    metrics_df = compute_weekly_metrics(
        *read_tables(spark, data_dir, LOADED_LISTINGS, PROJECT_CONFIG),
        first_run_date,
        run_date
    )
    history_store.replace_snapshots(
        MARKET_HISTORY, metrics_df, weekly_dates(first_run_date, run_date)
    )
    return history_store.read(MARKET_HISTORY).selectExpr(
        "add_date AS run_date", "* EXCEPT (add_date)"
    )
