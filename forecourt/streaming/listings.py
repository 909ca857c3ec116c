"""Streaming jobs for incoming listings. Each job stores its output table and checkpoint under `folder`."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import day_of
from forecourt.functions.numbers import clamp, row_digest
from forecourt.models.scoring import RETENTION_LIMITS, rate_card_retention
from forecourt.operators.ads import AD_KEY, AD_KEY_DDL, merge_spells
from forecourt.operators.cleaning import CLEAN_COLUMNS, clean_listings
from forecourt.operators.comparables import get_exact_comparables
from forecourt.operators.supply import count_supply, filter_watched_supply
from forecourt.schemas import PROVINCE_SUPPLY
from forecourt.sources.versioned import ROWS_PER_BUCKET, VersionedTable
from forecourt.streaming.job import BatchLog, StreamJob

_ALERT_DETAILS = [
    "car_platform",
    "id_che300",
    "province",
    "location",
    "update_time",
    "user_years",
    "mile",
    "quotes",
]
_LISTING_SESSION_DDL = (
    f"{AD_KEY_DDL}, first_seen timestamp_ntz, last_seen timestamp_ntz, updates bigint, first_quotes double,"
    " last_quotes double"
)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys` without a watermark. The state holds a 32-byte digest per distinct key.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so each task deduplicates
    locally first. This prevents a heavily duplicated key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["digest"].dictionary_encode().indices, return_index=True
                )[1]
            )

    # Adding zero normalizes -0.0 to 0.0, so equal values get the same digest.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    hashed_df = df.withColumns(normalized_doubles).withColumn(
        "digest", row_digest(*keys)
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def distinct_clean_listings(
    listings: DataFrame, run_date: date, folder: str
) -> StreamJob:
    """Build a job that appends each distinct cleaned listing once, however late its duplicates arrive."""
    cleaned_df = clean_listings(listings, run_date)
    table = BatchLog(
        listings.sparkSession, f"{folder}/table", cleaned_df.schema.toDDL()
    )
    return StreamJob(
        deduplicate_stream(cleaned_df, CLEAN_COLUMNS),
        "append",
        table.append,
        table,
        folder,
        large_state=True,
    )


def province_supply(
    listings: DataFrame, config: DataFrame, run_date: date, folder: str
) -> StreamJob:
    """Build a job that maintains supply counts for watched series.

    All series are counted, so a series added to the watchlist later includes its earlier listings.
    """
    table = VersionedTable(
        listings.sparkSession, f"{folder}/table", PROVINCE_SUPPLY.ddl
    )

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        table.replace(filter_watched_supply(counts), batch_id)

    counts = count_supply(clean_listings(listings, run_date), config)
    return StreamJob(counts, "complete", process_batch, table, folder)


def watched_weekly_prices(
    listings: DataFrame, config: DataFrame, run_date: date, folder: str
) -> StreamJob:
    """Build a job that upserts weekly price stats per watched trim. Late listings update their event-time week."""
    week = F.trunc(day_of("update_time"), "week").alias("week_start")
    weekly_stats = (
        get_exact_comparables(clean_listings(listings, run_date), config)
        .groupBy("id_che300", week)
        .agg(
            F.count("*").alias("listings"),
            F.min("quotes").alias("min_quotes"),
            F.avg("quotes").alias("mean_quotes"),
            F.max("quotes").alias("max_quotes"),
        )
    )
    table = VersionedTable(
        listings.sparkSession,
        f"{folder}/table",
        weekly_stats.schema.toDDL(),
        ["id_che300", "week_start"],
    )
    return StreamJob(weekly_stats, "update", table.upsert, table, folder)


def feed_health(
    listings: DataFrame, folder: str, late_after: timedelta = timedelta(hours=168)
) -> StreamJob:
    """Build a job that tracks each platform's daily volume, late, future-dated and undated rows, and load gaps."""
    update_time = F.col("update_time")
    load_time = F.col("load_time")
    daily_stats = listings.groupBy(
        "car_platform", day_of("load_time").alias("load_day")
    ).agg(
        F.count("*").alias("received"),
        F.count_if(load_time > update_time + F.lit(late_after)).alias("late"),
        F.count_if(update_time > load_time).alias("future_dated"),
        F.count_if(update_time.isNull()).alias("undated"),
    )
    table = VersionedTable(
        listings.sparkSession,
        f"{folder}/table",
        f"{daily_stats.schema.toDDL()}, silent_days int",
    )

    def process_batch(all_daily_stats: DataFrame, batch_id: int) -> None:
        previous_day = F.lag("load_day").over(
            Window.partitionBy("car_platform").orderBy("load_day")
        )
        table.replace(
            all_daily_stats.withColumn(
                "silent_days", F.zeroifnull(F.datediff("load_day", previous_day) - 1)
            ),
            batch_id,
        )

    return StreamJob(daily_stats, "complete", process_batch, table, folder)


def ad_spells(
    listings: DataFrame, run_date: date, folder: str, bucket_rows: int = ROWS_PER_BUCKET
) -> StreamJob:
    """Build a job that sessionizes each ad's time on the market. Late events can extend a session or merge two.

    Any event can lower a price, but only the first per ad and timestamp counts as an update. Each batch writes
    its own events as sessions without reading earlier ones; the table merges sessions that belong together.
    """
    table_options = {"bucket_rows": bucket_rows, "fold": merge_spells}
    table = VersionedTable(
        listings.sparkSession,
        f"{folder}/table",
        _LISTING_SESSION_DDL,
        AD_KEY,
        **table_options,
    )
    events = clean_listings(listings, run_date).select(*AD_KEY, "update_time", "quotes")
    distinct_events = deduplicate_stream(events, [*AD_KEY, "update_time"])
    flagged_events = distinct_events.withColumn("updates", F.lit(1)).union(
        events.withColumn("updates", F.lit(0))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_exprs = ("update_time AS first_seen", "update_time AS last_seen")
        sessions = batch_df.selectExpr(
            *AD_KEY,
            *time_exprs,
            "updates",
            "quotes AS first_quotes",
            "quotes AS last_quotes",
        )
        table.upsert(sessions, batch_id)

    return StreamJob(
        flagged_events, "append", process_batch, table, folder, large_state=True
    )


def bargain_alerts(
    listings: DataFrame,
    config: DataFrame,
    rates: DataFrame,
    run_date: date,
    folder: str,
    share: float = 0.8,
) -> StreamJob:
    """Build a job that appends an alert for each watched listing priced below `share` of the rate card price, `fb`."""
    retention = clamp(
        rate_card_retention(F.col("user_years"), F.col("mile")), *RETENTION_LIMITS
    )
    alerts = (
        get_exact_comparables(clean_listings(listings, run_date), config)
        .join(rates, ["series", "province"])
        .withColumn("fb", F.col("model_price") * retention)
        .filter(F.col("quotes") < F.col("fb") * share)
        .select(*_ALERT_DETAILS, "fb")
    )
    table = BatchLog(listings.sparkSession, f"{folder}/table", alerts.schema.toDDL())
    return StreamJob(alerts, "append", table.append, table, folder)
