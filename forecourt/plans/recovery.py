"""Recover a target after an outage or a bad load, and verify the result."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.refresh import CONTROL_COLUMNS, compare_targets, sum_by_key
from forecourt.schemas import Table
from forecourt.sources.publishing import Destination
from forecourt.sources.store import SNAPSHOT_COLUMN, Store
from forecourt.workspace import materialize


def resync(source: Store, target: Store, table: Table) -> DataFrame:
    """Sync a published table from the healthy `source` store to `target`, copying only snapshots that differ.

    A snapshot that differs in any row is fully overwritten, and one missing from the source is deleted.
    An undated table is treated as one snapshot with a null date. Nothing is written if the stores match.

    The report has one row per snapshot: the `action` taken, the target's `rows_before`, `missing_rows`
    and `surplus_rows`, and the `rows_copied`. The target is then read back for its `rows_after`,
    their control `total` and whether it now `agrees` with the source.
    """

    def ensure_snapshot_column(df: DataFrame) -> DataFrame:
        return (
            df
            if table.dated
            else df.withColumn(SNAPSHOT_COLUMN, F.lit(None).cast("date"))
        )

    source_df, one = source.read(table), F.lit(1)
    diff_df = ensure_snapshot_column(
        materialize(compare_targets(source, target, table))
    )
    count_diff = F.col("primary_copies") - F.col("replica_copies")
    pre_sync_df = materialize(
        sum_by_key(
            SNAPSHOT_COLUMN,
            rows_wanted=(ensure_snapshot_column(source_df), one),
            rows_before=(ensure_snapshot_column(target.read(table)), one),
            missing_rows=(diff_df, F.greatest(count_diff, F.lit(0))),
            surplus_rows=(diff_df, F.greatest(-count_diff, F.lit(0))),
        )
    )
    is_out_of_sync = F.col("missing_rows") + F.col("surplus_rows") > 0
    if dates_to_sync := [
        snapshot_date
        for (snapshot_date,) in pre_sync_df.filter(is_out_of_sync)
        .select(SNAPSHOT_COLUMN)
        .collect()
    ]:
        if None in dates_to_sync:
            target.replace(table, source_df)
        else:
            target.replace_snapshots(table, source_df, dates_to_sync)
        diff_df = ensure_snapshot_column(compare_targets(source, target, table))

    target_df = ensure_snapshot_column(target.read(table))
    metrics_df = sum_by_key(
        SNAPSHOT_COLUMN,
        **{name: (pre_sync_df, F.col(name)) for name in pre_sync_df.columns[1:]},
        rows_after=(target_df, one),
        total=(target_df, F.zeroifnull(CONTROL_COLUMNS[table]).cast("double")),
        still_differing=(diff_df, one),
    )
    action = F.when(F.col("rows_before") == 0, "added").when(
        F.col("rows_wanted") == 0, "removed"
    )
    return metrics_df.select(
        SNAPSHOT_COLUMN,
        action.when(is_out_of_sync, "replaced").otherwise("kept").alias("action"),
        "rows_before",
        "missing_rows",
        "surplus_rows",
        F.when(is_out_of_sync, F.col("rows_wanted")).otherwise(0).alias("rows_copied"),
        "rows_after",
        "total",
        (F.col("still_differing") == 0).alias("agrees"),
    )


def build_delivery_report(destination: Destination, target_name: str) -> DataFrame:
    """Report each journal result's delivery `outcome` for a target, with row counts and control totals for both.

    `row_count` and `total` describe the result stored in the journal. `held_rows` and `held_total` are read
    back from the target: from the run date's snapshot of a dated table, and otherwise from the whole table.
    """
    journal = destination.journal
    store = destination.targets[target_name]
    results = [result for result in journal.results() if target_name in result.outcomes]
    if not results:
        raise ValueError(f"The journal has no run for {target_name}")
    target_tables = {
        table: store.read(table) for table in {result.table for result in results}
    }
    amount_dfs = []
    for index, result in enumerate(results):
        snapshot_filter = (
            F.col(SNAPSHOT_COLUMN) == result.run_date
            if result.table.dated
            else F.lit(True)
        )
        amount_expr = f"double({CONTROL_COLUMNS[result.table]}) AS amount"
        for is_target, df in (
            (False, journal.rows(result)),
            (True, target_tables[result.table]),
        ):
            amount_dfs.append(
                df.filter(snapshot_filter).selectExpr(
                    f"{index} AS number", f"{is_target} AS is_held", amount_expr
                )
            )

    totals_df = (
        reduce(DataFrame.union, amount_dfs)
        .groupBy("number")
        .agg(
            F.expr("count_if(NOT is_held) AS row_count"),
            F.expr("sum(amount) FILTER (WHERE NOT is_held) AS total"),
            F.expr("count_if(is_held) AS held_rows"),
            F.expr("sum(amount) FILTER (WHERE is_held) AS held_total"),
        )
    )
    labels = [
        [str(result.run_date), result.table.name, result.outcomes[target_name]]
        for result in results
    ]
    labels_df = store.spark.range(1).select(
        F.posexplode(F.lit(labels)).alias("number", "label")
    )
    label_exprs = [
        "date(label[0]) AS run_date",
        "label[1] AS table_name",
        "label[2] AS outcome",
    ]
    return (
        labels_df.join(totals_df, "number", "left")
        .selectExpr(*label_exprs, *totals_df.columns[1:])
        .fillna(0)
    )
