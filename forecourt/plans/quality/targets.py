"""Data quality checks on the tables in the target stores.

If no target is given, the checks read the ad-hoc valuation dumps in the data directory,
`adhoc_history_primary` and `adhoc_history_replica`.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import snapshots
from forecourt.operators.valuation import QUOTE_KEY
from forecourt.plans.refresh import compare_targets
from forecourt.schemas import ADHOC_VALUATION, Table
from forecourt.sources.store import FolderStore, Store


def target_divergence(
    spark: SparkSession,
    data_dir: str,
    table: Table = ADHOC_VALUATION,
    primary: Store | None = None,
    replica: Store | None = None,
) -> DataFrame:
    """Return the rows of a published table whose occurrence counts differ between primary and replica."""
    primary = primary or _open_history_dump(spark, data_dir, "primary")
    replica = replica or _open_history_dump(spark, data_dir, "replica")
    return compare_targets(primary, replica, table)


def snapshot_load_health(
    spark: SparkSession,
    data_dir: str,
    table: Table = ADHOC_VALUATION,
    primary: Store | None = None,
) -> DataFrame:
    """Flag weekly loads of a dated table that appear missing, duplicated or incomplete, using only one target."""
    return snapshots.check_load_health(
        (primary or _open_history_dump(spark, data_dir, "primary")).read(table)
    )


def quote_revisions(
    spark: SparkSession, data_dir: str, primary: Store | None = None
) -> DataFrame:
    """Summarise how each week's ad-hoc quotes changed from the previous quotes for the same requests."""
    return snapshots.summarise_price_revisions(
        (primary or _open_history_dump(spark, data_dir, "primary")).read(
            ADHOC_VALUATION
        ),
        QUOTE_KEY,
    )


def _open_history_dump(spark: SparkSession, data_dir: str, target_name: str) -> Store:
    return FolderStore(
        spark, data_dir, tables={ADHOC_VALUATION.name: f"adhoc_history_{target_name}"}
    )
