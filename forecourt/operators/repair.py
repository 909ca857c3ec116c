"""Repair listings using the catalog and other listings, so fewer are dropped or split across groups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import loose_label
from forecourt.operators.cleaning import (
    CLEAN_COLUMNS,
    DEFAULT_RULES,
    CleaningRules,
    is_clean,
    add_retention_ratio,
)
from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.schemas import TRIM_CATALOG
from forecourt.workspace import prepare_lookup_for_join

_WHITESPACE_CHARS = " \N{IDEOGRAPHIC SPACE}"


def enrich_from_catalog(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overwrite each listing's trim attributes with non-null catalog values and add `matched_by`.

    Trims are matched by 'id', falling back to 'name', which ignores spaces and ASCII case and picks
    the smallest matching id. Unmatched listings are labelled 'none' and left unchanged.
    """
    trim = F.struct(*TRIM_CATALOG.columns)
    normalised_name = loose_label(F.col("model_name"), _WHITESPACE_CHARS)
    by_id = catalog.select("id_che300", trim.alias("by_id"))
    by_name = catalog.groupBy(normalised_name.alias("loose_name")).agg(
        F.min_by(trim, "id_che300").alias("by_name")
    )
    joined = (
        listings.join(by_id, "id_che300", "left")
        .withColumn("loose_name", F.when(F.isnull("by_id"), normalised_name))
        .join(prepare_lookup_for_join(by_name), "loose_name", "left")
    )
    updates = {
        column: F.coalesce(f"by_id.{column}", f"by_name.{column}", column)
        for column in TRIM_CATALOG.columns
    }
    matched_by = (
        F.when(F.isnotnull("by_id"), "id")
        .when(F.isnotnull("by_name"), "name")
        .otherwise("none")
    )
    return joined.withColumns(updates).select(
        *listings.columns, matched_by.alias("matched_by")
    )


def get_modal_provinces(listings: DataFrame) -> DataFrame:
    """Return the most frequent `province` per `location`, breaking ties in ascending code point order."""
    counts = collapse(
        listings.dropna(subset=["location", "province"]), "location", "province"
    )
    return counts.groupBy("location").agg(
        F.min(F.struct(-F.col(WEIGHT_COLUMN), "province"))["province"].alias("province")
    )


def assign_provinces(listings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Look up each listing's `province` by `location`, keeping the existing value if there is no match."""
    lookup = prepare_lookup_for_join(
        provinces.withColumnRenamed("province", "usual_province")
    )
    joined = listings.join(lookup, "location", "left").withColumn(
        "province", F.coalesce("usual_province", "province")
    )
    return joined.select(listings.columns)


def repair_listings(
    listings: DataFrame,
    catalog: DataFrame,
    run_date: date,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Repair trim attributes and provinces, then return the listings that pass the cleaning rules.

    Adds `matched_by` and a `recovered` flag for listings that failed the rules before repair.
    """
    is_valid = is_clean(run_date, rules)
    flagged = add_retention_ratio(listings).withColumn(
        "recovered", ~is_valid.eqNullSafe(True)
    )
    repaired = assign_provinces(
        enrich_from_catalog(flagged, catalog), get_modal_provinces(listings)
    )
    return (
        add_retention_ratio(repaired)
        .filter(is_valid)
        .select(*CLEAN_COLUMNS, "matched_by", "recovered")
    )
