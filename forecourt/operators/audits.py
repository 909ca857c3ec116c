"""Data quality checks for inputs that are inconsistent, or that cause cars to be dropped, duplicated or misvalued."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import DAYS_PER_YEAR, day_of
from forecourt.functions.numbers import clamp
from forecourt.functions.text import loose_label
from forecourt.models.scoring import RETENTION_LIMITS, PriceModel, rate_card_retention
from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.operators.joins import join_null_safe
from forecourt.operators.ranking import GROUP_SIZE, exact_quantiles
from forecourt.operators.requests import (
    CAR_MILEAGE_PER_YEAR,
    CONFIG_KEY,
    is_placeholder,
    count_registration_dates,
    modal_date,
)
from forecourt.operators.valuation import (
    attach_prices,
    build_weighted_requests,
    predict,
)
from forecourt.schemas import KM_PER_MILEAGE_UNIT
from forecourt.workspace import prepare_lookup_for_join

CATALOG_FIELDS = ("brand", "series", "model_year", "model_name", "model_price", "auto")


def count_catalog_mismatches(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, per site and field, the listings whose value is missing or differs from the trim's catalog entry."""
    field_counts = []
    for name in CATALOG_FIELDS:
        listing_value = F.col(f"listed.{name}")
        catalog_value = F.col(f"official.{name}")
        field_counts.append(
            F.struct(
                F.lit(name).alias("field_name"),
                F.count(catalog_value).alias("compared"),
                F.count_if(catalog_value.isNotNull() & listing_value.isNull()).alias(
                    "missing"
                ),
                F.count_if(listing_value != catalog_value).alias("differing"),
            )
        )
    joined = listings.alias("listed").join(catalog.alias("official"), "id_che300")
    per_site = joined.groupBy("car_platform").agg(
        F.array(*field_counts).alias("tallies")
    )
    return per_site.select("car_platform", F.inline("tallies"))


def compute_rate_card_drift(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the rate card's coverage, bias and MAE per series. Positive bias means it overestimates retention."""
    error = clamp(
        rate_card_retention(F.col("user_years"), F.col("mile")), *RETENTION_LIMITS
    ) - F.col("quotes_p")
    with_rates = (
        clean.dropna(subset="series")
        .join(rates, ["series", "province"], "left")
        .withColumn("excess", error)
    )
    return with_rates.groupBy("series").agg(
        F.count("*").alias("listings"),
        F.count("excess").alias("rated_listings"),
        F.avg("excess").alias("bias"),
        F.avg(F.abs("excess")).alias("mae"),
    )


def _count_cars_per_config_key(inventory: DataFrame) -> DataFrame:
    return (
        inventory.dropna(subset=CONFIG_KEY)
        .groupBy(*CONFIG_KEY)
        .agg(F.count("*").alias("car_rows"))
    )


def unmapped_projects(inventory: DataFrame, config: DataFrame) -> DataFrame:
    """Return the projects that have cars but no configuration, with one row per distinct project and name."""
    projects = (
        inventory.dropna(subset="belong_project")
        .select("belong_project", "project_name")
        .distinct()
    )
    return projects.join(
        prepare_lookup_for_join(config.select("belong_project").distinct()),
        "belong_project",
        "left_anti",
    )


def find_duplicate_config_keys(inventory: DataFrame, config: DataFrame) -> DataFrame:
    """Find duplicate configuration keys, with the number of inventory rows that each fans out in a join."""
    key_counts = (
        config.dropna(subset=CONFIG_KEY)
        .groupBy(*CONFIG_KEY)
        .agg(
            F.count("*").alias("config_rows"),
            F.count_distinct("id_che300").alias("trims"),
            F.count_distinct("is_future").alias("stages"),
        )
    )
    return (
        key_counts.filter("config_rows > 1")
        .join(_count_cars_per_config_key(inventory), CONFIG_KEY, "left")
        .fillna({"car_rows": 0})
    )


def config_suggestions(inventory: DataFrame, config: DataFrame) -> DataFrame:
    """Suggest, for each unconfigured car type, the trim most often mapped to its label across all projects."""
    label = loose_label(F.col("type_name"))
    unconfigured = _count_cars_per_config_key(inventory).join(
        config.select(CONFIG_KEY).distinct(), CONFIG_KEY, "left_anti"
    )
    trim_counts = collapse(
        config.dropna(subset="id_che300"), label.alias("label"), "id_che300"
    )
    top_trims = trim_counts.groupBy("label").agg(
        F.min(F.struct(-F.col(WEIGHT_COLUMN), "id_che300"))["id_che300"].alias(
            "suggested_trim"
        ),
        F.max(WEIGHT_COLUMN).alias("votes"),
    )
    suggestions = unconfigured.join(
        prepare_lookup_for_join(top_trims), label == F.col("label"), "left"
    )
    return suggestions.drop("label").fillna({"votes": 0})


def ledger_reconciliation(inventory: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the cars that do not have exactly one row in each table, and flag those with conflicting rows."""

    def count_rows_per_car(df: DataFrame, prefix: str, *extra_aggs) -> DataFrame:
        versions = collapse(df.dropna(subset="car_id"), *df.columns).groupBy("car_id")
        return versions.agg(
            F.sum(WEIGHT_COLUMN).alias(f"{prefix}_rows"),
            F.count("*").alias(f"{prefix}_versions"),
            *extra_aggs,
        )

    cost_spread = (F.max("cost") - F.min("cost")).alias("cost_spread")
    has_conflict = (F.greatest("inventory_versions", "financial_versions") > 1).alias(
        "conflicting"
    )
    return (
        count_rows_per_car(inventory, "inventory")
        .join(
            count_rows_per_car(financials, "financial", cost_spread), "car_id", "full"
        )
        .fillna({"inventory_rows": 0, "financial_rows": 0})
        .filter("inventory_rows != 1 OR financial_rows != 1")
        .select(
            "car_id", "inventory_rows", "financial_rows", "cost_spread", has_conflict
        )
    )


def find_unvalued_cars(
    inventory: DataFrame,
    financials: DataFrame,
    config: DataFrame,
    model: PriceModel,
    run_date: date,
) -> DataFrame:
    """Find the cars without an auction value, with the first pipeline step that drops each one."""
    requests = build_weighted_requests(inventory, config, run_date)
    config_keys = prepare_lookup_for_join(
        config.select(CONFIG_KEY).distinct().withColumn("configured", F.lit(True))
    )
    inventory_flags = inventory.join(config_keys, CONFIG_KEY, "left").selectExpr(
        "car_id", "true AS owned", "configured"
    )
    request_flags = attach_prices(requests, predict(requests, model)).selectExpr(
        "car_id", "true AS requested", "pm_price IS NOT NULL AS priced"
    )
    financial_flags = financials.selectExpr("car_id", "true AS booked")

    flag_by_reason = {
        "no_config": "configured",
        "no_cohort": "requested",
        "no_financials": "booked",
        "no_price": "priced",
    }
    reason = F.coalesce(
        *(F.when(F.count_if(flag) == 0, name) for name, flag in flag_by_reason.items())
    )
    return (
        inventory_flags.unionByName(request_flags, allowMissingColumns=True)
        .unionByName(financial_flags, allowMissingColumns=True)
        .groupBy("car_id")
        .agg(F.when(F.bool_or("owned"), reason).alias("reason"))
        .dropna()
    )


def audit_registration_imputation(requests: DataFrame) -> DataFrame:
    """Report the date imputed for each trim's placeholders and its frequency. Expects requests before imputation."""
    date_counts = count_registration_dates(requests.dropna(subset="select_model_id"))
    is_mode = F.col("votes") == F.max("votes").over(
        Window.partitionBy("select_model_id")
    )
    return (
        date_counts.withColumn("leads", is_mode)
        .groupBy("select_model_id")
        .agg(
            F.sum("votes").alias("requests"),
            F.sum(F.when(is_placeholder(), F.col("votes")).otherwise(0)).alias(
                "placeholders"
            ),
            modal_date(),
            F.max("votes").alias("votes"),
            (F.count_if("leads") > 1).alias("tied"),
        )
    )


def mileage_rule_check(inventory: DataFrame, run_date: date) -> DataFrame:
    """Compute, per project, the median annual odometer mileage and the number of cars above the assumed mileage."""
    reading_date = F.coalesce(
        F.when(F.col("is_sold") == 1, day_of("sell_time")), F.lit(run_date)
    )
    age_days = F.datediff(reading_date, "license_reg_date").cast("double")
    scaled_km = F.col("kilometre") * DAYS_PER_YEAR
    cars = inventory.filter(
        (F.col("kilometre") > 0) & ~is_placeholder("license_reg_date") & (age_days > 0)
    )

    keys = ["belong_project"]
    with_yearly_km = cars.withColumn("yearly_km", F.try_divide(scaled_km, age_days))
    medians = exact_quantiles(with_yearly_km, keys, "yearly_km", median_yearly_km=0.5)
    above_rule_count = F.count_if(
        scaled_km > age_days * (CAR_MILEAGE_PER_YEAR * KM_PER_MILEAGE_UNIT)
    ).alias("above_rule")
    return join_null_safe(
        medians.withColumnRenamed(GROUP_SIZE, "car_rows"),
        cars.groupBy(keys).agg(above_rule_count),
        keys,
    )
