"""The five validation rules that check whether a market listing is plausible and recent."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal, next_month_start
from forecourt.functions.numbers import round_half_up
from forecourt.functions.text import parse_year
from forecourt.schemas import LISTINGS

CLEAN_COLUMNS = [*LISTINGS.columns, "quotes_p"]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the validation rules. Range bounds are exclusive."""

    retention: tuple[float, float] = (0.05, 0.95)
    age: tuple[float, float] = (0, 10)
    mileage: tuple[float, float] = (0, 50)
    lookback_days: int = 365
    max_years_before_model: int = 2

    def first_recent_day(self, run_date: date) -> date:
        """Return the month-aligned recency cutoff. The month containing the lookback boundary is excluded."""
        return next_month_start(run_date - timedelta(days=self.lookback_days))

    def conditions(self, run_date: date) -> dict[str, Column]:
        """Return each rule's predicate, in the order used to attribute failures. Null counts as a failure."""
        years_after_model = F.year("regdate") - parse_year(F.col("model_year"))
        return {
            "retention": _strictly_between("quotes_p", *self.retention),
            "age": _strictly_between("user_years", *self.age),
            "mileage": _strictly_between("mile", *self.mileage),
            "recency": F.col("update_time")
            >= timestamp_ntz_literal(self.first_recent_day(run_date)),
            "registration": years_after_model >= -self.max_years_before_model,
        }


DEFAULT_RULES = CleaningRules()


def _strictly_between(column: str, low: float, high: float) -> Column:
    return (F.col(column) > low) & (F.col(column) < high)


def add_retention_ratio(listings: DataFrame) -> DataFrame:
    """Add `quotes_p`, the ratio of asking price to new price, rounded to two decimals."""
    return listings.withColumn(
        "quotes_p", round_half_up(F.try_divide("quotes", "model_price"), 2)
    )


def filter_by_rule(
    listings: DataFrame, rule: str, run_date: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings that pass the named rule, ignoring the other rules."""
    return add_retention_ratio(listings).filter(rules.conditions(run_date)[rule])


def is_clean(run_date: date, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check that a listing passes every rule. Requires the `quotes_p` column."""
    return reduce(and_, rules.conditions(run_date).values())


def clean_listings(
    listings: DataFrame, run_date: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings that pass every rule, with `quotes_p` added. Supports batch and streaming DataFrames."""
    return (
        add_retention_ratio(listings)
        .filter(is_clean(run_date, rules))
        .selectExpr(*CLEAN_COLUMNS)
    )


def flag_rule_failures(
    listings: DataFrame, run_date: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add `fails`, a struct with a flag per rule, and `failed_rule`, the first failing rule or null."""
    failure_flags = {
        name: ~condition.eqNullSafe(True)
        for name, condition in rules.conditions(run_date).items()
    }
    return add_retention_ratio(listings).withColumns(
        {
            "fails": F.struct(
                *(failed.alias(name) for name, failed in failure_flags.items())
            ),
            "failed_rule": F.coalesce(
                *(F.when(failed, name) for name, failed in failure_flags.items())
            ),
        }
    )


def count_rule_failures(flagged_listings: DataFrame) -> DataFrame:
    """Count, per site and rule, the listings received, those failing the rule, and those failing it first."""
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("received"),
            F.count_if(f"fails.{rule}").alias("failed"),
            F.count_if(F.col("failed_rule") == rule).alias("failed_first"),
        )
        for rule in flagged_listings.schema["fails"].dataType.names
    ]
    per_site = flagged_listings.groupBy("car_platform").agg(
        F.array(*rule_counts).alias("tallies")
    )
    return per_site.select("car_platform", F.inline("tallies"))
