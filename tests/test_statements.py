"""Check that queries return exactly the same rows as their reference SQL."""

from pathlib import Path

import pytest

import forecourt
from forecourt.plans.catalog import find_queries
from forecourt.statements import load_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = find_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(forecourt.__file__).parent.rglob("*.sql")}
)
PUBLISHED_TABLES = [
    "market_observation",
    "car_valuation",
    "province_valuation",
    "planned_forecast",
    "target_divergence",
]
SIZE_DEPENDENT_QUERIES = [
    "car_valuation_corrected",
    "comparable_price_bands",
    "comparables_deduplicated",
    "config_suggestions",
    "listing_repair",
    "mileage_rule_check",
    "price_outliers",
    "stepwise_widening",
]
TIE_PRONE_QUERIES = [
    "adhoc_prices",
    "best_sale_province",
    "comparable_price_bands",
    "comparables_changes",
    "cross_posted_cars",
    "ledger_reconciliation",
    "project_profit",
    "province_price_gaps",
    "registration_repair_audit",
    "sale_versus_market",
    "stock_holding_loss",
]
ITERATIVE_OR_MATERIALIZING_QUERIES = [
    "comparables_changes",
    "comparables_csv_handoff",
    "cross_posted_cars",
    "fitted_car_valuation",
    "market_history_backfill",
    "market_observation",
    "nearest_comparables_value",
    "planned_forecast",
    "repaired_market_observation",
    "series_counts_incremental",
    "target_divergence",
]


def assert_query_matches_sql(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, load_sql(name)))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_table_plan(
    spark, rough_dir, nothing_is_small, name
):
    assert_query_matches_sql(spark, rough_dir, name)


@pytest.mark.parametrize("name", ITERATIVE_OR_MATERIALIZING_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, empty_dir, name)
