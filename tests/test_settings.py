"""Tests for weekly refreshes configured entirely through settings."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.models import series_lines
from forecourt.models.asking_price import AskingPriceModel
from forecourt.plans import refresh
from forecourt.session import overriding
from forecourt.settings import RefreshSettings
from tests.comparison import write_tables
from tests.rows import (
    RUN_DATE,
    to_multiset,
    catalog,
    make_clean_listings,
    config,
    financials,
    make_df,
    inventory,
    listings,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def basics(tmp_path) -> dict:
    """Return base settings for a car sold at one year old, a planned model and two ad hoc requests, one without mileage."""
    inventory_df = inventory(
        {"license_reg_date": date(2017, 3, 1), "sell_time": datetime(2018, 3, 1, 7, 30)}
    )
    config_df = config({}, {"type_name": "new", "is_future": 2})
    source_dir = write_tables(
        tmp_path,
        inventory=inventory_df,
        financials=financials({}),
        project_config=config_df,
        trim_catalog=catalog({}),
    )
    header = ",".join(schemas.ADHOC_REQUESTS.columns)
    (tmp_path / "asked.csv").write_text(
        f"{header}\n1,2017/1/1,10,2018/1/1\n1,2017/1/1,,2019/1/1\n"
    )
    return {
        "source": {"folder": source_dir},
        "targets": {"lake": {"folder": f"{source_dir}/lake"}},
        "export_dir": f"{source_dir}/export",
        "requests_csv": f"{source_dir}/asked.csv",
    }


@pytest.mark.parametrize(
    "model",
    [
        {"batch_function": "tests.pricing:price_frame"},
        {"function": "tests.pricing:price_one"},
    ],
)
def test_custom_pricing_function_and_forecast_dates_produce_all_valuation_tables(
    spark, basics, model
):
    forecast = {"registered": date(2021, 1, 1), "anchors": [date(2022, 1, 1)]}
    settings = RefreshSettings.of(
        spark, {**basics, "model": model, "forecast": forecast}
    )
    settings.refresh(RUN_DATE, ["valuation"])
    prices_df = refresh.read_published_prices(settings.destination.primary)
    # The planned car is 0.83 and 0.92 years old in 2021, and 1, 1.08 and 1.17 in 2022, at a mileage of 4 a year.
    assert set(
        to_multiset(
            prices_df,
            "table_name",
            "select_partition_month",
            "province",
            "fb_price",
            "pm_price",
        )
    ) == {
        ("car_valuation", "2018-03-01", None, 98, 49),
        ("province_valuation", None, "east", 97, 48.5),
        ("province_valuation", None, "west", 99, 49.5),
        ("planned_forecast", "2021", None, 97.5, 48.75),
        ("planned_forecast", "2022", None, 96.67, 48.33),
        ("adhoc_valuation", "2018-01-01", None, 91, 45.5),
        ("adhoc_valuation", "2019-01-01", None, None, None),
    }


def test_model_files_are_distributed_loaded_once_per_task_and_used_for_all_valuation_tables(
    spark, basics, tmp_path
):
    call_log = tmp_path / "diary.txt"
    model_file = tmp_path / "model/terms/shares.json"
    model_file.parent.mkdir(parents=True)
    scorer = {
        "function": "tests.pricing:price_by_terms",
        "setup": "tests.pricing:load_terms",
    }
    settings = RefreshSettings.of(
        spark, {**basics, "model": {**scorer, "files": f"{tmp_path}/model"}}
    )
    for price_ratio in (0.25, 0.5):
        model_file.write_text(
            json.dumps({"share": price_ratio, "diary": str(call_log)})
        )
        job = settings.valuation_job()
        model_file.write_text("retraining has begun")
        with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
            refresh.run_jobs([job], settings.destination, RUN_DATE)
        actual = to_multiset(
            refresh.read_published_prices(settings.destination.primary),
            "table_name",
            "fb_price",
        )
        assert set(actual) == {
            (table.name, 100 * price_ratio) for table in schemas.VALUATION_TABLES
        }
    calls = [line.split() for line in call_log.read_text().splitlines()]
    load_counts, price_counts = (
        Counter(task for kind, task in calls if kind == name)
        for name in ("load", "price")
    )
    assert (
        load_counts == dict.fromkeys(price_counts, 1) and max(price_counts.values()) > 1
    )


def test_refresh_can_repair_listings_and_persist_predictions(spark, basics, tmp_path):
    write_tables(
        tmp_path, listings=listings({}, {"series": "LINE"}), price_rates=rates({})
    )
    baseline_tables = RefreshSettings.of(spark, basics).valuation_job().tables(RUN_DATE)
    settings = RefreshSettings.of(
        spark, {**basics, "repair_listings": True, "prediction_dir": f"{tmp_path}/kept"}
    )
    settings.refresh(RUN_DATE)
    assert to_multiset(settings.destination.primary.read(schemas.SERIES_COUNTS)) == {
        ("Line", 2): 1
    }
    for table in (schemas.CAR_VALUATION, schemas.PROVINCE_VALUATION):
        assert to_multiset(settings.destination.primary.read(table)) == to_multiset(
            baseline_tables[table]
        )
    assert to_multiset(settings.valuation_job().kept.read(), "scored_on") == {
        RUN_DATE: 1
    }


@pytest.mark.parametrize("kind", ["series_lines", "asking_prices"])
def test_loads_trained_model_from_configured_path(spark, basics, tmp_path, kind):
    model_dir = f"{tmp_path}/model"
    training_df = make_clean_listings(*[{"user_years": 1, "mile": 3}] * 50)
    if kind == "series_lines":
        series_lines.train(training_df, model_dir)
    else:
        AskingPriceModel(model_dir).fit(training_df)
    model_config = {
        kind: model_dir,
        "auction_factor": 0.8,
        **({"provinces": ["North"]} if kind == "asking_prices" else {}),
    }
    tables = (
        RefreshSettings.of(spark, {**basics, "model": model_config})
        .valuation_job()
        .tables(RUN_DATE)
    )
    (row,) = tables[schemas.PROVINCE_VALUATION].collect()
    assert row[-3:] == (
        "North",
        pytest.approx(50, rel=0.01),
        pytest.approx(40, rel=0.01),
    )


def test_refresh_supports_custom_table_names_string_dates_and_existing_history(
    spark, basics, tmp_path
):
    listings_df = listings({}, {"regdate": None}).withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit("0000-00-00"))
            for name in ("regdate", "update_time")
        }
    )
    write_tables(tmp_path, market_ads=listings_df, price_rates=rates({}))
    (tmp_path / "lake").mkdir()
    existing_rows = [
        {"pm_price": 1.5, "add_date": date(2018, 8, 7)},
        {"pm_price": 999, "add_date": RUN_DATE},
    ]
    write_tables(
        tmp_path / "lake", quotes=make_df(schemas.ADHOC_VALUATION.ddl, existing_rows)
    )
    basics["source"].update(tables={"listings": "market_ads"}, text_dates=True)
    basics["targets"]["lake"].update(
        tables={"adhoc_valuation": "quotes", "comparables": "peers"}
    )

    settings = RefreshSettings.of(spark, basics)
    settings.refresh(RUN_DATE)
    totals_df = refresh.compute_monthly_totals(settings.destination).filter(
        "table_name IN ('quotes', 'peers', 'series_counts')"
    )
    assert set(to_multiset(totals_df.drop("target"))) == {
        ("series_counts", None, 1, 1),
        ("peers", date(2018, 6, 1), 2, 100),
        ("quotes", date(2018, 8, 1), 1, 1.5),
        ("quotes", date(2018, 9, 1), 2, 58.5),
    }


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"model": {"function": "a:b", "series_lines": "c"}}, "more than one"),
        ({"model": {"asking_prices": "folder"}}, "go together"),
        ({"model": {"auction_factor": 0.8}}, "learned model"),
        ({"model": {"setup": "a:b"}}, "only applies to a function"),
        ({"model": {"function": "a:b", "files": "folder"}}, "needs a model.setup"),
        ({"forecast": {"anchors": ["2020-01-15"]}}, "plain dates"),
        (
            {"source": {"folder": "tables", "tables": {"listing": "ads"}}},
            "unknown tables: listing",
        ),
    ],
)
def test_rejects_settings_that_would_have_no_effect(spark, change, complaint):
    with pytest.raises((TypeError, ValueError), match=complaint):
        RefreshSettings.of(
            spark,
            {
                "source": {"folder": "tables"},
                "targets": {},
                "export_dir": "export",
                **change,
            },
        )
