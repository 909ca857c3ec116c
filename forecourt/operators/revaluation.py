"""Attribution of changes in unsold car values between two runs. Values are in whole yuan."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import round_half_up
from forecourt.models.scoring import PriceModel
from forecourt.operators.requests import CAR_MILEAGE_PER_YEAR, estimate_mileage
from forecourt.operators.valuation import (
    attach_prices,
    build_weighted_requests,
    predict,
)
from forecourt.schemas import YUAN_PER_PRICE_UNIT
from forecourt.workspace import run_concurrently, materialize


class FleetSnapshot(NamedTuple):
    """The inventory and configuration as of a run date."""

    inventory: DataFrame
    config: DataFrame
    run_date: date

    def unsold_requests(self) -> DataFrame:
        """Return the requests for unsold cars whose valuation date is the run date."""
        requests = build_weighted_requests(*self).dropna(subset="car_id")
        return requests.filter(
            (F.col("cohort") != "sold")
            & (F.col("select_partition_month") == self.run_date)
        )


def decompose_value_changes(
    old: FleetSnapshot, new: FleetSnapshot, model: PriceModel
) -> DataFrame:
    """Compare trim, registration date and auction value across two runs for each car unsold in either.

    The old request is updated to the new one in three steps: valuation date, registration date, then
    trim. `age_effect`, `registration_effect` and `config_effect` hold the value change at each step and
    sum to the total change. If a car has multiple requests in a run, the one with the smallest trim id
    is used, with ties broken by earliest registration date.
    """
    runs = run_concurrently(
        old.inventory.sparkSession, [old.unsold_requests, new.unsold_requests]
    )
    combined = DataFrame.union(
        *(df.withColumn("run", F.lit(run)) for run, df in zip(("old", "new"), runs))
    )
    trim = F.col("select_model_id")
    regdate = F.col("select_regdate")
    nulls_last_key = F.struct(
        trim.isNull(), trim.alias("trim"), regdate.isNull(), regdate.alias("regdate")
    )
    first_per_run = (
        F.min(F.when(F.col("run") == run, nulls_last_key)).alias(run)
        for run in ("old", "new")
    )
    cars = materialize(combined.groupBy("car_id").agg(*first_per_run))

    def build_request(trim_run: str, regdate_run: str, valuation_date: date) -> Column:
        return F.struct(
            F.col(f"{trim_run}.trim").alias("select_model_id"),
            F.col(f"{regdate_run}.regdate").alias("select_regdate"),
            F.lit(valuation_date).alias("select_partition_month"),
        )

    steps = [
        ("old", "old", old.run_date),
        ("old", "old", new.run_date),
        ("old", "new", new.run_date),
    ]
    steps.append(("new", "new", new.run_date))
    presence = (
        F.when(F.isnull("old"), "new").when(F.isnull("new"), "old").otherwise("both")
    )
    requests = (
        cars.withColumn("presence", presence)
        .select(
            "*",
            F.posexplode(F.array(*(build_request(*step) for step in steps))).alias(
                "step", "request"
            ),
        )
        .filter("presence = 'both' OR step = if(presence = 'old', 0, 3)")
        .select("car_id", "presence", "old", "new", "step", "request.*")
    )
    requests = estimate_mileage(requests, CAR_MILEAGE_PER_YEAR)

    price_yuan = round_half_up(F.col("pm_price") * YUAN_PER_PRICE_UNIT, 0)
    old_value, after_age, after_regdate, new_value = (
        F.max(F.when(F.col("step") == step, price_yuan)) for step in range(len(steps))
    )
    attribute_columns = [
        F.col(f"{run}.{field}").alias(f"{run}_{field}")
        for field in ("trim", "regdate")
        for run in ("old", "new")
    ]
    return (
        attach_prices(requests, predict(requests, model))
        .groupBy("car_id", "presence", *attribute_columns)
        .agg(
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            (after_age - old_value).alias("age_effect"),
            (after_regdate - after_age).alias("registration_effect"),
            (new_value - after_regdate).alias("config_effect"),
        )
    )
