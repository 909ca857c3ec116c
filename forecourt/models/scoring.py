"""The price-model interface, the appraiser's rate card, and adapters for pricing functions in Python.

A price model is any function from requests to predictions. It preserves its input columns,
and adds `select_model_name`, `select_model_price`, `province`, the listing price `fb` and the
auction price `pm`. It returns one row per province, or a single row with null province and prices
for a request that it cannot score.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.dates import DAYS_PER_YEAR, age_years
from forecourt.functions.numbers import clamp
from forecourt.operators.requests import REQUEST_COLUMNS
from forecourt.schemas import TRIM_CATALOG, SchemaError
from forecourt.workspace import get_shuffle_partitions

PriceModel = Callable[[DataFrame], DataFrame]
PricingFunction = Callable[..., pd.DataFrame]

TRIM_DETAILS = ["select_model_name", "select_model_price"]
# Lower and upper bounds on every model's prediction, as fractions of the new price.
RETENTION_LIMITS = (0.05, 0.95)
# Listings contain no auction data, so models trained on them assume this auction-to-listing price ratio.
AUCTION_FACTOR = 0.9


def is_scorable() -> Column:
    """Check that a request joined to its trim details has a new price, a mileage and both dates."""
    return (
        F.isnotnull("select_model_price")
        & F.isnotnull("select_mile")
        & request_age().isNotNull()
    )


def add_trim_details(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the trim's name and new price from the catalog, and its `series` if the request is scorable."""
    trims = catalog.selectExpr(
        "id_che300 AS select_model_id",
        "model_name AS select_model_name",
        "model_price AS select_model_price",
        "series",
    )
    return requests.join(trims, "select_model_id", "left").withColumn(
        "series", F.when(is_scorable(), F.col("series"))
    )


def expand_by_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Cross join a model's rows with its `provinces`, so that requests can be priced with an equi-join.

    The rows are salted and the provinces are replicated for each salt value, so neither table has to be small.
    """
    num_buckets = get_shuffle_partitions(df)
    replicated_provinces = provinces.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    salted = df.withColumn("lane", F.pmod(F.hash(*df.columns), F.lit(num_buckets)))
    return salted.join(replicated_provinces.hint("merge"), "lane").drop("lane")


def request_age() -> Column:
    """Return the car's unrounded age in years on the valuation date."""
    return age_years("select_partition_month", "select_regdate")


def price_columns(
    retention: Column, auction_ratio: Column | float
) -> list[Column | str]:
    """Build a price model's output columns from `retention`, the predicted fraction of the new price."""
    listing_price = F.col("select_model_price") * clamp(retention, *RETENTION_LIMITS)
    return [
        *TRIM_DETAILS,
        "province",
        listing_price.alias("fb"),
        (listing_price * auction_ratio).alias("pm"),
    ]


def rate_card_retention(age: Column, mileage: Column) -> Column:
    """Compute retention from the joined rate-card columns."""
    return F.col("base_ratio") - F.col("per_year") * age - F.col("per_mile") * mileage


@dataclass(frozen=True)
class RateCard:
    """A price model backed by a table of linear age and mileage coefficients per series and province."""

    catalog: DataFrame
    rates: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        retention = rate_card_retention(request_age(), F.col("select_mile"))
        with_rates = add_trim_details(requests, self.catalog).join(
            self.rates, "series", "left"
        )
        return with_rates.select(
            *requests.columns, *price_columns(retention, F.col("auction_ratio"))
        )


@dataclass(frozen=True)
class FunctionModel:
    """A price model that wraps a function on pandas DataFrames.

    The function receives the four request columns and the trim's catalog columns, with Arrow-backed
    dtypes. It returns `province`, `fb` and `pm` in any number of rows, each with the index of the
    corresponding request. A request with no output rows is kept as unscorable.

    `setup` is called once per non-empty task, for instance to load a model. Its result is passed as
    the function's second argument. See `model_files.setup_with_model_files` for a setup that needs files.
    """

    catalog: DataFrame
    function: PricingFunction
    setup: Callable[[], object] | None = None

    def __call__(self, requests: DataFrame) -> DataFrame:
        function = self.function
        setup = self.setup
        passthrough_columns = [*requests.columns, "model_name", "model_price"]
        input_columns = [*REQUEST_COLUMNS, *TRIM_CATALOG.columns[1:]]
        price_schema = StructType.fromDDL("province string, fb double, pm double")
        arrow_schema = to_arrow_schema(price_schema)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            setup_args = []
            for batch in batches:
                if setup and not setup_args:
                    setup_args.append(setup())
                prices = function(
                    batch.select(input_columns).to_pandas(types_mapper=pd.ArrowDtype),
                    *setup_args
                )
                request_index = pd.RangeIndex(len(batch))
                if len(prices) and not (
                    {*arrow_schema.names} <= {*prices}
                    and prices.index.isin(request_index).all()
                ):
                    raise SchemaError(
                        "A pricing function must return province, fb and pm under its requests' index"
                    )
                unscored_index = request_index.difference(prices.index)
                output = batch.select(passthrough_columns).take(
                    np.append(prices.index, unscored_index).astype(np.int64)
                )
                for field in arrow_schema:
                    values = pa.table({field.name: prices.get(field.name, [])})[0].cast(
                        field.type
                    )
                    chunks = [*values.chunks, pa.nulls(len(unscored_index), field.type)]
                    output = output.append_column(field, pa.concat_arrays(chunks))
                yield output

        enriched = requests.join(
            self.catalog.withColumnRenamed("id_che300", REQUEST_COLUMNS[0]),
            REQUEST_COLUMNS[0],
            "left",
        )
        scored = enriched.mapInArrow(
            score,
            StructType([*enriched.select(passthrough_columns).schema, *price_schema]),
        )
        return scored.withColumnsRenamed(
            dict(zip(passthrough_columns[-2:], TRIM_DETAILS))
        )


def score_batches(
    requests: DataFrame, function: PricingFunction, schema: str
) -> DataFrame:
    """Apply `function` to the requests in pandas batches, and return the combined results with `schema`.

    The batches use Arrow-backed dtypes, so 64-bit ids keep their precision in columns that contain nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prices = function(batch.to_pandas(types_mapper=pd.ArrowDtype))
            if not prices.empty:
                yield from pa.Table.from_pandas(
                    prices, arrow_schema, preserve_index=False
                ).to_batches()

    return requests.mapInArrow(score, schema)


def per_request(function: Callable[..., Iterable[Mapping]]) -> PricingFunction:
    """Adapt a function that takes one request as a dict, with None for null. Slower than vectorised pricing."""

    def price_batch(requests: pd.DataFrame, *setup_args: object) -> pd.DataFrame:
        records = pa.Table.from_pandas(requests, preserve_index=False).to_pylist()
        results = [list(function(request, *setup_args) or ()) for request in records]
        index = requests.index.repeat(list(map(len, results)))
        return pd.DataFrame(
            [row for rows in results for row in rows], index, dtype=object
        )

    return price_batch


SCENARIO_DEPRECIATION_RATES = {"slow": 0.10, "base": 0.15, "fast": 0.20}
SCENARIO_SCHEMA = "car_id bigint, select_model_id bigint, select_partition_month date, scenario string, fb double"


def depreciation_scenarios(requests: pd.DataFrame) -> pd.DataFrame:
    """Price the requests by depreciating `model_price` at the slow, base and fast annual rates."""
    valid_requests = requests.dropna(subset=["model_price", "select_regdate"])
    days = (
        valid_requests["select_partition_month"] - valid_requests["select_regdate"]
    ).to_numpy("timedelta64[D]")
    age = np.maximum(days.astype(float) / DAYS_PER_YEAR, 0)
    return pd.concat(
        valid_requests.assign(
            scenario=name, fb=valid_requests["model_price"] * (1 - rate) ** age
        )
        for name, rate in SCENARIO_DEPRECIATION_RATES.items()
    )
