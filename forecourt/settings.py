"""TOML settings for the weekly refresh. See the README for an example."""

import inspect
import os
import pkgutil
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from string import Template

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forecourt.models.asking_price import AskingPriceModel
from forecourt.models.model_files import setup_with_model_files
from forecourt.models.prediction_store import PredictionStore
from forecourt.models.scoring import (
    AUCTION_FACTOR,
    FunctionModel,
    PriceModel,
    per_request,
)
from forecourt.models.series_lines import SeriesLineModel
from forecourt.operators.cleaning import CleaningRules
from forecourt.operators.comparables import MIN_SAMPLE_SIZE
from forecourt.operators.requests import ForecastDates
from forecourt.operators.valuation import Corrections
from forecourt.plans.refresh import MarketJob, ValuationJob, run_jobs
from forecourt.schemas import (
    CAR_LEDGER,
    INPUT_TABLES,
    MARKET_TABLES,
    PUBLISHED_TABLES,
    TRIM_CATALOG,
    VALUATION_TABLES,
)
from forecourt.sources.database import DatabaseStore
from forecourt.sources.publishing import Destination
from forecourt.sources.store import FolderStore, Store

JOBS = {"market": MARKET_TABLES, "valuation": VALUATION_TABLES}


@dataclass(frozen=True)
class ModelConfig:
    """Selects at most one of four price model types. Defaults to the source's rate card."""

    function: str | None = None
    """`module:name` of a function that scores a single request; see `per_request` and `FunctionModel`."""
    batch_function: str | None = None
    """`module:name` of a function that scores a pandas DataFrame of requests; see `FunctionModel`."""
    setup: str | None = None
    """`module:name` of a function that runs once per task. Its result is the pricing function's second argument."""
    files: str | None = None
    """Directory distributed to the executors. `setup` receives the path of the local copy."""
    series_lines: str | None = None
    """Directory of a saved `SeriesLineModel`."""
    asking_prices: str | None = None
    """Directory of a saved `AskingPriceModel`, applied to the given `provinces`."""
    provinces: Sequence[str] = ()
    auction_factor: float | None = None
    """Ratio of auction price to listing price. Only applies to the two trained models."""

    def __post_init__(self):
        if (
            sum(
                map(
                    bool,
                    (
                        self.function,
                        self.batch_function,
                        self.series_lines,
                        self.asking_prices,
                    ),
                )
            )
            > 1
        ):
            raise ValueError("The settings name more than one price model")
        if bool(self.provinces) != bool(self.asking_prices):
            raise ValueError("model.provinces and model.asking_prices go together")
        if self.auction_factor is not None and not (
            self.series_lines or self.asking_prices
        ):
            raise ValueError("model.auction_factor only applies to a learned model")
        if self.setup and not (self.function or self.batch_function):
            raise ValueError("model.setup only applies to a function")
        if self.files and not self.setup:
            raise ValueError("model.files needs a model.setup that reads them")

    def load(self, source: Store) -> PriceModel | None:
        spark = source.spark
        factor = AUCTION_FACTOR if self.auction_factor is None else self.auction_factor
        if import_path := self.function or self.batch_function:
            pricing_fn = _import_function(import_path)
            setup_fn = self.setup and _import_function(self.setup)
            return FunctionModel(
                source.read(TRIM_CATALOG),
                per_request(pricing_fn) if self.function else pricing_fn,
                (
                    setup_with_model_files(spark, setup_fn, self.files)
                    if self.files
                    else setup_fn
                ),
            )
        if self.series_lines:
            return SeriesLineModel.load(
                spark, self.series_lines, source.read(TRIM_CATALOG), factor
            )
        if self.asking_prices:
            provinces_df = spark.range(1).select(
                F.explode(F.lit(list(self.provinces))).alias("province")
            )
            return AskingPriceModel(self.asking_prices).price_model(
                source.read(TRIM_CATALOG), provinces_df, factor
            )
        return None


@dataclass(frozen=True)
class RefreshSettings:
    """Source, destination and processing overrides for the weekly refresh."""

    source: Store
    destination: Destination
    rules: CleaningRules
    corrections: Corrections
    model: ModelConfig
    forecast: ForecastDates
    requests_csv: str | None = None
    requests_encoding: str = "UTF-8"
    min_sample: int = MIN_SAMPLE_SIZE
    repair_listings: bool = False
    prediction_dir: str | None = None
    """Directory where fleet predictions are cached between runs; see `PredictionStore`."""

    @classmethod
    def read(cls, spark: SparkSession, path: Path) -> "RefreshSettings":
        """Load settings from a TOML file."""
        return cls.of(spark, tomllib.loads(path.read_text(encoding="utf-8")))

    @classmethod
    def of(cls, spark: SparkSession, settings: Mapping) -> "RefreshSettings":
        """Build validated settings from a mapping. Unknown keys raise an error so typos are never silently ignored."""
        options = dict(settings)
        targets = {
            name: _open_store(spark, **store_config)
            for name, store_config in options.pop("targets").items()
        }
        destination_options = {
            key: options.pop(key)
            for key in ("journal_dir", "gzip_export")
            if key in options
        }
        return cls(
            source=_open_store(spark, **options.pop("source")),
            destination=Destination(
                options.pop("export_dir"), targets, **destination_options
            ),
            rules=CleaningRules(**options.pop("cleaning", {})),
            corrections=Corrections(**options.pop("corrections", {})),
            model=ModelConfig(**options.pop("model", {})),
            forecast=ForecastDates(**options.pop("forecast", {})),
            **options,
        )

    def refresh(
        self, run_date: date, jobs: Sequence[str] = tuple(JOBS), recompute: bool = False
    ) -> None:
        """Run the named weekly jobs (both by default) and publish their tables.

        A run for this date that was interrupted during publishing resumes from its stored results.
        Set `recompute` to rebuild them instead if the inputs have since been corrected.
        """
        if recompute or not self.destination.resume(
            run_date, [table for name in jobs for table in JOBS[name]]
        ):
            builders = dict(zip(JOBS, (self.market_job, self.valuation_job)))
            run_jobs([builders[name]() for name in jobs], self.destination, run_date)

    def market_job(self) -> MarketJob:
        return MarketJob(self.source, self.rules, self.min_sample, self.repair_listings)

    def valuation_job(self) -> ValuationJob:
        if self.requests_csv is None:
            raise ValueError("The valuation job needs the setting requests_csv")
        model = self.model.load(self.source)
        prediction_store = (
            PredictionStore(FolderStore(self.source.spark, self.prediction_dir))
            if self.prediction_dir
            else None
        )
        return ValuationJob(
            self.source,
            self.requests_csv,
            model,
            self.corrections,
            self.requests_encoding,
            self.forecast,
            prediction_store,
        )


def _open_store(spark: SparkSession, **store_config) -> Store:
    """Open a folder or database store. `$NAME` in a connection property expands to that environment variable."""
    known_tables = {
        table.name for table in (*INPUT_TABLES, *PUBLISHED_TABLES, CAR_LEDGER)
    }
    if (
        unknown_tables := {
            *store_config.get("tables", ()),
            *store_config.get("split_by", ()),
        }
        - known_tables
    ):
        raise ValueError(
            f"The settings name unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    if "folder" in store_config:
        return FolderStore(spark, **store_config)
    properties = {
        key: Template(value).substitute(os.environ)
        for key, value in store_config.pop("properties", {}).items()
    }
    return DatabaseStore(spark, properties=properties, **store_config)


def _import_function(import_path: str) -> Callable:
    """Import a function to be pickled by value, so executors need its module's dependencies but not the module."""
    function = pkgutil.resolve_name(import_path)
    if inspect.isfunction(function):
        cloudpickle.register_pickle_by_value(inspect.getmodule(function))
    return function
