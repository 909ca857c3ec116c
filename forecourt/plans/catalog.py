"""Discover the package's queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt import plans


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` subpackages whose required parameters are exactly `(spark, data_dir)`."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not package.ispkg:
            continue
        for module in pkgutil.iter_modules(
            importlib.import_module(package.name).__path__, f"{package.name}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and _is_query(function):
                    queries[name] = function
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
