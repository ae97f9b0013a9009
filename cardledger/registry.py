"""Registry for discovering and running the built-in queries by name."""

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cardledger.functions.periods import Period
from cardledger.sources.warehouse import Tables, Warehouse

Query = Callable[[SparkSession, Tables], DataFrame]

# Packages that contain a `queries` module.
QUERY_PACKAGES = [
    "dimension",
    "monthly",
    "cards",
    "feed",
    "settlement",
    "migration",
    "quality",
    "analytics",
    "models",
    "streaming",
]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"cardledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    name: str, warehouse: Warehouse, run_date: date | None = None
) -> DataFrame:
    """Run a query on a warehouse's current tables as of `run_date` (default: today). Does not modify the store."""
    query = discover_queries()[name]
    run_date = run_date or date.today()
    date_kwargs = {
        "run_date": run_date,
        "today": run_date,
        "period": Period.for_run_date(run_date),
    }
    query_params = inspect.signature(query).parameters
    return query(
        warehouse.spark,
        warehouse,
        **{key: value for key, value in date_kwargs.items() if key in query_params},
    )
