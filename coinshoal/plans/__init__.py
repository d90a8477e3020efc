"""Predefined queries over a directory of ledger tables.

Every plan takes ``(spark, data_dir)``, plus optional keyword arguments, and returns a DataFrame.
Plans recompute from the raw tables on each call and write only to the run's scratch directory.
To persist and reuse results, call the ``jobs`` with your own output paths.

Where a result can be expressed in SQL, ``sql/<name>.sql`` provides a DuckDB query as an independent check.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "ledger",
    "storage",
    "deliveries",
    "classes",
    "market",
    "wealth",
    "users",
    "communities",
    "streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
