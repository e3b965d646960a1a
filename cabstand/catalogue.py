"""Built-in queries: functions that take a session and a dataset folder and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cabstand.explore import tables, trips
from cabstand.models import queries as models
from cabstand.network import queries as network
from cabstand.plans import queries as plans
from cabstand.quality import queries as quality
from cabstand.reports import queries as reports
from cabstand.sources import queries as sources
from cabstand.streaming import queries as streams

Query = Callable[..., DataFrame]

_MODULES = (reports, quality, plans, streams, network, models, sources, trips, tables)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def summary(function: Callable[..., object]) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
