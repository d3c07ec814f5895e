"""Registry of built-in queries. Each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from slicehouse.catalogue import queries as catalogue
from slicehouse.dimensions import queries as dimensions
from slicehouse.generators import queries as generators
from slicehouse.marts import queries as marts
from slicehouse.models import queries as models
from slicehouse.plans import queries as plans
from slicehouse.quality import queries as quality
from slicehouse.staging import queries as staging
from slicehouse.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    staging,
    plans,
    dimensions,
    generators,
    catalogue,
    quality,
    marts,
    streaming,
    models,
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in _discover_queries(module).items()
}
