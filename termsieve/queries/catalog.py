"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termsieve.queries import (
    changes,
    diagnostics,
    dumps,
    estimates,
    learning,
    preprocessing,
    scoring,
    selection,
    stages,
    stopwords,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    dumps,
    stopwords,
    preprocessing,
    scoring,
    selection,
    changes,
    diagnostics,
    estimates,
    learning,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL (e.g. ``TOP_TERMS_SQL`` for ``top_terms``), or None."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
