"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklake.plans import (
    audits,
    backfilling,
    charts,
    ingestion,
    layers,
    learning,
    live_views,
    market,
    overlays,
    price_stats,
    services,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    backfilling,
    layers,
    charts,
    live_views,
    traffic,
    audits,
    price_stats,
    overlays,
    market,
    learning,
    services,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
