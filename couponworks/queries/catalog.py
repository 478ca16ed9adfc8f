"""Query discovery and lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from couponworks.queries import (
    coupons,
    features,
    jobs,
    logs,
    merchants,
    redemptions,
    scoring,
    streams,
    timelines,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (logs, coupons, merchants, redemptions, timelines)
_QUERY_MODULES = (*_REPORT_MODULES, features, scoring, training, jobs, streams)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
