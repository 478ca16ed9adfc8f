"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder. Calls with a ``Column`` argument bypass the cache.

    Each operator in an expression requires a JVM call, and a parsing expression has dozens.
    Expressions are immutable and not bound to a DataFrame or session, so they are safe to share.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def prevent_filter_pushdown(column: Column) -> Column:
    """Block predicate pushdown through a derived column without changing its value.

    Spark pushes a filter down by inlining the column's expression at every reference. It cannot
    push through a generator, and this one emits exactly one row per input row.
    """
    return F.explode(F.array(column))
