"""Ratios and confidence bounds computed from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE_PLACES = 4


def rounded_share(
    count: Column, total: Column, decimal_places: int = SHARE_PLACES
) -> Column:
    """Return ``count / total`` rounded half away from zero, or null if ``total`` is 0.

    Both inputs are 64-bit counts. Rounding uses integer arithmetic to avoid floating-point error:
    as a double, 57/800 is slightly less than 0.07125.
    """
    scale = 10**decimal_places
    twice_total = F.when(total > 0, total * 2)
    scaled_ratio = F.call_function(
        "div", F.abs(count) * (2 * scale) + total, twice_total
    )
    return F.when(count < 0, -scaled_ratio).otherwise(scaled_ratio) / float(scale)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, without continuity correction."""
    margin = z * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)
