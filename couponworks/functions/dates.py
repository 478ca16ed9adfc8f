"""Expressions that parse ``yyyyMMdd`` values as calendar dates or extract their raw digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponworks.functions.reuse import built_once
from couponworks.functions.text import (
    ColumnOrName,
    as_text,
    starts_and_ends_with_digit,
    to_integer,
)

# A coupon counts as redeemed if it is used within this many days of being received.
REDEMPTION_DAYS = 15


@built_once
def to_day(column: ColumnOrName) -> Column:
    """Parse exactly eight digits as a Gregorian date, independent of time zone. Null if invalid."""
    text = as_text(column)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(_has_date_shape(text) & (text >= "0001"), iso_date.try_cast("date"))


def year_month(column: ColumnOrName) -> Column:
    """Return the ``yyyyMM`` prefix of a date string."""
    return as_text(column).substr(1, 6)


@built_once
def month_digits(column: ColumnOrName) -> Column:
    """Extract digits 5-6 without validating the date. Null unless the value is eight digits."""
    return (_parse_date_int(column) % 10_000 / 100).cast("int")


@built_once
def day_digits(column: ColumnOrName) -> Column:
    """Extract digits 7-8 without validating the date. Null unless the value is eight digits."""
    return _parse_date_int(column) % 100


@built_once
def day_of_month(column: ColumnOrName) -> Column:
    """Parse characters 7-8 as an integer, without validating its range or the other characters."""
    return to_integer(as_text(column).substr(7, 2)).cast("int")


def within_days(start: Column, end: Column, days: int = REDEMPTION_DAYS) -> Column:
    """Return whether the ``end`` date is 0 to ``days`` days after ``start``. Never null."""
    return F.coalesce(F.datediff(end, start).between(0, days), F.lit(False))


def _parse_date_int(column: ColumnOrName) -> Column:
    text = as_text(column)
    return F.when(_has_date_shape(text), text.try_cast("int"))


def _has_date_shape(text: Column) -> Column:
    """Check for eight bytes with a digit at each end. The later cast rejects inner non-digits."""
    return (F.octet_length(text) == 8) & starts_and_ends_with_digit(text)
