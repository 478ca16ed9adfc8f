"""Expressions that parse offers in the ``discount_rate`` column.

``0.9`` is the fraction of the price paid, ``150:20`` means 20 off a minimum spend of 150, and
``100:10:00`` is ``100:10`` auto-formatted as a time by a spreadsheet.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponworks.functions.reuse import built_once
from couponworks.functions.text import (
    NULL_TOKEN,
    ColumnOrName,
    as_text,
    is_present,
    matches,
    to_number,
)


def part_count(offer: ColumnOrName) -> Column:
    """Count the colon-separated parts of an offer. Null if the input is null."""
    text = as_text(offer)
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":"))) + 1


def spend_part(offer: ColumnOrName) -> Column:
    """Extract ``a`` from ``a:b`` or ``a:b:c``, or return the whole string if it has no colon."""
    return F.substring_index(as_text(offer), ":", 1)


def amount_part(offer: ColumnOrName) -> Column:
    """Extract ``b`` from ``a:b`` or ``a:b:c``, or return the whole string if it has no colon."""
    return F.substring_index(F.substring_index(as_text(offer), ":", 2), ":", -1)


@built_once
def face_value(offer: ColumnOrName) -> Column:
    """Return x for a number x, b for ``a:b``, b/a for ``a:b:c`` if a > 0, and null otherwise."""
    num_parts = part_count(offer)
    divisor = F.when(num_parts <= 2, 1.0).when(num_parts == 3, _spend_or_zero(offer))
    return _safe_divide(to_number(amount_part(offer)), divisor)


@built_once
def fraction_saved(offer: ColumnOrName) -> Column:
    """Return 1-x for a number x, b/a for ``a:b`` or ``a:b:c`` if a > 0, and null otherwise."""
    num_parts = part_count(offer)
    amount = to_number(amount_part(offer))
    divisor = F.when(num_parts == 1, 1.0).when(num_parts <= 3, _spend_or_zero(offer))
    return _safe_divide(F.when(num_parts == 1, 1 - amount).otherwise(amount), divisor)


@built_once
def type_by_form(offer: ColumnOrName) -> Column:
    """Encode the format: 0 for null or ``null``, 1 for 1-2 parts, 2 for 3 parts, else null."""
    num_parts = part_count(offer)
    return (
        F.when(~is_present(offer, (NULL_TOKEN,)), 0)
        .when(num_parts <= 2, 1)
        .when(num_parts == 3, 2)
    )


@built_once
def type_by_meaning(offer: ColumnOrName) -> Column:
    """Encode the type: 0 if missing, 1 for a rate, 2 for an amount off, null for over 3 parts."""
    num_parts = part_count(offer)
    return F.when(~is_present(offer), 0).when(num_parts == 1, 1).when(num_parts <= 3, 2)


@built_once
def offer_kind(offer: ColumnOrName) -> Column:
    """Classify an offer as ``amount_off`` (has a colon), ``rate`` (numeric) or ``unknown``."""
    return (
        F.when(as_text(offer).contains(":"), "amount_off")
        .when(to_number(offer).isNotNull(), "rate")
        .otherwise("unknown")
    )


def is_whole_amount_off(offer: ColumnOrName) -> Column:
    """Return whether spend and amount are both 1-9 digit integers and the spend is positive."""
    return matches(offer, r"(?!0+:)[0-9]{1,9}:[0-9]{1,9}(?::[^:]*)?")


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null on division by zero or double overflow."""
    quotient = F.try_divide(dividend, divisor)
    return F.nullif(F.nullif(quotient, F.lit(float("inf"))), F.lit(float("-inf")))


def _spend_or_zero(offer: ColumnOrName) -> Column:
    """Return the minimum spend if positive, otherwise 0 so that dividing by it yields null."""
    return F.greatest(to_number(spend_part(offer)), F.lit(0.0))
