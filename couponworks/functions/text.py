"""Missing-value handling and numeric parsing for raw string fields in the logs.

These expressions never raise on malformed data, regardless of ANSI mode. Every cast is guarded,
because Spark accepts formats that are invalid in the logs (``NaN``, ``1d``, surrounding tabs) and
because a failed cast incurs exception overhead. Most values take a fast path of a few
comparisons; the rest fall back to a regular expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponworks.functions.reuse import built_once

ColumnOrName = Column | str

# Sentinel strings treated as missing, in addition to null. Matched exactly, without trimming.
NULL_TOKEN = "null"
MISSING_VALUES = ("", NULL_TOKEN)

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Numeric strings sort before this value, and alphabetic strings sort after it.
_NUMERIC_STRING_UPPER_BOUND = ":"

# Strings up to this length are too short to be a hex literal (0x1p3) or to overflow (1e999).
_MAX_SHORT_NUMBER_LENGTH = 4

# Integers with up to this many digits can be subtracted without 64-bit overflow.
_MAX_LONG_DIGITS = 18

# Matches two equal-length digit strings where the second is slightly larger: a common prefix, an
# optional carry (a digit increments as nines roll over to zeros), and nine trailing digits each.
_CLOSE_INTEGER_PAIR_PATTERN = (
    r"^(\d*)(?:(\d)9*)?(\d{9}) \1(?:(?!\2)(\d)0*)?(\d{9})\z|.+"
)


@built_once
def as_text(column: ColumnOrName) -> Column:
    """Cast a column to string, so that integer-typed IDs and dates are also supported."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def matches(column: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Null if the input is null."""
    return as_text(column).rlike(rf"^(?:{pattern})\z")


@built_once
def is_present(
    column: ColumnOrName, missing: tuple[str, ...] = MISSING_VALUES
) -> Column:
    """Return whether the value is non-null and not in ``missing``. Never null."""
    text = as_text(column)
    return text.isNotNull() & ~text.isin(*missing)


@built_once
def null_if_missing(
    column: ColumnOrName, missing: tuple[str, ...] = MISSING_VALUES
) -> Column:
    """Cast a column to string and replace values in ``missing`` with null."""
    text = as_text(column)
    return F.when(~text.isin(*missing), text)


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null, as a CSV round trip would."""
    return null_if_missing(column, ("",))


def starts_and_ends_with_digit(text: Column) -> Column:
    """Return whether a string starts and ends with an ASCII digit, so a cast will not trim it."""
    return text.between("0", _NUMERIC_STRING_UPPER_BOUND) & text.substr(-1, 1).between(
        "0", "9"
    )


@built_once
def to_number(column: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double, allowing surrounding spaces. Null if invalid."""
    text = as_text(column)
    number = text.try_cast("double")
    use_fast_path = (
        F.octet_length(text) <= _MAX_SHORT_NUMBER_LENGTH
    ) & starts_and_ends_with_digit(text)
    finite_number = F.when(F.abs(number) < float("inf"), number)
    return F.when(use_fast_path, number).when(
        _is_numeric_string(text, NUMBER_PATTERN), finite_number
    )


def to_integer(column: ColumnOrName) -> Column:
    """Parse up to 18 digits as a bigint, allowing a sign and surrounding spaces. Null if invalid."""
    text = as_text(column)
    use_fast_path = (
        F.octet_length(text) <= _MAX_LONG_DIGITS
    ) & starts_and_ends_with_digit(text)
    matches_pattern = _is_numeric_string(text, rf"[+-]?0*[0-9]{{1,{_MAX_LONG_DIGITS}}}")
    return F.when(use_fast_path | matches_pattern, text.try_cast("bigint"))


@built_once
def integer_gap_within(start: ColumnOrName, end: ColumnOrName, limit: int) -> Column:
    """Return whether ``0 <= end - start <= limit`` for integers of any length. Never null."""
    if not 0 <= limit < 10**9:
        raise ValueError(f"limit must be from 0 to 999,999,999, not {limit}")
    start, end = as_text(start), as_text(end)
    may_overflow = (
        F.greatest(F.octet_length(start), F.octet_length(end)) > _MAX_LONG_DIGITS
    )
    diff = F.coalesce(
        to_integer(end) - to_integer(start),
        F.when(may_overflow, _large_integer_diff(start, end)),
    )
    return F.coalesce(diff.between(0, limit), F.lit(False))


def _is_numeric_string(text: Column, pattern: str) -> Column:
    return (text < _NUMERIC_STRING_UPPER_BOUND) & matches(text, f" *{pattern} *")


def _large_integer_diff(start: Column, end: Column) -> Column:
    """Compute ``end - start`` for integers that may exceed 64 bits.

    Differences from 0 to 10**9 are exact. Any other yields null or a value outside that range.
    """
    same_sign = matches(
        F.concat(start, F.lit(","), end), r" *(?:\+?\d+ *, *\+?|-\d+ *, *-)\d+ *"
    )
    is_negative = start.contains("-")
    width = F.greatest(F.octet_length(start), F.octet_length(end))

    def pad_digits(if_positive: Column, if_negative: Column) -> Column:
        value = F.when(is_negative, if_negative).otherwise(if_positive)
        return F.lpad(F.btrim(value, F.lit(" +-")), width, "0")

    pair = F.concat_ws(" ", pad_digits(start, end), pad_digits(end, start))
    lower = F.regexp_replace(pair, _CLOSE_INTEGER_PAIR_PATTERN, "$2$3").try_cast(
        "bigint"
    )
    higher = F.regexp_replace(pair, _CLOSE_INTEGER_PAIR_PATTERN, "$4$5").try_cast(
        "bigint"
    )
    return F.when(same_sign, higher - lower)
