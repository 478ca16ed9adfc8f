"""Column expressions for parsing and serializing individual CSV lines.

``from_csv`` reuses its parser across rows, so a malformed line can corrupt the next one, and it
fails on lines with too many fields. These expressions are stateless and have no field limit.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted field (inner quotes doubled) or text up to the next comma.
_FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)'

# Unless quoted, CSV readers treat these as syntax or strip them from the start of a field or file.
_NEEDS_QUOTES_PATTERN = r'[,"\r\n]|^[#\x00\ufeff]'


def split_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a CSV field without trimming whitespace. Empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def join_line(values: Iterable[Column]) -> Column:
    """Serialize string columns to a CSV line, writing nulls as empty fields."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(text.isNull(), "")
            .when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted)
            .otherwise(text)
        )

    return F.concat_ws(",", *map(format_field, values))
