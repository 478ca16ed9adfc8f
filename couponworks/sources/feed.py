"""Parsing for the online feed: CSV lines of the online log, with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.functions.csv_lines import unquote_field, join_line, split_line
from couponworks.functions.reuse import built_once, prevent_filter_pushdown
from couponworks.sources.schemas import ONLINE_LOG, with_csv_header_names
from couponworks.sources.sinks import write_lines_with_header

# Deduplication key for feed lines.
LINE_KEY = ("file_id", "line_no")

# Maximum number of file IDs (8 bytes each) to broadcast. Larger sets use a shuffle join.
BROADCAST_FILES = 4_000_000

_HEADER_FIELDS = with_csv_header_names(ONLINE_LOG).names


def filter_data_lines(feed_df: DataFrame) -> DataFrame:
    """Drop the first line of each file and any lines that are null, empty or all spaces."""
    return feed_df.filter((F.col("line_no") != 1) & (F.trim("raw_line") != ""))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the seven log columns and a rejection ``reason``, which is null for valid rows.

    The reasons are ``wrong_field_count`` and ``repeated_header``. Fields are not trimmed, empty
    and missing fields become null, and each line is parsed independently.
    """
    split_df = lines_df.withColumn(
        "fields", prevent_filter_pushdown(split_line(F.col("raw_line")))
    )
    columns = {name: _get_field(index) for index, name in enumerate(ONLINE_LOG.names)}
    reason = F.when(F.size("fields") != len(columns), "wrong_field_count").when(
        F.col("user_id") == _HEADER_FIELDS[0], "repeated_header"
    )
    return split_df.withColumns(columns).withColumn("reason", reason).drop("fields")


def unpack_feed(feed_df: DataFrame, path: str) -> None:
    """Deduplicate the feed and write it as CSV files that ``read_online_log`` accepts.

    Lines are truncated to seven fields so they cannot fail a CSV reader. Source files vary widely
    in size, so lines are redistributed into evenly sized files, each with one header. The output
    directory must not exist.
    """
    parsed_df = parse_lines(filter_data_lines(feed_df).distinct())
    lines_df = parsed_df.select(join_line(map(F.col, ONLINE_LOG.names)).alias("line"))
    write_lines_with_header(
        lines_df, ",".join(_HEADER_FIELDS), path, mode="errorifexists"
    )


def line_block_index() -> Column:
    """Return the index of a line's 64-line block within its file."""
    return F.shiftright("line_no", 6)


def line_bitmask() -> Column:
    """Return the bitmask for a line within its block."""
    return F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")


def build_line_bitmaps(lines_df: DataFrame) -> DataFrame:
    """Encode distinct line numbers as one ``bits`` bitmap per ``file_id`` and ``block``."""
    by_block = lines_df.groupBy("file_id", line_block_index().alias("block"))
    return by_block.agg(F.bit_or(line_bitmask()).alias("bits"))


@built_once
def _get_field(number: int) -> Column:
    return unquote_field(F.get("fields", number))
