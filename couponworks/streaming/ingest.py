"""Streaming ingestion and deduplication of the online feed.

A line may be redelivered at any time, so a watermark cannot expire deduplication state, and
``dropDuplicates`` would keep a state entry for every line ever seen. Since lines are numbered, this
job tracks them in a Parquet state table of bitmaps, 64 lines per row. The table is compacted into a
few directories and sorted by file ID, so a batch reads only the row groups for its files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from couponworks.sources.feed import (
    BROADCAST_FILES,
    LINE_KEY,
    build_line_bitmaps,
    filter_data_lines,
    line_bitmask,
    line_block_index,
    parse_lines,
)
from couponworks.sources.schemas import ONLINE_FEED, ONLINE_LOG
from couponworks.sources.stored_table import VersionedTable
from couponworks.streaming.runner import for_each_batch

_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"
_SEEN = "seen"


def ingest_feed(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed, store valid rows and quarantine the rest with raw text and reason."""
    return for_each_batch(feed, partial(_load_batch, folder), folder, every=every)


def read_accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested log rows with their file ID and line number."""
    return VersionedTable(spark, f"{folder}/{_ACCEPTED}").read()


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines with their file ID, line number, raw text and rejection reason."""
    return VersionedTable(spark, f"{folder}/{_QUARANTINE}").read()


def _load_batch(folder: str, delivered: DataFrame, batch: int) -> None:
    """Append a batch's new lines to the three tables, skipping any that already committed it.

    Deduplication uses only the state from earlier batches, so retries are idempotent.
    """
    spark = delivered.sparkSession
    lines_df = filter_data_lines(delivered).distinct()
    state_table = VersionedTable(spark, f"{folder}/{_SEEN}")
    if batch > 0:
        seen = _filter_to_batch_files(state_table.read(batch - 1), delivered)
        same_block = (lines_df["file_id"] == seen["file_id"]) & (
            line_block_index() == seen["block"]
        )
        is_seen = seen["bits"].bitwiseAND(line_bitmask()) != 0
        lines_df = lines_df.join(seen, same_block & is_seen, "left_anti")

    is_invalid = F.col("reason").isNotNull()
    parsed_df = (
        parse_lines(lines_df)
        .withColumn("raw_line", F.when(is_invalid, F.col("raw_line")))
        .persist()
    )
    outputs = {
        _ACCEPTED: parsed_df.filter(~is_invalid).select(*LINE_KEY, *ONLINE_LOG.names),
        _QUARANTINE: parsed_df.filter(is_invalid).select(*ONLINE_FEED.names, "reason"),
    }
    try:
        for name, df in outputs.items():
            table = VersionedTable(spark, f"{folder}/{name}")
            if not table.has_version(batch):
                table.append(batch, df)
        if not state_table.has_version(batch):
            state_table.fold_in(batch, build_line_bitmaps(parsed_df), _compact_bitmaps)
    finally:
        parsed_df.unpersist()


def _filter_to_batch_files(seen: DataFrame, delivered: DataFrame) -> DataFrame:
    """Filter ``seen`` to the batch's file IDs to avoid shuffling unrelated state."""
    file_ids_df = delivered.select(F.col("file_id").alias("delivered_id")).distinct()
    file_count, min_id, max_id = file_ids_df.agg(
        F.count("*"), F.min("delivered_id"), F.max("delivered_id")
    ).first()
    if file_count <= BROADCAST_FILES:
        file_ids_df = F.broadcast(file_ids_df)
    in_range_df = seen.filter(F.col("file_id").between(F.lit(min_id), F.lit(max_id)))
    return in_range_df.join(
        file_ids_df, F.col("file_id") == F.col("delivered_id"), "left_semi"
    )


def _compact_bitmaps(seen: DataFrame) -> DataFrame:
    by_block = seen.repartitionByRange("file_id", "block").groupBy("file_id", "block")
    return by_block.agg(F.bit_or("bits").alias("bits")).sortWithinPartitions(
        "file_id", "block"
    )
