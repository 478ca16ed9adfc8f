"""Incrementally merge new deliveries into stored counts exactly once, without rescanning old logs.

A merge sums the existing and new counts per key, which performs an upsert in a single
aggregation, and commits the result as the next version of a ``VersionedTable``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.functions.consumption import sum_class_counts
from couponworks.operators.consumption import filter_redeemed
from couponworks.operators.coupons import coupon_usage_counts
from couponworks.operators.merchants import (
    merchant_consumption,
    sum_counts_per_merchant,
)
from couponworks.operators.tables import union_with_source
from couponworks.sources.feed import (
    BROADCAST_FILES,
    LINE_KEY,
    build_line_bitmaps,
    filter_data_lines,
    parse_lines,
)
from couponworks.sources.stored_table import VersionedTable
from couponworks.sources.views import create_small_dataframe

logger = logging.getLogger(__name__)


class FileHasGrown(RuntimeError):
    """Raised when an already merged file is redelivered with extra lines that would be lost."""


def init_merchant_table(table: VersionedTable, history: DataFrame) -> None:
    """Initialize the table with ``history`` summed per merchant. No-op if already initialized."""
    if table.latest_version() is None:
        merchants = sum_counts_per_merchant(history).withColumn(
            "merge_action", F.lit("inserted")
        )
        table.replace(0, merchants, notes={"deliveries": []})


def merge_merchant_consumption(
    table: VersionedTable, online_log: DataFrame, delivery: str
) -> bool:
    """Upsert a log's consumption class counts into the merchant table.

    Returns False if ``delivery`` was already merged. ``merge_action`` records the outcome of this
    merge for each merchant: ``inserted``, ``updated`` or ``kept``. The delivery name is committed
    together with the counts.
    """
    version = table.current_version()
    merged_deliveries = table.notes(version)["deliveries"]
    if delivery in merged_deliveries:
        logger.info("Delivery %s was merged before", delivery)
        return False

    existing_df = table.read(version).drop("merge_action")
    counts_df = union_with_source(
        {"stored": existing_df, "new": merchant_consumption(online_log)}, "side"
    )
    is_new = F.col("side") == "new"
    action = (
        F.when(F.every(is_new), "inserted")
        .when(F.some(is_new), "updated")
        .otherwise("kept")
    )
    merged_df = counts_df.groupBy("merchant_id").agg(
        *sum_class_counts(), action.alias("merge_action")
    )
    table.replace(
        version + 1, merged_df, notes={"deliveries": [*merged_deliveries, delivery]}
    )
    return True


def init_coupon_usage(table: VersionedTable, online_log: DataFrame) -> None:
    """Initialize the table with an existing log's usage counts. No-op if already initialized."""
    if table.latest_version() is None:
        zero_count = F.lit(0).cast("bigint")
        table.replace(
            0, coupon_usage_counts(online_log).withColumn("added_count", zero_count)
        )


def merge_coupon_usage(table: VersionedTable, feed: DataFrame) -> bool:
    """Merge redemptions from the feed's new files. Returns False if there are no new files.

    Each file is applied exactly once, so the feed must contain complete files: if an applied file
    is redelivered with more lines, the merge fails and changes nothing. ``added_count`` is the
    portion of ``usage_count`` that came from feeds.

    The next version's file manifest is written before its counts, and only the current version's
    manifest determines which files are applied. A failure between the two writes therefore
    applies nothing.
    """
    version = table.current_version()
    applied_df = applied_files(table, version).select(
        "file_id", "version", "line_count"
    )
    delivered_df = (
        build_line_bitmaps(feed)
        .groupBy("file_id")
        .agg(F.sum(F.bit_count("bits")).alias("delivered"))
    )
    manifest_df = applied_df.join(delivered_df, "file_id", "full").select(
        "file_id",
        F.coalesce("version", F.lit(version + 1)).alias("version"),
        F.coalesce("line_count", "delivered").alias("line_count"),
        (F.col("delivered") > F.col("line_count")).alias("has_grown"),
    )
    _get_applied_files_table(table).replace(version + 1, manifest_df)
    manifest_df = applied_files(table, version + 1)
    is_new = F.col("version") > version
    changed_file_expr = F.min(F.when(F.col("has_grown"), F.col("file_id")))
    new_file_count, changed_file_id = manifest_df.agg(
        F.count_if(is_new), changed_file_expr
    ).first()
    if changed_file_id is not None:
        raise FileHasGrown(
            f"File {changed_file_id} has more lines than when it was merged"
        )
    if new_file_count == 0:
        logger.info("The feed has no new files")
        return False

    increments_df = extract_redemptions_from_files(
        feed, manifest_df.filter(is_new), new_file_count
    ).select("coupon_id", F.lit(1).alias("usage_count"), F.lit(1).alias("added_count"))
    sum_exprs = [F.sum(name).alias(name) for name in ("usage_count", "added_count")]
    merged_df = (
        table.read(version)
        .unionByName(increments_df)
        .groupBy("coupon_id")
        .agg(*sum_exprs)
    )
    table.replace(version + 1, merged_df)
    return True


def extract_redemptions_from_files(
    feed: DataFrame, files: DataFrame, file_count: int
) -> DataFrame:
    """Return deduplicated redemptions from the given files, without parsing any other lines."""
    lines = filter_data_lines(feed)
    file_ids = files.select("file_id")
    if file_count <= BROADCAST_FILES:
        lines = lines.join(F.broadcast(file_ids), "file_id", "left_semi")
    else:
        # Salt the join key with a line-range bucket so a very long file doesn't skew the shuffle.
        lines = lines.withColumn("stretch", F.shiftright("line_no", 16))
        line_buckets = (
            lines.select("file_id", "stretch").distinct().join(file_ids, "file_id")
        )
        lines = lines.join(line_buckets, ["file_id", "stretch"], "left_semi")
    valid_df = parse_lines(lines).filter(F.col("reason").isNull())
    return filter_redeemed(valid_df).select(*LINE_KEY, "coupon_id").distinct()


def applied_files(table: VersionedTable, version: int) -> DataFrame:
    """Return the files applied as of ``version``, each with its line count and merge version."""
    if version == 0:
        return create_small_dataframe(
            table.spark, [], "file_id bigint, version int, line_count bigint"
        )
    return _get_applied_files_table(table).read(version)


def _get_applied_files_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, f"{table.path}/applied_files")
