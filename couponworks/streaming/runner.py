"""Structured Streaming file sources and sinks with exactly-once semantics.

``every`` is the processing-time trigger interval, such as ``1 minute``. If omitted, the query
processes all available files and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from couponworks.sources import files
from couponworks.sources.logs import CSV_READ_OPTIONS, normalize_log_columns, is_parquet
from couponworks.sources.schemas import (
    OFFLINE_TEST,
    OFFLINE_TRAIN,
    with_csv_header_names,
)
from couponworks.sources.stored_table import VersionedTable

# Cap the micro-batch size when processing a backlog, so that a restart loses little work.
BATCH_BYTES = 64 * 2**30

# Streaming defaults, used unless the session overrides them. State grows with the number of coupons
# and merchants, so it is kept off-heap. AQE may size the partitions of a cached micro-batch.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving files at a path as a stream with an explicit schema.

    As in batch mode, a path ending in ``.parquet`` is read as Parquet and any other as CSV with a
    header. For an offline CSV log, the header is inferred from the files present at startup, or
    defaults to the standard header; a file with a different header fails the query. Files must be
    added atomically, for example by a rename.

    The stream runs in a cloned session, so its configuration, including the number of state
    ``partitions``, never affects the caller's other jobs.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is nothing to stream from at {path}")
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = _create_stream_session(spark, partitions).readStream.option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # Use a glob pattern so that the path can be either a single file or a directory.
    path = path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path
    if is_parquet(path):
        return reader.schema(schema).parquet(pattern)
    reader = reader.options(**CSV_READ_OPTIONS, header=True)
    csv_schema = with_csv_header_names(schema)
    if schema not in (OFFLINE_TRAIN, OFFLINE_TEST):
        return reader.csv(pattern, csv_schema).toDF(*schema.names)
    if files.has_data(spark, path):
        csv_schema = (
            spark.read.options(**CSV_READ_OPTIONS).csv(path, header=True).schema
        )
    return normalize_log_columns(
        reader.csv(pattern, csv_schema, enforceSchema=False)
    ).select(schema.names)


def start_append_stream(
    df: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted batches."""
    writer = df.writeStream.format("parquet").option("path", folder)
    return _start_query(df.sparkSession, writer, folder, every)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    *,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch."""
    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, folder, every)


def upsert_counts(
    counts_df: DataFrame, folder: str, keys: list[str], *, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a ``VersionedTable``, writing only the changed rows."""
    table = VersionedTable(counts_df.sparkSession, folder)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not _is_replay(table, updates_df, batch_id):
            table.upsert(batch_id, updates_df, keys)

    return for_each_batch(counts_df, upsert_batch, folder, every=every, mode="update")


def overwrite_result(
    df: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Write a small streaming result in full as a new ``VersionedTable`` version per batch."""
    table = VersionedTable(df.sparkSession, folder)

    def overwrite_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not _is_replay(table, batch_df, batch_id):
            table.replace(batch_id, batch_df)

    return for_each_batch(df, overwrite_batch, folder, every=every, mode="complete")


def _create_stream_session(spark: SparkSession, partitions: int | None) -> SparkSession:
    """Clone the session and apply the streaming defaults to any unset config keys."""
    # ``newSession`` would lose settings that can't be set again, such as the checkpoint directory.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, default in STREAM_DEFAULTS.items():
        session.conf.set(key, spark.conf.get(key, default))
    if partitions:
        session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def _is_replay(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is already committed. If so, run a no-op write to advance state."""
    is_committed = table.has_version(batch_id)
    if is_committed:
        batch_df.write.format("noop").mode("append").save()
    return is_committed


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    checkpoint_dir = f"{folder}/_checkpoint"
    # Without a checkpoint, batch IDs restart at 0 and new batches would be mistaken for replays.
    if not files.exists(spark, checkpoint_dir) and files.list_child_names(
        spark, folder
    ):
        raise FileExistsError(
            f"{folder} is not empty and has no checkpoint to resume from"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
