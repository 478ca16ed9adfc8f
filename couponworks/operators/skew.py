"""Detection of hot keys that cause data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds this fraction of the average shuffle partition size.
_HOT_KEY_FRACTION = 1 / 8
_BUCKETS_PER_TASK = 64

# Cap on the shuffle partitions considered, which bounds the bucket counts collected to the driver.
_MAX_TASKS = 4096


def has_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a non-null predicate that is true for rows whose key would skew a shuffle of ``df``.

    Scans the keys once and counts rows per hash bucket, so very little data is shuffled. Keys that
    share a bucket with a hot key are also flagged. All rows with the same key get the same result.
    """
    num_tasks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS
    )
    bucket = F.pmod(F.xxhash64(*keys), num_tasks * _BUCKETS_PER_TASK)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / num_tasks * _HOT_KEY_FRACTION
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
