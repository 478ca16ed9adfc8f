"""Output names for the batch jobs, and a reader for the saved coupon ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUPON_USAGE = "coupon_usage"
MERCHANT_CONSUMPTION = "merchant_consumption"
TOP_MERCHANTS = "top_merchants"
PERIOD_DISTRIBUTION = "period_distribution"
PREDICTIONS = "predictions"
SUBMISSION = "submission"
MODEL = "model.json"

# Schema of the run summary, which lists the number of rows written to each output.
ROW_COUNTS_SCHEMA = "output_name string, row_count bigint"


def read_coupon_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved coupon ranking. Coupon IDs must not contain line breaks.

    IDs are unquoted, so the count is parsed from the text after the last comma.
    """
    line = F.col("value")
    count = F.substring_index(line, ",", -1)
    return spark.read.text(path, lineSep="\n").select(
        line.substr(F.lit(1), F.length(line) - F.length(count) - 1).alias("coupon_id"),
        count.cast("bigint").alias("usage_count"),
    )
