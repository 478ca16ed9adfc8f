"""Schemas for the input and output datasets."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


ONLINE_LOG = StructType(
    _fields(
        StringType(),
        "user_id",
        "merchant_id",
        "action_code",
        "coupon_id",
        "discount_rate",
    )
    + _fields(StringType(), "date_received", "date_used")
)
OFFLINE_TEST = StructType(
    _fields(
        StringType(), "user_id", "merchant_id", "coupon_id", "discount_rate", "distance"
    )
    + _fields(StringType(), "date_received")
)
OFFLINE_TRAIN = StructType(OFFLINE_TEST.fields + _fields(StringType(), "date_used"))
ONLINE_FEED = StructType(
    _fields(LongType(), "file_id", "line_no") + _fields(StringType(), "raw_line")
)

MERCHANT_TABLE = StructType(
    _fields(StringType(), "merchant_id")
    + _fields(LongType(), "negative_count", "normal_count", "positive_count")
)
MERCHANT_RATIOS = StructType(
    _fields(StringType(), "merchant_id")
    + _fields(DoubleType(), "positive_ratio")
    + _fields(LongType(), "positive_count", "total_count")
)
PERIOD_DISTRIBUTION = StructType(
    _fields(StringType(), "coupon_id")
    + _fields(DoubleType(), "early_prob", "mid_prob", "late_prob")
)
PREDICTIONS = StructType(
    _fields(StringType(), "user_id", "merchant_id", "coupon_id", "date_received")
    + _fields(DoubleType(), "prob")
    + _fields(IntegerType(), "prediction")
)
SUBMISSION = StructType(
    _fields(StringType(), "user_id", "coupon_id", "date_received")
    + _fields(DoubleType(), "probability")
)

# Maps column names to the header names used in the CSV logs and the submission file.
CSV_HEADERS = {
    "user_id": "User_id",
    "merchant_id": "Merchant_id",
    "action_code": "Action",
    "coupon_id": "Coupon_id",
    "discount_rate": "Discount_rate",
    "distance": "Distance",
    "date_received": "Date_received",
    "date_used": "Date",
    "probability": "Probability",
}


def with_csv_header_names(schema: StructType) -> StructType:
    """Return the schema with its fields renamed to their CSV header names."""
    return StructType(
        [StructField(CSV_HEADERS.get(f.name, f.name), f.dataType) for f in schema]
    )
