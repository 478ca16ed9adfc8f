"""Queries for individual offline coupon features and the full feature set."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.model import examples
from couponworks.operators import features, quality
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql

_DISCOUNT_PART_COUNT = "len(string_split(discount_rate, ':'))"
_FIRST_PART = sql.parse_double("split_part(discount_rate, ':', 1)")
_SECOND_PART = sql.parse_double("split_part(discount_rate, ':', 2)")
_DISCOUNT_RATIO = f"CASE WHEN {_FIRST_PART} > 0 AND isfinite({_SECOND_PART} / {_FIRST_PART}) THEN {_SECOND_PART} / {_FIRST_PART} END"
_DATE_RECEIVED_INT = (
    "CAST(CASE WHEN date_received SIMILAR TO '[0-9]{8}' THEN date_received END AS INT)"
)

_DISCOUNT = f"CASE {_DISCOUNT_PART_COUNT} WHEN 1 THEN {_FIRST_PART} WHEN 2 THEN {_SECOND_PART} WHEN 3 THEN {_DISCOUNT_RATIO} END"
_DISTANCE = f"coalesce({sql.parse_double('distance')}, 11)"
_MONTH = f"({_DATE_RECEIVED_INT} // 100 % 100)"
_WEEKDAY = f"({_DATE_RECEIVED_INT} % 100 % 7 + 1)"
_IS_WEEKEND = f"if({_WEEKDAY} > 5, 1, 0)"
_IS_END_OF_YEAR = f"if({_MONTH} IN (11, 12), 1, 0)"
_COUPON_TYPE = f"if(coalesce(discount_rate, 'null') = 'null', 0, [1, 1, 2][{_DISCOUNT_PART_COUNT}])"

LABEL = f"CAST({sql.IN_WINDOW_BY_INT_DIFF} AS INT) AS label"
IMPUTED_FEATURES = f"""
    coalesce({_DISCOUNT}, 0) AS discount_rate_num, {_DISTANCE} AS distance_num,
    coalesce({_MONTH}, 0) AS month, coalesce({_WEEKDAY}, 0) AS weekday,
    {_IS_WEEKEND} AS is_weekend, {_IS_END_OF_YEAR} AS is_end_of_year"""
_FEATURES = f"""
    {_DISCOUNT} AS discount_rate_num, {_DISTANCE} AS distance_num,
    {_MONTH} AS month, {_WEEKDAY} AS weekday,
    {_IS_WEEKEND} AS is_weekend, {_IS_END_OF_YEAR} AS is_end_of_year,
    {_COUPON_TYPE} AS coupon_type"""


def job_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline training log with all features and the label."""
    return features.build_features(inputs.offline_train(spark, data_dir))


TRAIN_FEATURES_SQL = f"SELECT *, {_FEATURES}, {LABEL} FROM offline_train"


def job_build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline test set with all features."""
    return features.build_features(
        inputs.offline_test(spark, data_dir), with_label=False
    )


NEW_COUPON_FEATURES_SQL = f"SELECT *, {_FEATURES} FROM offline_test"


def build_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline training log with the features and label from the calendar rules."""
    return features.build_features(inputs.offline_train(spark, data_dir), calendar=True)


CALENDAR_FEATURES_SQL = f"""
SELECT *,
       CASE WHEN {_DISCOUNT_PART_COUNT} = 1 THEN 1 - {_FIRST_PART} WHEN {_DISCOUNT_PART_COUNT} <= 3 THEN {_DISCOUNT_RATIO} END
           AS discount_rate_num,
       {_DISTANCE} AS distance_num,
       CAST(month({sql.parse_date("date_received")}) AS INT) AS month,
       CAST(isodow({sql.parse_date("date_received")}) AS INT) AS weekday,
       if(weekday > 5, 1, 0) AS is_weekend,
       if(month > 10, 1, 0) AS is_end_of_year,
       if({sql.is_present("discount_rate")}, [1, 2, 2][{_DISCOUNT_PART_COUNT}], 0) AS coupon_type,
       CAST({sql.IN_WINDOW_BY_DATE_DIFF} AS INT) AS label
FROM offline_train"""


def feature_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with each purchase's day of month."""
    return features.add_day_of_month(inputs.offline_train(spark, data_dir))


DAY_OF_MONTH_SQL = f"""
SELECT *, {sql.parse_integer("date_used[7:8]", "INT")} AS day_of_month FROM offline_train"""


def feature_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with the discount as a numeric feature."""
    return features.add_discount(inputs.offline_train(spark, data_dir))


DISCOUNT_SQL = f"SELECT *, {_DISCOUNT} AS discount_rate_num FROM offline_train"


def feature_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with the distance as a numeric feature."""
    return features.add_distance(inputs.offline_train(spark, data_dir))


DISTANCE_SQL = f"SELECT *, {_DISTANCE} AS distance_num FROM offline_train"


def feature_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log labelled by whether each coupon was used in the redemption window."""
    return features.add_label(inputs.offline_train(spark, data_dir))


LABEL_SQL = f"SELECT *, {LABEL} FROM offline_train"


def feature_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with the month of each receipt."""
    return _with_receipt_feature(spark, data_dir, "month")


MONTH_SQL = f"SELECT *, {_MONTH} AS month FROM offline_train"


def feature_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with each receipt's weekday, computed as day of month % 7 + 1."""
    return _with_receipt_feature(spark, data_dir, "weekday")


WEEKDAY_SQL = f"SELECT *, {_WEEKDAY} AS weekday FROM offline_train"


def feature_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with a flag for receipts on weekday 6 or 7."""
    return _with_receipt_feature(spark, data_dir, "is_weekend")


IS_WEEKEND_SQL = f"SELECT *, {_IS_WEEKEND} AS is_weekend FROM offline_train"


def feature_is_end_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with a flag for receipts in November or December."""
    return _with_receipt_feature(spark, data_dir, "is_end_of_year")


IS_END_OF_YEAR_SQL = f"SELECT *, {_IS_END_OF_YEAR} AS is_end_of_year FROM offline_train"


def feature_coupon_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with the coupon type feature."""
    return features.add_coupon_type(inputs.offline_train(spark, data_dir))


COUPON_TYPE_SQL = f"SELECT *, {_COUPON_TYPE} AS coupon_type FROM offline_train"


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline log with the six model features, imputing nulls with 0."""
    return features.add_model_inputs(inputs.offline_train(spark, data_dir))


IMPUTED_FEATURES_SQL = f"SELECT *, {IMPUTED_FEATURES} FROM offline_train"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's label and feature vector, expanded to one column per element."""
    id_cols = ("user_id", "coupon_id", "date_received")
    labelled_df = examples.add_inputs_and_label(inputs.offline_train(spark, data_dir))
    assembled_df = examples.assemble_features(labelled_df).withColumn(
        "values", vector_to_array("features")
    )
    feature_cols = (
        F.col("values")[i].alias(name) for i, name in enumerate(features.MODEL_INPUTS)
    )
    return assembled_df.select(*id_cols, *feature_cols, "label")


FEATURE_VECTORS_SQL = f"""
SELECT user_id, coupon_id, date_received,
       {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in features.MODEL_INPUTS)}, {LABEL}
FROM ({IMPUTED_FEATURES_SQL})"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each model feature between the training and test coupons."""
    return quality.compute_feature_drift(
        inputs.offline_train(spark, data_dir), inputs.offline_test(spark, data_dir)
    )


_DRIFT_PER_FEATURE = " UNION ALL ".join(f"""SELECT {number} AS input_no,
               avg({name}) FILTER (past) AS train_mean, avg({name}) FILTER (NOT past) AS test_mean,
               stddev_pop({name}) FILTER (past) AS train_stddev,
               stddev_pop({name}) FILTER (NOT past) AS test_stddev
        FROM pooled""" for number, name in enumerate(features.MODEL_INPUTS, start=1))
FEATURE_DRIFT_SQL = f"""
WITH pooled AS (
    SELECT past, {IMPUTED_FEATURES}
    FROM (SELECT *, true AS past FROM offline_train
          UNION ALL BY NAME SELECT *, false AS past FROM offline_test)
    WHERE {sql.is_present("coupon_id")}
)
SELECT *, (test_mean - train_mean) / nullif(train_stddev, 0) AS shift FROM ({_DRIFT_PER_FEATURE})"""


def _with_receipt_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    log = inputs.offline_train(spark, data_dir)
    return features.add_receipt_day(log).select(*log.columns, name)
