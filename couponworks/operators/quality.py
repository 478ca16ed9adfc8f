"""Data quality checks on the inputs: profiling, validation and feature drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.functions.consumption import FIXED_PRICE
from couponworks.functions.dates import to_day, year_month
from couponworks.functions.reuse import built_once, prevent_filter_pushdown
from couponworks.functions.text import (
    NULL_TOKEN,
    as_text,
    is_present,
    matches,
    null_if_missing,
)
from couponworks.operators.features import MODEL_INPUTS, add_model_inputs
from couponworks.operators.redemptions import DISTANCE_BUCKETS
from couponworks.operators.tables import union_with_source

DATE_COLUMNS = ("date_received", "date_used")

# Regex patterns that valid values of the non-date log columns must match.
COLUMN_PATTERNS = {
    "user_id": "[0-9]+",
    "merchant_id": "[0-9]+",
    "action_code": "[012]",
    "coupon_id": f"[0-9]+|{FIXED_PRICE}",
    "discount_rate": rf"[0-9]+(?:\.[0-9]+)?(?::[0-9]+(?:\.[0-9]+)?){{0,2}}|{FIXED_PRICE}",
    "distance": "|".join(DISTANCE_BUCKETS),
}

_ISSUE_COUNT_COLUMNS = ("null_count", "empty_count", "token_count", "malformed_count")


def profile_datasets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and column names."""
    profiles = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    }
    return union_with_source(profiles, "table_name")


def build_log_quality_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty, literal ``null`` and malformed values per log and column."""
    return union_with_source(
        {name: _profile_column_issues(log) for name, log in logs.items()}, "table_name"
    )


def validate_offline_rows(log: DataFrame) -> DataFrame:
    """Add ``received_on``, ``used_on`` and a rejection ``reason``, which is null for valid rows.

    The reason is the first match among ``no_id``, ``bad_date``, ``no_date`` and ``used_early``.
    """
    received_on = F.col("received_on")
    used_on = F.col("used_on")
    invalid_receipt_date = is_present("date_received") & received_on.isNull()
    invalid_use_date = is_present("date_used") & used_on.isNull()
    reason = (
        F.when(~is_present("user_id") | ~is_present("merchant_id"), "no_id")
        .when(invalid_receipt_date | invalid_use_date, "bad_date")
        .when(received_on.isNull() & used_on.isNull(), "no_date")
        .when(used_on < received_on, "used_early")
    )
    parsed_dates = {
        "received_on": to_day("date_received"),
        "used_on": to_day("date_used"),
    }
    return log.withColumns(parsed_dates).withColumn(
        "reason", prevent_filter_pushdown(reason)
    )


def normalize_valid_offline_rows(validated_df: DataFrame) -> DataFrame:
    """Keep rows passing ``validate_offline_rows``, nullify missing values and add ``log_month``."""
    string_columns = (
        "user_id",
        "merchant_id",
        "coupon_id",
        "discount_rate",
        "distance",
    )
    first_date = F.coalesce(null_if_missing("date_received"), as_text("date_used"))
    return validated_df.filter(F.col("reason").isNull()).select(
        *(null_if_missing(name).alias(name) for name in string_columns),
        "received_on",
        "used_on",
        year_month(first_date).alias("log_month"),
    )


def compute_feature_drift(
    train_log: DataFrame, test_log: DataFrame, calendar: bool = False
) -> DataFrame:
    """Compute each model feature's mean and standard deviation over train and test coupons.

    ``shift`` is the difference in means, in training standard deviations. A large shift means
    the model is scoring coupons unlike those it was trained on.
    """
    logs = {"train": train_log, "test": test_log}
    stats_by_split = {
        split: _compute_feature_stats(log, calendar) for split, log in logs.items()
    }
    stats_df = union_with_source(stats_by_split, "side")
    pivoted = stats_df.groupBy("input_no").pivot("side", list(logs))
    wide_df = pivoted.agg(F.max("mean").alias("mean"), F.max("stddev").alias("stddev"))
    shift = F.try_divide(
        F.col("test_mean") - F.col("train_mean"), F.col("train_stddev")
    )
    return wide_df.select(
        "input_no",
        "train_mean",
        "test_mean",
        "train_stddev",
        "test_stddev",
        shift.alias("shift"),
    )


def _profile_column_issues(log: DataFrame) -> DataFrame:
    """Map each value to an issue index and count issues per column in one scan and aggregation."""
    issues_df = log.select([_issue_index(name).alias(name) for name in log.columns])
    column_stats = F.array([_count_issues(name) for name in log.columns])
    return issues_df.agg(column_stats.alias("columns")).select(F.inline("columns"))


@built_once
def _count_issues(name: str) -> Column:
    issue_index = F.col(name)
    counts = (
        F.count_if(issue_index == i).alias(issue)
        for i, issue in enumerate(_ISSUE_COUNT_COLUMNS)
    )
    return F.struct(
        F.lit(name).alias("column_name"), F.count("*").alias("row_count"), *counts
    )


@built_once
def _issue_index(name: str) -> Column:
    """Return the index of a value's issue in ``_ISSUE_COUNT_COLUMNS``, or null if it is valid."""
    value = as_text(name)
    if name in DATE_COLUMNS:
        is_malformed = to_day(value).isNull()
    else:
        is_malformed = ~matches(value, COLUMN_PATTERNS.get(name, "(?s).*"))
    missing_cases = (
        F.when(value.isNull(), 0).when(value == "", 1).when(value == NULL_TOKEN, 2)
    )
    return missing_cases.when(is_malformed, 3)


def _compute_feature_stats(log: DataFrame, calendar: bool) -> DataFrame:
    features_df = add_model_inputs(log.filter(is_present("coupon_id")), calendar)
    feature_stats = []
    for index, name in enumerate(MODEL_INPUTS, start=1):
        # Rounding error from merging partial aggregates can give a constant feature a tiny stddev.
        stddev = F.when(F.min(name) == F.max(name), 0.0).otherwise(F.stddev_pop(name))
        feature_stats.append(
            F.struct(
                F.lit(index).alias("input_no"),
                F.avg(name).alias("mean"),
                stddev.alias("stddev"),
            )
        )
    return features_df.agg(F.array(*feature_stats).alias("inputs")).select(
        F.inline("inputs")
    )
