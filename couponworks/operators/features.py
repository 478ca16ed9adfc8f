"""Feature engineering and redemption labels for offline coupons.

There are two sets of rules. The default digit rules do arithmetic on the digits of a date and
take an offer at face value; models and exports made with them stay comparable with earlier ones.
The calendar rules use parsed dates and the actual discount.

=====================  ================================  =================================
Column                 Digit rules                       Calendar rules
=====================  ================================  =================================
``discount_rate_num``  ``0.9``: 0.9, ``150:20``: 20      the fraction saved
``month``              digits 5-6                        the month of a valid date
``weekday``            1 + day of month mod 7            1 (Monday) to 7
``coupon_type``        by the number of colons           no offer, rate or amount off
``label``              dates subtracted as integers      days between the dates
=====================  ================================  =================================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.functions import dates, offers
from couponworks.functions.text import integer_gap_within, to_number

# Sentinel value: one more than the maximum distance recorded in the logs.
UNKNOWN_DISTANCE = 11.0
WEEKEND_DAYS = (6, 7)
END_OF_YEAR_MONTHS = (11, 12)

# Feature columns of the redemption model, in the order of its weights.
MODEL_INPUTS = (
    "discount_rate_num",
    "distance_num",
    "month",
    "weekday",
    "is_weekend",
    "is_end_of_year",
)


def add_day_of_month(log: DataFrame) -> DataFrame:
    """Add ``day_of_month``, characters 7-8 of the purchase date as an integer."""
    return log.withColumn("day_of_month", dates.day_of_month("date_used"))


def add_discount(log: DataFrame, calendar: bool = False) -> DataFrame:
    """Add ``discount_rate_num``, which is null if the offer can't be parsed."""
    parse_discount = offers.fraction_saved if calendar else offers.face_value
    return log.withColumn("discount_rate_num", parse_discount("discount_rate"))


def add_distance(log: DataFrame, fill_value: float = UNKNOWN_DISTANCE) -> DataFrame:
    """Add ``distance_num``, using ``fill_value`` for missing or non-numeric distances."""
    return log.withColumn(
        "distance_num", F.coalesce(to_number("distance"), F.lit(fill_value))
    )


def add_receipt_day(log: DataFrame, calendar: bool = False) -> DataFrame:
    """Add the receipt's nullable ``month`` and ``weekday``, and non-null weekend/year-end flags."""
    if calendar:
        receipt_date = dates.to_day("date_received")
        month = F.month(receipt_date)
        weekday = F.weekday(receipt_date) + 1
    else:
        month = dates.month_digits("date_received")
        weekday = dates.day_digits("date_received") % 7 + 1
    return log.withColumns({"month": month, "weekday": weekday}).withColumns(
        {
            "is_weekend": _flag(F.col("weekday").isin(*WEEKEND_DAYS)),
            "is_end_of_year": _flag(F.col("month").isin(*END_OF_YEAR_MONTHS)),
        }
    )


def add_coupon_type(log: DataFrame, calendar: bool = False) -> DataFrame:
    """Add ``coupon_type``, which describes the offer but is not a model input."""
    classify_offer = offers.type_by_meaning if calendar else offers.type_by_form
    return log.withColumn("coupon_type", classify_offer("discount_rate"))


def add_label(
    log: DataFrame, calendar: bool = False, days: int = dates.REDEMPTION_DAYS
) -> DataFrame:
    """Add ``label``: 1 if the purchase came 0 to ``days`` days after the receipt, else 0."""
    if calendar:
        is_redeemed = dates.within_days(
            dates.to_day("date_received"), dates.to_day("date_used"), days
        )
    else:
        is_redeemed = integer_gap_within("date_received", "date_used", days)
    return log.withColumn("label", is_redeemed.cast("int"))


def build_features(
    log: DataFrame, with_label: bool = True, calendar: bool = False
) -> DataFrame:
    """Add all features and, optionally, the label, which requires a log with known outcomes."""
    features_df = add_coupon_type(_add_base_features(log, calendar), calendar)
    return add_label(features_df, calendar) if with_label else features_df


def impute_features(
    features_df: DataFrame, columns: Sequence[str] = MODEL_INPUTS, fill_value: int = 0
) -> DataFrame:
    """Replace null and NaN in ``columns`` with ``fill_value``."""
    return features_df.fillna(fill_value, list(columns))


def add_model_inputs(log: DataFrame, calendar: bool = False) -> DataFrame:
    """Add the six model features and impute their missing values."""
    return impute_features(_add_base_features(log, calendar))


def _add_base_features(log: DataFrame, calendar: bool) -> DataFrame:
    return add_receipt_day(add_distance(add_discount(log, calendar)), calendar)


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
