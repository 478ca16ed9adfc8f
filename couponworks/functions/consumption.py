"""Expressions that classify log rows by whether they have a coupon, a purchase, both or neither."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponworks.functions.text import (
    MISSING_VALUES,
    as_text,
    is_present,
    null_if_empty,
)

# Sentinel coupon ID for a fixed-price deal, which does not count as a coupon.
FIXED_PRICE = "fixed"

# negative: unused coupon; normal: purchase without a coupon; positive: purchase with a coupon.
CLASSES = ("negative", "normal", "positive")
OTHER_CLASS = "other"
CLASS_COUNTS = tuple(f"{name}_count" for name in CLASSES)


def has_coupon(excluded_ids: tuple[str, ...] = (FIXED_PRICE,)) -> Column:
    """Return whether the row has a coupon ID that is not in ``excluded_ids``. Never null."""
    return is_present("coupon_id", MISSING_VALUES + excluded_ids)


def has_purchase() -> Column:
    """Return whether the row has a purchase date, even an invalid one. Never null."""
    return is_present("date_used")


def is_redemption(excluded_ids: tuple[str, ...] = (FIXED_PRICE,)) -> Column:
    """Return whether the row is a purchase with a coupon. Never null."""
    return has_coupon(excluded_ids) & has_purchase()


def is_consumption() -> Column:
    """Return whether the row has a coupon or a purchase. Never null."""
    return has_coupon() | has_purchase()


def consumption_class() -> Column:
    """Classify the row as ``negative``, ``normal``, ``positive`` or ``other``. Never null."""
    coupon_present = has_coupon()
    purchase_present = has_purchase()
    negative, normal, positive = CLASSES
    return (
        F.when(coupon_present & purchase_present, positive)
        .when(coupon_present, negative)
        .when(purchase_present, normal)
        .otherwise(OTHER_CLASS)
    )


def count_classes() -> list[Column]:
    """Return the ``negative_count``, ``normal_count`` and ``positive_count`` log aggregates."""
    coupon_present = has_coupon()
    purchase_present = has_purchase()
    conditions = (
        coupon_present & ~purchase_present,
        purchase_present & ~coupon_present,
        coupon_present & purchase_present,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CLASS_COUNTS, conditions)
    ]


def sum_class_counts() -> list[Column]:
    """Return aggregates that sum each of the three class counts over pre-aggregated rows."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CLASS_COUNTS]


def merchant_key() -> Column:
    """Normalize an empty ``merchant_id`` to null, since CSV cannot distinguish the two."""
    return null_if_empty("merchant_id").alias("merchant_id")


def activity_date() -> Column:
    """Return the purchase date as a string, falling back to the date the coupon was received."""
    return F.when(has_purchase(), as_text("date_used")).otherwise(
        as_text("date_received")
    )
