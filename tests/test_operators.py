"""Test operators on small inputs with hand-computed expected results."""

import datetime

import pytest

from couponworks.operators import (
    consumption,
    coupons,
    customers,
    features,
    merchants,
    quality,
    redemptions,
    tables,
)
from couponworks.queries.logs import preview_rows
from couponworks.sources.schemas import MERCHANT_TABLE, OFFLINE_TEST, OFFLINE_TRAIN
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows


def make_offline_log(spark, *rows):
    """Build an offline log for one user and merchant from (coupon_id, date_received, date_used)."""
    full_rows = [
        ("u", "m", coupon, "0.9", "1", received, used)
        for coupon, received, used in rows
    ]
    return made_up.table(spark, full_rows, OFFLINE_TRAIN)


def test_three_redemption_definitions_differ(spark):
    log_df = make_offline_log(
        spark,
        ("7", "20160101", "201601"),
        ("fixed", "20160101", "20160105"),
        ("null", "20160101", "20160105"),
        ("NULL", "20160131", "20160201"),
    )
    assert [r.coupon_id for r in consumption.filter_redeemed(log_df).collect()] == [
        "7",
        "NULL",
    ]
    dated_df = coupons.filter_dated_redemptions(log_df)
    assert [r.coupon_id for r in dated_df.collect()] == ["fixed", "NULL"]
    assert [r.label for r in features.add_label(log_df).collect()] == [0, 1, 1, 0]
    assert [r.label for r in features.add_label(log_df, calendar=True).collect()] == [
        0,
        1,
        1,
        1,
    ]


def test_excluded_coupons_and_label_window_are_configurable(spark):
    log_df = make_offline_log(
        spark, ("7", "20160101", "20160104"), ("fixed", "20160101", "20160105")
    )
    assert consumption.filter_redeemed(log_df, excluded=()).count() == 2
    assert coupons.filter_dated_redemptions(log_df, excluded=("fixed",)).count() == 1
    for calendar in (False, True):
        assert [
            r.label for r in features.add_label(log_df, calendar, days=3).collect()
        ] == [1, 0]


@pytest.mark.parametrize(
    ("days", "shares"),
    [
        ("10 11 20 21", (0.25, 0.5, 0.25)),
        ("01 15 31", (0.3333, 0.3333, 0.3333)),
        ("00 99", (0.5, 0.0, 0.5)),
        ("05 xx", (0.5, 0.0, 0.0)),
    ],
)
def test_period_shares(spark, days, shares):
    log_df = make_offline_log(
        spark, *(("7", None, f"201605{day}") for day in days.split())
    )
    assert collect_rows(coupons.coupon_period_distribution(log_df)) == [
        ("7", *shares, len(days.split()))
    ]


def test_ratio_ties_are_broken_by_string_id_then_count(spark):
    rows = [
        ("9", 0, 0, 5),
        ("100", 0, 0, 1),
        ("10", 0, 0, 2),
        ("10", 0, 0, 3),
        ("", 0, 0, 1),
    ]
    rows += [("1", 0, 0, 0), ("2", None, 0, 4), ("3", 743, 0, 57)]
    top_df = merchants.top_merchants_by_ratio(
        made_up.table(spark, rows, MERCHANT_TABLE)
    )
    assert collect_rows(top_df) == [
        (None, 1.0, 1, 1),
        ("10", 1.0, 3, 3),
        ("10", 1.0, 2, 2),
        ("100", 1.0, 1, 1),
        ("9", 1.0, 5, 5),
        ("3", 0.0713, 57, 800),
    ]


def test_32_bit_counts_do_not_overflow(spark):
    int_max = 2**31 - 1
    schema = (
        "merchant_id string, negative_count int, normal_count int, positive_count int"
    )
    df = made_up.table(spark, [("1", int_max, int_max, int_max)], schema)
    assert collect_rows(merchants.merchant_positive_ratio(df)) == [
        ("1", 0.3333, int_max, 3 * int_max)
    ]


@pytest.mark.parametrize("calendar", [False, True])
def test_accepts_integer_ids_distances_and_dates(spark, calendar):
    rows = [
        (1, 2, 3, "150:20", 4, 20161227, 20161230),
        (5, 6, None, None, None, None, 20160510),
    ]
    typed_df = made_up.table(
        spark,
        rows,
        "user_id bigint, merchant_id int, coupon_id int, discount_rate string, distance int, "
        "date_received int, date_used bigint",
    )
    string_df = tables.conform_to_schema(typed_df, OFFLINE_TRAIN)
    results = [
        collect_rows(features.build_features(df, calendar=calendar))
        for df in (typed_df, string_df)
    ]
    assert [row[:7] for row in results[0]] == rows
    assert [row[7:] for row in results[0]] == [row[7:] for row in results[1]]
    assert collect_rows(coupons.coupon_period_distribution(typed_df)) == [
        ("3", 0.0, 0.0, 1.0, 1)
    ]


def test_imputation_replaces_nan_and_null(spark):
    df = made_up.table(spark, [(float("nan"), None, None)], "a double, b int, c int")
    assert collect_rows(features.impute_features(df, ["a", "b"])) == [(0.0, 0, None)]


def test_normalize_missing_skips_non_string_and_unlisted_columns(spark):
    df = made_up.table(
        spark, [("null", "", 0), ("N/A", " ", 1)], "a string, b string, n int"
    )
    assert collect_rows(tables.normalize_missing(df)) == [
        (None, None, 0),
        ("N/A", " ", 1),
    ]
    normalized_df = tables.normalize_missing(df, ["a"], missing=("N/A",))
    assert collect_rows(normalized_df) == [("null", "", 0), (None, " ", 1)]


def test_open_coupons_close_on_redemption_or_expiry(spark):
    log_df = make_offline_log(
        spark, ("7", "20240220", "20240301"), ("7", "20240220", "20240401")
    )
    assert_same_rows(
        collect_rows(redemptions.count_daily_open_coupons(log_df)),
        [
            ("m", datetime.date(2024, 2, 20), 2, 0, 0, 2),
            ("m", datetime.date(2024, 3, 1), 0, 1, 0, 1),
            ("m", datetime.date(2024, 3, 6), 0, 0, 1, 0),
        ],
    )


def test_prior_purchases_exclude_receipt_date(spark):
    log_df = make_offline_log(
        spark,
        (None, None, "20240105"),
        (None, None, "20240105"),
        ("7", "20240105", "20240106"),
        ("8", "20240107", None),
    )
    expected = [(0, 1, 1, 1.0), (3, 1, 0, 0.0)]
    assert_same_rows(
        collect_rows(customers.redemption_by_prior_purchases(log_df)), expected
    )


def test_constant_feature_has_zero_stddev_across_partitions(spark):
    train_df = make_offline_log(spark, *[("7", "20240105", None)] * 997).repartition(7)
    test_df = made_up.table(
        spark, [("u", "m", "7", "0.7", "1", "20240105")], OFFLINE_TEST
    )
    drift = quality.compute_feature_drift(train_df, test_df).collect()
    assert {(row.train_stddev, row.shift) for row in drift} == {(0.0, None)}


def test_preview_returns_five_log_rows(spark, awkward_dir, empty_dir):
    log_rows = made_up.read_rows(awkward_dir, "offline_train")
    allowed = [(*row[:3], brute_force.inputs(row)[1]) for row in log_rows]
    actual = collect_rows(preview_rows(spark, awkward_dir))
    assert len(actual) == 5 and all(
        actual.count(row) <= allowed.count(row) for row in actual
    )
    assert preview_rows(spark, empty_dir).isEmpty()
