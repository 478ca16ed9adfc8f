"""Tests for point-in-time features, attribution, lift and lag trends using hand-computed cases."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from couponworks.operators import campaigns, history, redemptions
from couponworks.plans.history_prediction import predict_from_history
from couponworks.queries import inputs, timelines
from couponworks.sources.schemas import OFFLINE_TEST, OFFLINE_TRAIN, ONLINE_LOG
from tests import brute_force, made_up
from tests.brute_force import day, is_present
from tests.compare import assert_same_rows, collect_rows


def make_offline_log(spark, rows):
    """Build a training log from (user, merchant, coupon, date received, date used) tuples."""
    return made_up.table(
        spark, [(*row[:3], "0.9", "1", *row[3:]) for row in rows], OFFLINE_TRAIN
    )


def test_history_features_use_only_events_before_receipt_date(spark):
    train_rows = [
        ("u", "m", "a", "20240101", "20240110"),
        ("u", "m", "b", "20240110", None),
        ("v", "m", "c", "20240111", "20240301"),
        ("null", "m", "d", "20240111", None),
        ("u", "m", None, "20240101", "20240102"),
    ]
    test_df = made_up.table(
        spark, [("u", "n", "fixed", "0.9", "1", "20240401")] * 2, OFFLINE_TEST
    )
    features_df = history.history_features(make_offline_log(spark, train_rows), test_df)
    assert_same_rows(
        collect_rows(features_df.select("coupon_id", *history.COUNT_COLUMNS, "label")),
        [
            ("a", 0, 0, 0, 0, 1),
            ("b", 1, 0, 1, 0, 0),
            ("c", 0, 0, 2, 1, 0),
            ("d", None, None, 2, 1, 0),
            *[("fixed", 2, 1, 0, 0, None)] * 2,
        ],
    )


def test_attribution_credits_latest_coupon_and_breaks_ties_by_id(spark):
    touchpoints = [
        ("early", "20240101"),
        ("9", "20240105"),
        ("10", "20240105"),
        ("fixed", "20240106"),
    ]
    online_rows = [
        ("u", "m", "2", coupon_id, "0.9", date_received, None)
        for coupon_id, date_received in touchpoints * 2
    ]
    purchase_dates = [
        "20231231",
        "20240104",
        "20240105",
        "20240120",
        "20240120",
        "20240121",
    ]
    purchases = [("u", "m", None, None, date_used) for date_used in purchase_dates] + [
        ("v", "m", "7", None, purchase_dates[2])
    ]
    attribution_df = campaigns.online_to_shop_attribution(
        made_up.table(spark, online_rows, ONLINE_LOG),
        make_offline_log(spark, purchases),
    )
    expected = [
        ("m", "early", 1, 1, 3.0),
        ("m", "10", 3, 1, 10.0),
        ("m", None, 3, 2, None),
    ]
    assert_same_rows(collect_rows(attribution_df), expected)


def test_lift_requires_complete_16_day_pre_and_post_windows(spark):
    purchase_dates = [
        "20240115",
        "20240116",
        "20240131",
        "20240201",
        "20240216",
        "20240217",
    ]
    rows = [("u", "m", None, None, date_used) for date_used in purchase_dates]
    rows += [("u", "m", "a", "20240201", "20240203"), ("u", "m", "a", "20240210", None)]
    rows += [
        ("u", "m", "late", "20240203", None),
        ("u", "quiet", "a", "20240201", None),
    ]
    assert_same_rows(
        collect_rows(campaigns.coupon_campaign_lift(make_offline_log(spark, rows))),
        [
            ("m", "a", date(2024, 2, 1), 2, 3, 2, 2, 0.5),
            ("m", "late", date(2024, 2, 3), 2, 3, 2, 2, None),
            ("quiet", "a", date(2024, 2, 1), 0, 0, 0, 0, None),
        ],
    )


def test_lag_trend_compares_each_month_with_all_prior_redemptions(spark):
    date_pairs = [
        ("20240101", "20240103"),
        ("20240101", "20240105"),
        ("20240130", "20240202"),
    ]
    date_pairs += [
        ("20240401", "20240401"),
        ("20240401", "20240501"),
        ("20240502", "20240501"),
    ]
    trend_df = redemptions.compute_merchant_lag_trend(
        make_offline_log(spark, [("u", "m", "7", *pair) for pair in date_pairs])
    )
    assert_same_rows(
        collect_rows(trend_df.drop("merchant_id")),
        [
            ("202401", 2, 3.0, 0, None, None, None),
            ("202402", 1, 3.0, 2, 3.0, 0.0, "same"),
            ("202404", 1, 0.0, 3, 3.0, -3.0, "sooner"),
            ("202405", 1, 30.0, 4, 2.25, 27.75, "later"),
        ],
    )


def is_receipt(row):
    return is_present(row[2]) and day(row[5]) is not None


def brute_force_history_features(rows, history_rows):
    """Compute the eight features of each offline row by scanning its earlier coupon receipts."""
    receipts_by_key = defaultdict(list)
    for row in history_rows:
        for key_index in (0, 1):
            receipts_by_key[key_index, row[key_index]].append(
                (*row[5:], brute_force.label(*row[5:], True))
            )

    def compute_smoothed_rate(row, key_index):
        receipts = (
            receipts_by_key[key_index, row[key_index]]
            if is_receipt(row) and is_present(row[key_index])
            else []
        )
        prior_outcomes = [
            label and date_used < row[5]
            for date_received, date_used, label in receipts
            if date_received < row[5]
        ]
        return (sum(prior_outcomes) + 1) / (len(prior_outcomes) + 2)

    rates = [
        [compute_smoothed_rate(row, 0), compute_smoothed_rate(row, 1)] for row in rows
    ]
    return np.hstack([brute_force.build_design_matrix(rows, calendar=True), rates])


def test_history_model_predictions_and_holdout_auc_match_reference_fits(
    spark, small_dir
):
    train_rows = list(filter(is_receipt, made_up.read_rows(small_dir, "offline_train")))
    test_rows = made_up.read_rows(small_dir, "offline_test")
    x = brute_force_history_features(train_rows, train_rows)
    y = brute_force.labels(train_rows, True)
    test_x = brute_force_history_features(test_rows, train_rows)
    result = predict_from_history(
        inputs.offline_train(spark, small_dir), inputs.offline_test(spark, small_dir)
    )

    expected_probs = brute_force.probabilities(
        test_x, *brute_force.fit_to_convergence(x, y)
    )
    expected_rows = [
        (*row[:3], row[5], *features[6:].tolist())
        for row, features in zip(test_rows, test_x)
    ]
    scored = collect_rows(result.table)
    assert_same_rows([row[:6] for row in scored], expected_rows)
    assert sorted(row[6] for row in scored) == pytest.approx(
        sorted(expected_probs), abs=2e-3
    )

    receipt_dates = np.array([day(row[5]) for row in train_rows])
    assert result.check_month == receipt_dates.max().replace(day=1)
    train_mask = receipt_dates < result.check_month - timedelta(15)
    holdout_mask = receipt_dates >= result.check_month
    for n_features, auc in ((8, result.auc_with_rates), (6, result.auc_without_rates)):
        fit = brute_force.fit_to_convergence(x[train_mask, :n_features], y[train_mask])
        scores = brute_force.probabilities(x[holdout_mask, :n_features], *fit)
        assert auc == pytest.approx(brute_force.auc(scores, y[holdout_mask]), abs=0.01)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_history_model_scores_every_row_of_dirty_and_empty_logs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored = timelines.job_predict_from_history(spark, data_dir).collect()
    assert len(scored) == len(made_up.read_rows(data_dir, "offline_test"))
    assert all(0 <= row.prob <= 1 and 0 < row.user_rate < 1 for row in scored)
