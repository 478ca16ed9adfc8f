"""Tests for sketch and segmentation error bounds against exact results computed in Python."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from couponworks.model import evaluation, segments
from couponworks.operators import estimates
from couponworks.queries import coupons, merchants, redemptions, scoring
from couponworks.sources.schemas import MERCHANT_TABLE
from tests import brute_force, made_up
from tests.compare import collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_coupons(estimates_df, usage):
    total = sum(usage.values())
    reported = {row.coupon_id: row for row in estimates_df.collect()}
    assert {coupon for coupon, count in usage.items() if count >= 0.002 * total} <= set(
        reported
    )
    for coupon, row in reported.items():
        assert usage[coupon] >= 0.001 * total and row.total_redemptions == total
        assert abs(row.usage_estimate - usage[coupon]) <= 0.001 * total


def test_frequent_coupons(spark, data_dir):
    usage = dict(fetch_sql_rows(data_dir, coupons.COUPON_USAGE_SQL))
    assert_frequent_coupons(coupons.approx_frequent_coupons(spark, data_dir), usage)


def test_frequent_coupons_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "string(if(id % 3 = 0, floor(sqrt(id / 3)), id + 1000)) AS coupon_id"
    log = spark.range(0, 300_000, numPartitions=5).selectExpr(
        id_expr, "'20240105' AS date_used"
    )
    usage = Counter(
        str(int((i / 3) ** 0.5) if i % 3 == 0 else i + 1000) for i in range(300_000)
    )
    assert max(usage.values()) >= 600
    assert_frequent_coupons(estimates.approx_frequent_coupons(log), usage)


def test_merchant_reach(spark, data_dir):
    users = defaultdict(list)
    for table, coupon_index in (("online_log", 3), ("offline_train", 2)):
        for row in made_up.read_rows(data_dir, table):
            user, merchant, coupon = ids = row[0], row[1], row[coupon_index]
            if all(map(brute_force.is_present, ids)) and coupon != "fixed":
                users[merchant].append(user)
    reach = merchants.approx_merchant_reach(spark, data_dir).collect()
    issued_counts = {merchant: len(user_ids) for merchant, user_ids in users.items()}
    assert {row.merchant_id: row.issued_count for row in reach} == issued_counts
    for row in reach:
        assert row.user_estimate == pytest.approx(
            len(set(users[row.merchant_id])), rel=0.05, abs=2
        )


def test_merchant_reach_with_high_user_cardinality(spark):
    columns = ("id % 150000 AS user_id", "'m' AS merchant_id", "'7' AS coupon_id")
    log = spark.range(400_000).selectExpr(*columns)
    reach = estimates.approx_merchant_reach(log, log).first()
    assert reach.issued_count == 800_000 and reach.user_estimate == pytest.approx(
        150_000, rel=0.05
    )


def assert_lag_quantiles(estimates_df, lags_by_merchant):
    rows = estimates_df.collect()
    assert {row.merchant_id for row in rows} == set(lags_by_merchant)
    for row in rows:
        lags = np.array(lags_by_merchant[row.merchant_id])
        assert row.use_count == len(lags) and row.median_days <= row.p90_days
        for level, value in ((0.5, row.median_days), (0.9, row.p90_days)):
            assert value in lags
            assert (lags <= value).mean() >= level - 0.01 and (
                lags < value
            ).mean() <= level + 0.01


def test_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    for _, merchant, coupon, _, _, received, used in made_up.read_rows(
        data_dir, "offline_train"
    ):
        start = brute_force.day(received)
        end = brute_force.day(used)
        if (
            all(map(brute_force.is_present, (merchant, coupon)))
            and start
            and end
            and start <= end
        ):
            lags[merchant].append((end - start).days)
    assert_lag_quantiles(redemptions.approx_lag_quantiles(spark, data_dir), lags)


def test_lag_quantiles_with_many_distinct_lags(spark):
    log = spark.range(0, 90_000, numPartitions=7).selectExpr(
        "string(if(id % 3 = 0, 0, floor(sqrt(id)))) AS merchant_id",
        "'7' AS coupon_id",
        "'20000101' AS date_received",
        "date_format(date_add('2000-01-01', int(id * 7919 % 20011)), 'yyyyMMdd') AS date_used",
    )
    lags = defaultdict(list)
    for i in range(90_000):
        lags[str(0 if i % 3 == 0 else int(i**0.5))].append(i * 7919 % 20011)
    assert_lag_quantiles(estimates.approx_lag_quantiles(log), lags)


def test_approximate_auc(spark, data_dir):
    ((positives, negatives, exact_auc),) = fetch_sql_rows(data_dir, scoring.AUC_SQL)
    estimate = scoring.approx_auc(spark, data_dir).first()
    assert estimate.row_count == positives + negatives
    assert estimate.auc == (
        None if exact_auc is None else pytest.approx(exact_auc, abs=0.002)
    )


def test_approximate_auc_distinguishes_near_zero_probabilities(spark):
    rng = random.Random(1)
    rows = [(i % 2, 1e-12 * (rng.random() + i % 2 / 2)) for i in range(20_000)]
    scored_df = made_up.table(spark, rows, "label int, prob double").repartition(5)
    labels, scores = zip(*rows)
    exact_auc = brute_force.auc(scores, labels)
    assert evaluation.approx_auc(scored_df).first().auc == pytest.approx(
        exact_auc, abs=0.002
    )
    assert collect_rows(evaluation.approx_auc(scored_df.filter("label = 1"))) == [
        (10_000, None)
    ]


def test_exact_auc_handles_pair_counts_exceeding_int64(spark):
    weight = 3 * 10**12
    rows = [
        (1, 0.8, 1, weight),
        (1, 0.3, 0, weight),
        (0, 0.3, 0, weight),
        (0, 0.1, 0, weight),
    ]
    scored_df = made_up.table(
        spark, rows, "label int, prob double, prediction int, weight bigint"
    )
    metrics = evaluation.model_quality(scored_df, weight="weight").first()
    assert metrics.row_count == 4 * weight
    assert (metrics.auc, metrics.accuracy) == pytest.approx((0.875, 0.75))


def assert_valid_segments(segments_df):
    rows = segments_df.collect()
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    n_distinct = len({row[1:4] for row in rows})
    assert set(labels) == set(range(min(n_distinct, 4)))
    assert len({row[1:] for row in rows}) == n_distinct
    if rows:
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in sorted(set(labels))]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    return rows


def test_merchant_segments(spark, data_dir):
    rows = assert_valid_segments(merchants.merchant_segments(spark, data_dir))
    assert {row.merchant_id: row[1:4] for row in rows} == {
        merchant: tuple(count / sum(counts) for count in counts)
        for merchant, *counts in fetch_sql_rows(data_dir, merchants.MERCHANT_TABLE_SQL)
        if brute_force.is_present(merchant)
    }


@pytest.mark.parametrize("mixes", [1, 4, 5, 9])
def test_skewed_input_produces_no_empty_segments(spark, mixes):
    rows = [(f"common{i}", 0, 1 + i % 3, 0) for i in range(5000)]
    rows += [(f"rare{i}", 10**i, 0, 1) for i in range(1, mixes)]
    assert_valid_segments(
        segments.merchant_segments(made_up.table(spark, rows, MERCHANT_TABLE))
    )
