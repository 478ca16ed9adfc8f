"""Test that the hot-key and regular code paths give the same results. All rows are synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from couponworks.operators import campaigns, history
from couponworks.operators.skew import has_hot_key
from couponworks.queries import timelines
from tests import made_up
from tests.compare import assert_matches_sql

# Predicates that mark no users, some users and all users as hot keys.
HOT_USER_PREDICATES = ["false", "coalesce(user_id IN ('7', 'null'), true)", "true"]


def even_logs():
    """Return logs where 1,000 users each receive one coupon online and redeem it in store."""
    users = [str(user) for user in range(1000)]
    return {
        "online_log": [
            (user, "m", "2", "c", "0.9", "20240101", None) for user in users
        ],
        "offline_train": [
            (user, "m", "c", "0.9", "1", "20240101", "20240103") for user in users
        ],
    }


def skewed_logs():
    """Return ``even_logs()`` with one row duplicated to make up about 20% of each log."""
    return {name: rows + rows[:1] * 250 for name, rows in even_logs().items()}


@pytest.fixture
def shuffle_keys(spark, settings, capsys):
    """Return a helper listing a query's shuffle keys, last first, with auto-broadcast disabled."""

    def get_shuffle_keys(query, data_dir):
        with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, data_dir).explain()
        plan = re.sub(r"#\d+", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)

    return get_shuffle_keys


@pytest.mark.parametrize("hot", ["busy", None])
def test_detects_hot_key_with_20_percent_of_rows(spark, hot):
    df = made_up.table(
        spark, [(str(n),) for n in range(1000)] + [(hot,)] * 250, "id string"
    )
    is_hot = has_hot_key(df, "id")
    hot_ids = [row.id for row in df.filter(is_hot).collect()]
    assert hot_ids.count(hot) == 250 and len(hot_ids) < 260
    assert df.filter(~is_hot).count() == 1250 - len(hot_ids)
    assert df.filter(has_hot_key(df.limit(0), "id")).isEmpty()


def test_regular_user_counts_use_one_shuffle_without_materialization(
    shuffle_keys, tmp_path
):
    data_dir = made_up.write_tables(tmp_path, even_logs())
    with mock.patch.object(
        history, "materialize", wraps=history.materialize
    ) as materialize_spy:
        keys = shuffle_keys(timelines.build_history_features, data_dir)
    assert keys == ["merchant_id, day", "user_id", "merchant_id, day"]
    assert [record.id for record in materialize_spy.call_args.args[0].collect()] == [
        "m"
    ]


def test_hot_user_receipts_bypass_window_aggregation(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, skewed_logs())
    with mock.patch.object(
        history, "_add_user_counts", wraps=history._add_user_counts
    ) as window_spy:
        features_df = timelines.build_history_features(spark, data_dir)
    assert window_spy.call_args.args[0].filter("user_id = '0'").isEmpty()
    assert_matches_sql(features_df, timelines.HISTORY_FEATURES_SQL, data_dir)


@pytest.mark.parametrize("hot_users", HOT_USER_PREDICATES)
def test_history_of_dirty_logs_is_independent_of_hot_keys(
    spark, awkward_dir, hot_users
):
    with mock.patch.object(history, "has_hot_key", return_value=F.expr(hot_users)):
        features_df = timelines.build_history_features(spark, awkward_dir)
    assert_matches_sql(features_df, timelines.HISTORY_FEATURES_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("logs", "counted_first"),
    [(even_logs, []), (skewed_logs, ["merchant_id, user_id, day, coupon_id"])],
)
def test_attribution_preaggregates_only_hot_customers_by_day(
    spark, shuffle_keys, tmp_path, logs, counted_first
):
    query = timelines.online_to_shop_attribution
    data_dir = made_up.write_tables(tmp_path, logs())
    keys = shuffle_keys(query, data_dir)
    assert keys[1:] == ["merchant_id, user_id", *counted_first]
    assert_matches_sql(
        query(spark, data_dir), timelines.CREDITED_PURCHASES_SQL, data_dir
    )


@pytest.mark.parametrize("hot_users", HOT_USER_PREDICATES)
def test_attribution_of_dirty_logs_is_independent_of_hot_keys(
    spark, awkward_dir, hot_users
):
    with mock.patch.object(campaigns, "has_hot_key", return_value=F.expr(hot_users)):
        attributed_df = timelines.online_to_shop_attribution(spark, awkward_dir)
    assert_matches_sql(attributed_df, timelines.CREDITED_PURCHASES_SQL, awkward_dir)
