"""Queries that apply the baseline model to the test set and evaluate it on the training set."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.model import evaluation, predictions
from couponworks.model.logistic import BASELINE_MODEL
from couponworks.operators.features import add_label
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql
from couponworks.queries.features import IMPUTED_FEATURES, LABEL
from couponworks.sources.sinks import empty_strings_to_null, write_single_csv
from couponworks.workspace import make_scratch_path

_ID_COLUMNS = ("user_id", "merchant_id", "coupon_id", "date_received")

_SCORES = """
    (65 + 2 * discount_rate_num - 32 * distance_num + 4 * month - 8 * weekday
     + 16 * is_weekend - 16 * is_end_of_year) / 128 AS margin,
    1 / (1 + exp(-margin)) AS prob,
    CAST(prob > 0.5 AS INT) AS prediction,
    CAST(round(prob * 1e6) AS INT) AS score"""
_SCORED_TEST = (
    f"(SELECT *, {_SCORES} FROM (SELECT *, {IMPUTED_FEATURES} FROM offline_test))"
)
_SCORED_TRAIN = f"(SELECT *, {_SCORES} FROM (SELECT *, {IMPUTED_FEATURES}, {LABEL} FROM offline_train))"


def score_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and prediction for each coupon in the test set."""
    return _score_test_set(spark, data_dir).select(
        *_ID_COLUMNS, "margin", "prob", "prediction"
    )


COUPON_SCORES_SQL = (
    f"SELECT {', '.join(_ID_COLUMNS)}, margin, prob, prediction FROM {_SCORED_TEST}"
)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set probabilities and predictions in the export format."""
    return predictions.prediction_table(_score_test_set(spark, data_dir))


PREDICTIONS_SQL = (
    f"SELECT {', '.join(_ID_COLUMNS)}, prob, prediction FROM {_SCORED_TEST}"
)


def submission_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four-column submission file and return its contents."""
    submission_df = predictions.submission_table(_score_test_set(spark, data_dir))
    write_single_csv(submission_df, make_scratch_path(spark, "submission"))
    return empty_strings_to_null(submission_df)


EXPORTED_PREDICTIONS_SQL = f"""
SELECT nullif(COLUMNS('_id$|^date'), ''), prob, prediction FROM ({PREDICTIONS_SQL})"""
SUBMISSION_SQL = f"""
SELECT user_id, coupon_id, date_received, prob AS probability FROM ({EXPORTED_PREDICTIONS_SQL})"""


def filter_predicted_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set coupons predicted to be redeemed."""
    return predictions.filter_predicted_positive(
        _score_test_set(spark, data_dir)
    ).select(*_ID_COLUMNS, "prob")


PREDICTED_POSITIVE_SQL = (
    f"SELECT {', '.join(_ID_COLUMNS)}, prob FROM {_SCORED_TEST} WHERE prob > 0.5"
)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored coupons and predicted redemptions in the test set."""
    return predictions.prediction_summary(_score_test_set(spark, data_dir))


PREDICTION_SUMMARY_SQL = f"""
SELECT count(*) AS total_count, count(*) FILTER (prob > 0.5) AS positive_count,
       coalesce(avg(prediction), 0) AS positive_ratio
FROM {_SCORED_TEST}"""


def expected_redemptions_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of redemptions per merchant in the test set."""
    return predictions.expected_redemptions_by_merchant(
        _score_test_set(spark, data_dir)
    )


EXPECTED_REDEMPTIONS_SQL = f"""
SELECT merchant_id, count(*) AS receipt_count, sum(prob) AS expected_count,
       sqrt(sum(prob * (1 - prob))) AS expected_stddev,
       count(*) FILTER (prob > 0.5) AS predicted_count
FROM {_SCORED_TEST}
WHERE {sql.is_present("merchant_id")}
GROUP BY merchant_id"""


def top_users_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recipients of each test set coupon by redemption probability."""
    return predictions.top_users_per_coupon(_score_test_set(spark, data_dir))


TOP_USERS_PER_COUPON_SQL = f"""
SELECT coupon_id, user_id,
       CAST(row_number() OVER (PARTITION BY coupon_id ORDER BY max(score) DESC, user_id) AS INT)
           AS place,
       max(score) / 1e6 AS best_prob
FROM {_SCORED_TEST}
WHERE {sql.is_present("coupon_id")} AND {sql.is_present("user_id")}
GROUP BY coupon_id, user_id
QUALIFY place <= 10"""


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC on the training set."""
    metrics_df = evaluation.model_quality(_score_train_set(spark, data_dir))
    return metrics_df.select("positive_count", "negative_count", "auc")


# Rank-sum (Mann-Whitney U) form of the AUC; tied rows get their average rank.
_MEAN_RANK = "(rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank"
_RANK_SUM_AUC = """
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc"""

AUC_SQL = f"""
SELECT count(*) FILTER (label = 1) AS positive_count,
       count(*) FILTER (label = 0) AS negative_count, {_RANK_SUM_AUC}
FROM (SELECT label, {_MEAN_RANK} FROM {_SCORED_TRAIN} WINDOW by_score AS (ORDER BY score))"""


def evaluate_auc_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC per coupon on the training set."""
    return evaluation.auc_per_coupon(_score_train_set(spark, data_dir))


AUC_PER_COUPON_SQL = f"""
SELECT coupon_id, count(*) AS row_count, {_RANK_SUM_AUC}
FROM (SELECT coupon_id, label, {_MEAN_RANK} FROM {_SCORED_TRAIN} WHERE {sql.is_present("coupon_id")}
      WINDOW by_score AS (PARTITION BY coupon_id ORDER BY score))
GROUP BY coupon_id
HAVING min(label) < max(label)"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC using quantile sketches."""
    return evaluation.approx_auc(_score_train_set(spark, data_dir))


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy on the training set."""
    return evaluation.confusion_counts(_score_train_set(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
SELECT count(*) FILTER (prob > 0.5 AND label = 1) AS true_positives,
       count(*) FILTER (prob > 0.5 AND label = 0) AS false_positives,
       count(*) FILTER (prob <= 0.5 AND label = 1) AS false_negatives,
       count(*) FILTER (prob <= 0.5 AND label = 0) AS true_negatives,
       avg(if(prediction = label, 1, 0)) AS accuracy
FROM {_SCORED_TRAIN}"""


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold."""
    return evaluation.threshold_curve(_score_train_set(spark, data_dir))


THRESHOLD_CURVE_SQL = f"""
SELECT DISTINCT score, count(*) OVER flagged AS flagged_count,
       avg(label) OVER flagged AS precision_rate,
       sum(label) OVER flagged / nullif(sum(label) OVER (), 0) AS recall_rate,
       sum(1 - label) OVER flagged / nullif(sum(1 - label) OVER (), 0) AS false_alarm_rate
FROM {_SCORED_TRAIN}
WINDOW flagged AS (ORDER BY score DESC)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed redemption rates across ten probability bins."""
    return evaluation.calibration(_score_train_set(spark, data_dir))


CALIBRATION_SQL = f"""
SELECT CAST(least(floor(10 * prob), 9) AS INT) AS band, count(*) AS row_count,
       avg(prob) AS mean_prob, avg(label) AS label_rate,
       avg((prob - label) * (prob - label)) AS squared_error
FROM {_SCORED_TRAIN}
GROUP BY band"""


def _score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return BASELINE_MODEL.score(inputs.offline_test(spark, data_dir))


def _score_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return BASELINE_MODEL.score(add_label(inputs.offline_train(spark, data_dir)))
