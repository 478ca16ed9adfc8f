"""Output tables built from scored coupons, which have id columns, ``prob`` and ``prediction``."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.functions.reuse import prevent_filter_pushdown
from couponworks.functions.text import is_present
from couponworks.model.evaluation import SCORE_SCALE, quantize_score
from couponworks.model.logistic import add_prediction
from couponworks.operators.ranking import TOP_K, rank_top_k_per_group
from couponworks.sources.schemas import PREDICTIONS, SUBMISSION


def from_mllib(transformed_df: DataFrame) -> DataFrame:
    """Convert the ``probability`` vector of any MLlib classifier to ``prob`` and ``prediction``.

    Both are null where the vector is null or has no second element.
    """
    vector = F.col("probability")
    prob = F.when(vector.isNotNull(), F.get(vector_to_array(vector), 1))
    return add_prediction(transformed_df.withColumn("prob", prob).drop("probability"))


def prediction_table(scored_df: DataFrame) -> DataFrame:
    """Select the ids, receipt date, probability and prediction."""
    return scored_df.select(PREDICTIONS.names)


def submission_table(scored_df: DataFrame) -> DataFrame:
    """Select the four submission columns, filling null or unparseable scores with 0.0."""
    submission_df = scored_df.withColumn(
        "probability", F.col("prob").try_cast("double")
    )
    return submission_df.select(SUBMISSION.names).fillna(0.0, "probability")


def filter_predicted_positive(scored_df: DataFrame) -> DataFrame:
    """Return the coupons that are predicted to be redeemed."""
    prediction = F.col("prediction")
    return scored_df.withColumn(
        "prediction", prevent_filter_pushdown(prediction)
    ).filter(prediction == 1)


def prediction_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the total and predicted-positive counts and their ratio (0 if empty)."""
    total_count = F.count("*")
    positive_count = F.count_if(F.col("prediction") == 1)
    return scored_df.agg(
        total_count.alias("total_count"),
        positive_count.alias("positive_count"),
        F.coalesce(F.try_divide(positive_count, total_count), F.lit(0.0)).alias(
            "positive_ratio"
        ),
    )


def expected_redemptions_by_merchant(scored_df: DataFrame) -> DataFrame:
    """Compute expected redemptions per merchant and their stddev, assuming independent holders."""
    prob = F.col("prob")
    valid_df = scored_df.filter(is_present("merchant_id"))
    return valid_df.groupBy("merchant_id").agg(
        F.count("*").alias("receipt_count"),
        F.sum(prob).alias("expected_count"),
        F.sqrt(F.sum(prob * (1 - prob))).alias("expected_stddev"),
        F.count_if(F.col("prediction") == 1).alias("predicted_count"),
    )


def top_users_per_coupon(scored_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each coupon's top ``k`` users by maximum probability, rounded to six decimals."""
    max_prob_df = (
        scored_df.filter(is_present("coupon_id") & is_present("user_id"))
        .groupBy("coupon_id", "user_id")
        .agg((F.max(quantize_score()) / SCORE_SCALE).alias("best_prob"))
    )
    top_k_df = rank_top_k_per_group(
        max_prob_df, "coupon_id", [F.desc("best_prob"), F.asc("user_id")], k
    )
    return top_k_df.select("coupon_id", "user_id", "place", "best_prob")
