"""Binary classification metrics for the coupon redemption model.

The functions expect ``label``, ``prob`` and ``prediction`` columns. Ranking metrics first aggregate
rows by probability, quantized to six decimal places. A window therefore holds at most 1,000,001
rows, regardless of input or group size, and no pairwise join is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.text import is_present

SCORE_SCALE = 1_000_000

# Likelihoods are clipped to this minimum to keep the log loss finite.
_MIN_PROBABILITY = 1e-15


def quantize_score() -> Column:
    """Scale ``prob`` by ``SCORE_SCALE`` and round to the nearest integer."""
    return F.floor(F.col("prob") * SCORE_SCALE + 0.5).cast("int")


def model_quality(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute label counts, ``auc``, ``accuracy`` and ``log_loss``, per group or overall.

    The AUC is exact for probabilities rounded to six decimal places, with ties counting half, and
    is null unless both classes are present. ``weight`` names a column of frequency weights.
    Metrics that the caller doesn't select are not computed.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    label, prob = F.col("label"), F.col("prob")
    likelihood = F.greatest(
        F.when(label == 1, prob).otherwise(1 - prob), F.lit(_MIN_PROBABILITY)
    )
    per_score = scored.groupBy(*by, quantize_score().alias("score")).agg(
        *_count_labels(row_weight),
        F.sum(F.when(F.col("prediction") == label, row_weight).otherwise(0)).alias(
            "hits"
        ),
        F.sum(-F.log(likelihood) * row_weight).alias("loss"),
    )
    positives = F.coalesce(F.sum("positives"), F.lit(0))
    negatives = F.coalesce(F.sum("negatives"), F.lit(0))
    total = positives + negatives
    groups = _with_concordant_pairs(per_score, by).groupBy(*by)
    return groups.agg(
        total.alias("row_count"),
        positives.alias("positive_count"),
        negatives.alias("negative_count"),
        _auc_from_pairs().alias("auc"),
        F.try_divide(F.sum("hits"), total).alias("accuracy"),
        F.try_divide(F.sum("loss"), total).alias("log_loss"),
    )


def auc_per_coupon(scored: DataFrame) -> DataFrame:
    """Compute the AUC for each coupon that has both positive and negative labels."""
    metrics = model_quality(scored.filter(is_present("coupon_id")), by=["coupon_id"])
    return metrics.filter(F.col("auc").isNotNull()).select(
        "coupon_id", "row_count", "auc"
    )


def approx_auc(scored: DataFrame, n_quantiles: int = 1000) -> DataFrame:
    """Return one row with ``row_count`` and an ``auc`` accurate to within ``2 / n_quantiles``.

    Each label's probabilities are summarized by evenly spaced quantiles, which are used in place
    of the rows. The error bound holds for any distribution, even when probabilities differ by
    less than 1e-6.

    Rows are first counted per probability. Quantile sketches don't support weights, so each bit
    of the counts gets its own sketch, and the window holds at most ``126 * n_quantiles`` rows.
    """
    levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = (
        scored.groupBy("label", "prob")
        .count()
        .withColumn(
            "digit", F.explode(F.sequence(F.lit(0), F.length(F.bin("count")) - 1))
        )
        .filter(F.bit_get("count", "digit") == 1)
        .groupBy("label", "digit")
        .agg(
            F.expr("shiftleft(count(*), digit)").alias("rows"),
            F.percentile_approx("prob", levels, 2 * n_quantiles).alias("quantiles"),
        )
    )
    quantiles = sketches.select("label", "rows", F.explode("quantiles").alias("score"))
    per_score = quantiles.groupBy("score").agg(*_count_labels(F.col("rows")))
    total_weight = F.coalesce(F.sum(F.col("positives") + F.col("negatives")), F.lit(0))
    return _with_concordant_pairs(per_score, by=()).agg(
        F.call_function("div", total_weight, F.lit(n_quantiles)).alias("row_count"),
        _auc_from_pairs().alias("auc"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts and the accuracy."""
    predicted = F.col("prediction") == 1
    actual = F.col("label") == 1
    return scored.agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.try_divide(F.count_if(predicted == actual), F.count("*")).alias("accuracy"),
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at each distinct ``score`` threshold."""
    per_score = scored.groupBy(quantize_score().alias("score")).agg(
        *_count_labels(F.lit(1))
    )
    running_window = Window.orderBy(F.desc("score"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    tp = positives.over(running_window)
    fp = negatives.over(running_window)
    return per_score.select(
        "score",
        (tp + fp).alias("flagged_count"),
        (tp / (tp + fp)).alias("precision_rate"),
        F.try_divide(tp, positives.over(full_window)).alias("recall_rate"),
        F.try_divide(fp, negatives.over(full_window)).alias("false_alarm_rate"),
    )


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed redemption rates in equal-width probability bins."""
    prob = F.col("prob")
    bin_index = F.least(F.floor(prob * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.groupBy(bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg(prob).alias("mean_prob"),
        F.avg("label").alias("label_rate"),
        F.avg(F.pow(prob - F.col("label"), 2)).alias("squared_error"),
    )


def _count_labels(weight: Column) -> list[Column]:
    label = F.col("label")
    return [
        F.sum(weight * label).alias("positives"),
        F.sum(weight * (1 - label)).alias("negatives"),
    ]


def _with_concordant_pairs(per_score: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``wins``, the concordant pair count per score, as a double to avoid 64-bit overflow."""
    running_window = Window.partitionBy(*by).orderBy("score")
    negatives_below = F.sum("negatives").over(running_window) - F.col("negatives") / 2
    return per_score.withColumn("wins", F.col("positives") * negatives_below)


def _auc_from_pairs() -> Column:
    return F.try_divide(
        F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
    )
