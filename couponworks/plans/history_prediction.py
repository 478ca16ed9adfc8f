"""Predict redemption from historical user and merchant rates plus the six base features."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.concurrency import run_concurrently
from couponworks.functions.dates import REDEMPTION_DAYS
from couponworks.model.evaluation import model_quality
from couponworks.model.examples import (
    WEIGHT_COLUMN,
    add_inputs_and_label,
    merge_example_counts,
)
from couponworks.model.logistic import RedemptionModel
from couponworks.model.training import CONVERGED_FIT, TrainingSet
from couponworks.operators.features import MODEL_INPUTS
from couponworks.operators.history import (
    RATE_COLUMNS,
    add_history_rates,
    build_daily_history,
)
from couponworks.operators.redemptions import get_receipts
from couponworks.workspace import materialize

logger = logging.getLogger(__name__)

HISTORY_FEATURE_COLUMNS = (*MODEL_INPUTS, *RATE_COLUMNS)


@dataclass(frozen=True)
class HistoryPredictionResult:
    """The fitted model, its predictions for the new coupons, and the AUCs on the holdout month."""

    model: RedemptionModel
    table: DataFrame
    check_month: date | None
    auc_with_rates: float | None
    auc_without_rates: float | None


def predict_from_history(
    log: DataFrame, new_coupons: DataFrame
) -> HistoryPredictionResult:
    """Train on all historical receipts using the calendar rules, and score every new coupon row.

    To measure the lift from the two rate features, models with and without them are evaluated on
    the latest month of receipts. To avoid leakage, these models are trained only on receipts whose
    label was known before that month.
    """
    daily_history = build_daily_history(log, new_coupons)
    received_on = F.col("received_on")
    examples = add_inputs_and_label(
        add_history_rates(get_receipts(log), daily_history), calendar=True
    ).groupBy(
        F.trunc(received_on, "month").alias("received_in"),
        F.trunc(F.date_add(received_on, REDEMPTION_DAYS), "month").alias("known_in"),
        *HISTORY_FEATURE_COLUMNS,
        "label",
    )
    examples = materialize(examples.agg(F.count("*").alias(WEIGHT_COLUMN)))
    holdout_month = examples.agg(F.max("received_in")).first()[0]

    def fit(train_df: DataFrame, feature_cols: tuple[str, ...]) -> RedemptionModel:
        weighted_df = materialize(merge_example_counts(train_df, inputs=feature_cols))
        return TrainingSet(weighted_df, calendar=True, inputs=feature_cols).fit(
            CONVERGED_FIT
        )

    def compute_holdout_auc(feature_cols: tuple[str, ...]) -> float | None:
        model = fit(
            examples.filter(F.col("known_in") < F.lit(holdout_month)), feature_cols
        )
        scored = model.score_inputs(
            examples.filter(F.col("received_in") == F.lit(holdout_month))
        )
        return model_quality(scored, weight=WEIGHT_COLUMN).select("auc").first().auc

    eval_tasks = [
        partial(compute_holdout_auc, cols)
        for cols in (HISTORY_FEATURE_COLUMNS, MODEL_INPUTS)
    ]
    model, *aucs = run_concurrently(
        log.sparkSession, [partial(fit, examples, HISTORY_FEATURE_COLUMNS), *eval_tasks]
    )
    logger.info(
        "AUC on the month from %s: %s with the two rates, %s without",
        holdout_month,
        *aucs,
    )
    predictions_df = model.score(add_history_rates(new_coupons, daily_history)).select(
        "user_id",
        "merchant_id",
        "coupon_id",
        "date_received",
        *RATE_COLUMNS,
        "prob",
        "prediction",
    )
    return HistoryPredictionResult(model, predictions_df, holdout_month, *aucs)
