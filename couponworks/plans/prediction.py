"""The prediction job: fit, validate, score the new coupons and export the scores."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from couponworks.concurrency import run_concurrently
from couponworks.model.logistic import RedemptionModel
from couponworks.model.predictions import prediction_table, submission_table
from couponworks.model.selection import TuningResult, tune
from couponworks.model.training import QUICK_FIT, FitSettings, fit_with_holdout
from couponworks.plans import outputs
from couponworks.sources.logs import ROW_KEY
from couponworks.sources.sinks import WriteMetrics, write_csv, write_single_csv
from couponworks.sources.stored_table import VersionedTable
from couponworks.streaming.learning import load_latest_model

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedModel:
    """A fitted model and a summary row of its dataset sizes and holdout metrics."""

    model: RedemptionModel
    validation: Row


@dataclass(frozen=True)
class PredictionResult(ValidatedModel):
    """A validated model with its predictions for the new coupons, and their summary."""

    table: DataFrame
    summary: Row


def train_model(
    log: DataFrame, settings: FitSettings = QUICK_FIT, *, calendar: bool = False
) -> ValidatedModel:
    """Fit on 80% of the labelled log and validate on the rest."""
    holdout = fit_with_holdout(log, settings, calendar=calendar)
    validation = holdout.validate().first()
    unit = "receipts" if calendar else "rows"
    columns = log.drop(ROW_KEY).columns
    logger.info("Training log: %d %s, columns %s", validation.total_rows, unit, columns)
    logger.info("Fitted in %d iterations", holdout.model.iterations)
    logger.info("Validation: AUC %s, accuracy %s", validation.auc, validation.accuracy)
    return ValidatedModel(holdout.model, validation)


def write_predictions(
    model: RedemptionModel,
    new_coupons: DataFrame,
    path: str,
    single_file: bool = True,
    scored: DataFrame | None = None,
) -> Row:
    """Export each new coupon's probability and prediction, and return summary statistics.

    Pass ``scored`` if the model has already scored these coupons.
    """
    scored = model.score(new_coupons) if scored is None else scored
    positive_count_expr = F.count_if(F.col("prediction") == 1).alias("positive_count")
    metrics = _export(prediction_table(scored), path, single_file, positive_count_expr)
    row_count = metrics["row_count"]
    positive_count = metrics["positive_count"]
    summary = Row(
        total_count=row_count,
        positive_count=positive_count,
        positive_ratio=positive_count / (row_count or 1),
    )
    logger.info(
        "New coupons: %d rows, columns %s", summary.total_count, new_coupons.columns
    )
    logger.info(
        "Scored %d coupons; %d are predicted to be redeemed, a ratio of %.4f", *summary
    )
    return summary


def write_submission(
    model: RedemptionModel,
    new_coupons: DataFrame,
    path: str,
    single_file: bool = True,
    scored: DataFrame | None = None,
) -> int:
    """Export the probabilities in the four-column submission format and return the row count."""
    scored = model.score(new_coupons) if scored is None else scored
    return _export(submission_table(scored), path, single_file)["row_count"]


def run_prediction_job(
    log: DataFrame,
    new_coupons: DataFrame,
    output_dir: str,
    *,
    calendar: bool = False,
    single_file: bool = True,
) -> PredictionResult:
    """Train and validate a model, then write it and both exports to ``output_dir``.

    Scoring costs only a few operations per row, so each export recomputes the scores instead of
    caching them. The exports run concurrently because each may end in a single write task.
    """
    trained = train_model(log, calendar=calendar)
    model = trained.model
    model.save(log.sparkSession, f"{output_dir}/{outputs.MODEL}")
    writers = {
        outputs.PREDICTIONS: write_predictions,
        outputs.SUBMISSION: write_submission,
    }
    export_tasks = [
        partial(write, model, new_coupons, f"{output_dir}/{name}", single_file)
        for name, write in writers.items()
    ]
    summary, _ = run_concurrently(log.sparkSession, export_tasks)
    predictions_df = prediction_table(model.score(new_coupons))
    return PredictionResult(model, trained.validation, predictions_df, summary)


def run_tuning_job(
    train: DataFrame, model_path: str, *, calendar: bool = False
) -> TuningResult:
    """Tune regularization by cross-validation, and save the best model for later scoring."""
    tuning = tune(train, calendar=calendar)
    tuning.model.save(train.sparkSession, model_path)
    logger.info("Saved the model with %s to %s", tuning.settings, model_path)
    return tuning


def load_model(spark: SparkSession, path: str) -> RedemptionModel:
    """Load a model from a JSON file, or the latest version from a streaming model directory."""
    if VersionedTable(spark, path).latest_version() is not None:
        return load_latest_model(spark, path)
    return RedemptionModel.load(spark, path)


def score_with_saved_model(new_coupons: DataFrame, model_path: str) -> DataFrame:
    """Return a saved model's predictions and hyperparameters without reading the training log."""
    model = load_model(new_coupons.sparkSession, model_path)
    hyperparams = {"penalty": model.penalty, "l1_share": model.l1_share}
    predictions_df = prediction_table(model.score(new_coupons))
    return predictions_df.withColumns(
        {name: F.lit(value).cast("double") for name, value in hyperparams.items()}
    )


def _export(
    table: DataFrame, path: str, single_file: bool, *totals: Column
) -> WriteMetrics:
    """Write CSV with a header, overwriting any previous export."""
    if single_file:
        return write_single_csv(table, path, totals=totals)
    return write_csv(table, path, header=True, totals=totals)
