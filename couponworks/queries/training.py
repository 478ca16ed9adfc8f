"""Queries for redemption model training, validation and selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.model import examples, selection, training
from couponworks.model.logistic import COEFFICIENT_SCHEMA
from couponworks.model.predictions import prediction_table
from couponworks.plans import prediction
from couponworks.queries import inputs
from couponworks.sources.views import create_small_dataframe
from couponworks.workspace import make_scratch_path


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the training log to the train or validation split."""
    return examples.assign_splits(_read_train_with_row_key(spark, data_dir))


def fit_redemption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 80% of the training log and return the coefficients and iteration count."""
    holdout = training.fit_with_holdout(_read_train_with_row_key(spark, data_dir))
    fit_summary = {
        "iterations": holdout.model.iterations,
        **holdout.model.coefficients(),
    }
    return holdout.sizes().select(
        "total_rows", *(F.lit(value).alias(name) for name, value in fit_summary.items())
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of training iterations."""
    return fit_redemption_model(spark, data_dir).select("iterations")


def validate_redemption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted model's AUC and accuracy on the 20% holdout set."""
    return (
        training.fit_with_holdout(_read_train_with_row_key(spark, data_dir))
        .validate()
        .drop("log_loss")
    )


def fit_model_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all rows until convergence and return the coefficients and objective value."""
    training_set = training.build_full_training_set(
        inputs.offline_train(spark, data_dir)
    )
    model = training_set.fit(training.CONVERGED_FIT)
    objective = training_set.objective(model, training.CONVERGED_FIT)
    result = {
        "row_count": training_set.row_count,
        "objective": objective,
        **model.coefficients(),
    }
    schema = f"row_count bigint, objective double, {COEFFICIENT_SCHEMA}"
    return create_small_dataframe(spark, [result], schema)


def tune_redemption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC of nine penalties; refit the best on all rows and save it."""
    model_path = f"{make_scratch_path(spark, 'tuned')}/model.json"
    return prediction.run_tuning_job(
        _read_train_with_row_key(spark, data_dir), model_path
    ).results


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job, then load its saved best model and score the test set."""
    model_path = f"{make_scratch_path(spark, 'tuned')}/model.json"
    prediction.run_tuning_job(_read_train_with_row_key(spark, data_dir), model_path)
    return prediction.score_with_saved_model(
        inputs.offline_test(spark, data_dir), model_path
    )


def backtest_redemption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's AUC for a model trained only on coupons received before that month."""
    return selection.backtest(inputs.offline_train(spark, data_dir))


def compare_redemption_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression with a non-linear model on the same holdout set."""
    return selection.compare_models(_read_train_with_row_key(spark, data_dir))


def job_predict_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, score the test set, write both exports and return the predictions."""
    train_df = _read_train_with_row_key(spark, data_dir)
    test_df = inputs.offline_test(spark, data_dir)
    return prediction.run_prediction_job(
        train_df, test_df, make_scratch_path(spark, "prediction")
    ).table


def predict_redemption_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a model trained on valid receipts using the calendar rules."""
    model = prediction.train_model(
        _read_train_with_row_key(spark, data_dir), calendar=True
    ).model
    return prediction_table(model.score(inputs.offline_test(spark, data_dir)))


def _read_train_with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.offline_train(spark, data_dir, with_row_key=True)
