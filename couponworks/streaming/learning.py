"""Streaming retraining of the redemption model on labelled offline rows.

The job's ``VersionedTable`` stores cumulative example counts. Each refit therefore covers the full
history, and its cost does not depend on how long the stream has run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couponworks.model.evaluation import model_quality
from couponworks.model.examples import (
    WEIGHT_COLUMN,
    count_examples,
    merge_example_counts,
)
from couponworks.model.logistic import COEFFICIENT_SCHEMA, RedemptionModel
from couponworks.model.training import CONVERGED_FIT, FitSettings, TrainingSet
from couponworks.sources.stored_table import VersionedTable
from couponworks.sources.views import create_small_dataframe
from couponworks.streaming.runner import for_each_batch
from couponworks.workspace import materialize


def keep_model(
    log: DataFrame,
    folder: str,
    every: str | None = None,
    *,
    settings: FitSettings = CONVERGED_FIT,
    calendar: bool = False,
) -> StreamingQuery:
    """Retrain on all labelled rows so far after each micro-batch and publish the model.

    Before retraining, the current model is evaluated on the new batch as out-of-sample data.
    """

    def retrain_model(batch_df: DataFrame, version: int) -> None:
        spark = batch_df.sparkSession
        table = VersionedTable(spark, folder)
        if table.has_version(version):
            return
        examples_df = materialize(count_examples(batch_df, calendar=calendar))
        previous_auc = None
        if version > 0:
            previous_model = RedemptionModel.load(
                spark, get_model_path(folder, version - 1)
            )
            evaluation_df = model_quality(
                previous_model.score_inputs(examples_df), weight=WEIGHT_COLUMN
            )
            previous_auc = evaluation_df.select("auc").first().auc
            examples_df = materialize(
                merge_example_counts(table.read(version - 1), examples_df)
            )

        training_set = TrainingSet(examples_df, calendar)
        model = training_set.fit(settings)
        model.save(spark, get_model_path(folder, version))
        metrics = {
            "row_count": training_set.row_count,
            "positive_count": training_set.positive_count,
            "previous_auc": previous_auc,
        }
        table.replace(version, examples_df, notes=metrics | model.coefficients())

    # Spark doesn't prune columns through foreachBatch, so drop the unused ones beforehand.
    return for_each_batch(
        log.drop("user_id", "merchant_id"), retrain_model, folder, every=every
    )


def get_model_path(folder: str, version: int) -> str:
    """Return the path where ``keep_model`` saves a version, for ``RedemptionModel.load``."""
    return f"{folder}/models/{version:010d}.json"


def load_latest_model(spark: SparkSession, folder: str) -> RedemptionModel:
    """Load the latest model published by ``keep_model``."""
    version = VersionedTable(spark, folder).current_version()
    return RedemptionModel.load(spark, get_model_path(folder, version))


def read_model_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published model version, with its training row counts and coefficients.

    ``previous_auc`` is the previous version's AUC on the rows that arrived between the two.
    """
    table = VersionedTable(spark, folder)
    records = [
        {"version": version, **table.notes(version)} for version in table.versions()
    ]
    metrics_schema = (
        "version int, row_count bigint, positive_count bigint, previous_auc double"
    )
    return create_small_dataframe(
        spark, records, f"{metrics_schema}, {COEFFICIENT_SCHEMA}"
    )
