"""Streaming inference for newly received coupons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couponworks.model.logistic import RedemptionModel
from couponworks.model.predictions import prediction_table
from couponworks.sources.schemas import PREDICTIONS
from couponworks.streaming.runner import start_append_stream


def score_arrivals(
    receipts: DataFrame, folder: str, model: RedemptionModel, every: str | None = None
) -> StreamingQuery:
    """Append a prediction for each incoming coupon. The query is stateless and needs no shuffle."""
    return start_append_stream(
        prediction_table(model.score(receipts)), folder, every=every
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written by ``score_arrivals``."""
    return spark.read.schema(PREDICTIONS).parquet(folder)
