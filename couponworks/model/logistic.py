"""Logistic regression model that predicts whether a coupon is redeemed in time."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.operators.features import MODEL_INPUTS, add_model_inputs
from couponworks.sources import files

# A coupon is predicted to be redeemed if its probability is above this.
THRESHOLD = 0.5

# Coefficient names used in reports, in the order of the model inputs.
WEIGHT_NAMES = (
    "weight_discount",
    "weight_distance",
    "weight_month",
    "weight_weekday",
    "weight_weekend",
    "weight_end_of_year",
)
COEFFICIENT_SCHEMA = ", ".join(
    f"{name} double" for name in ("intercept", *WEIGHT_NAMES)
)


@dataclass(frozen=True)
class RedemptionModel:
    """An intercept and one weight per unscaled feature in ``inputs`` (default: ``MODEL_INPUTS``).

    ``calendar`` records which rules derive the features, so a saved model can't be applied to
    mismatched ones. A fitted model also records its ``penalty`` and ``l1_share``. Scoring is a
    column expression, so it works on both batch and streaming DataFrames.
    """

    intercept: float
    weights: tuple[float, ...]
    calendar: bool = False
    iterations: int = 0
    penalty: float | None = None
    l1_share: float | None = None
    inputs: tuple[str, ...] = MODEL_INPUTS

    def score(self, log_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the model inputs, ``margin``, ``prob`` and ``prediction`` to offline log rows."""
        return self.score_inputs(add_model_inputs(log_df, self.calendar), threshold)

    def score_inputs(
        self, features_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``margin``, ``prob`` and ``prediction`` to rows that have the model inputs."""
        terms = (
            F.col(name) * weight
            for name, weight in zip(self.inputs, self.weights, strict=True)
            if weight != 0
        )
        return add_scores(
            features_df, sum(terms, F.lit(float(self.intercept))), threshold
        )

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and weights, keyed by their report names."""
        report_names = dict(zip(MODEL_INPUTS, WEIGHT_NAMES))
        names = (report_names.get(name, f"weight_{name}") for name in self.inputs)
        return {"intercept": self.intercept, **dict(zip(names, self.weights))}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file, overwriting any existing one."""
        files.write_record(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RedemptionModel:
        """Load a saved model. Its scores are bit-identical to the original's."""
        record = files.read_json_record(spark, path)
        if record is None:
            raise FileNotFoundError(f"There is no complete model at {path}")
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in record.items()}
        )


# Fixed weights for scoring before a model has been fitted, and as a baseline for fitted models.
BASELINE_MODEL = RedemptionModel(
    intercept=65 / 128,
    weights=(2 / 128, -32 / 128, 4 / 128, -8 / 128, 16 / 128, -16 / 128),
)


def add_scores(
    df: DataFrame, margin: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``margin``, its sigmoid ``prob`` and the binary ``prediction``."""
    scored_df = df.withColumn("margin", margin)
    return add_prediction(
        scored_df.withColumn("prob", 1 / (1 + F.exp(-F.col("margin")))), threshold
    )


def add_prediction(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 where ``prob`` is above the threshold, else 0."""
    return scored_df.withColumn("prediction", (F.col("prob") > threshold).cast("int"))
