"""Fitting the redemption model with MLlib's elastic-net logistic regression."""

import logging
import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from couponworks.model.evaluation import model_quality
from couponworks.model.examples import (
    SEED,
    TRAIN_FRACTION,
    WEIGHT_COLUMN,
    count_examples,
    assign_splits,
)
from couponworks.model.logistic import RedemptionModel
from couponworks.operators.features import MODEL_INPUTS
from couponworks.workspace import materialize

logger = logging.getLogger(__name__)

# Each iteration of a fit is a job, so a task should have enough examples to be worth starting.
_EXAMPLES_PER_TASK = 250_000


@dataclass(frozen=True)
class FitSettings:
    """The penalty on the weights of the standardized inputs, and when the solver stops."""

    penalty: float = 0.01
    l1_share: float = 0.5
    max_iterations: int = 10
    tolerance: float = 1e-6


QUICK_FIT = FitSettings()
CONVERGED_FIT = FitSettings(max_iterations=500, tolerance=1e-7)


class TrainingSet:
    """Counted examples with their totals and spreads, ready for any number of fits.

    MLlib takes weights as reliabilities when it estimates a spread, but here they are numbers of
    rows. The inputs are therefore standardized here, which makes a fit on the counts equal to a
    fit on the rows.
    """

    def __init__(
        self,
        examples: DataFrame,
        calendar: bool = False,
        inputs: tuple[str, ...] = MODEL_INPUTS,
    ):
        self.calendar, self.inputs = calendar, inputs
        weight = F.col(WEIGHT_COLUMN)
        sizes = (F.count("*"), F.sum(weight), F.sum(weight * F.col("label")))
        ranges = (F.struct(F.min(name), F.max(name)) for name in inputs)
        distinct, rows, positives, *ranges = examples.agg(*sizes, *ranges).first()
        self.row_count: int = rows or 0
        self.positive_count: int = positives or 0
        self.examples = examples.coalesce(distinct // _EXAMPLES_PER_TASK + 1)
        self.spreads = self._sample_stddevs(ranges)

    @property
    def has_both_labels(self) -> bool:
        """Whether there is anything to learn."""
        return 0 < self.positive_count < self.row_count

    def fit(self, settings: FitSettings = QUICK_FIT) -> RedemptionModel:
        """Fit a model. An input that never varies gets the weight 0."""
        if not self.has_both_labels:
            return self._model(
                settings, self._base_log_odds(), (0.0,) * len(self.inputs), 0
            )
        fitted = LogisticRegression(
            weightCol=WEIGHT_COLUMN,
            standardization=False,
            regParam=settings.penalty,
            elasticNetParam=settings.l1_share,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        ).fit(self._standardized)
        pairs = zip(fitted.coefficients.toArray().tolist(), self.spreads)
        weights = tuple(value / spread if spread else 0.0 for value, spread in pairs)
        return self._model(
            settings, fitted.intercept, weights, fitted.summary.totalIterations
        )

    def objective(self, model: RedemptionModel, settings: FitSettings) -> float:
        """What the fit minimizes: the mean log loss plus the elastic-net penalty."""
        sizes = [
            abs(weight) * spread for weight, spread in zip(model.weights, self.spreads)
        ]
        lasso = sum(sizes)
        ridge = sum(size * size for size in sizes) / 2
        penalty = settings.penalty * (
            settings.l1_share * lasso + (1 - settings.l1_share) * ridge
        )
        # Taken from the margin, the loss stays exact where the probability is rounded to 0 or 1.
        against = (1 - 2 * F.col("label")) * F.col("margin")
        loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
        total_loss = (
            model.score_inputs(self.examples)
            .agg(F.sum(loss * F.col(WEIGHT_COLUMN)))
            .first()[0]
        )
        return penalty + (total_loss / self.row_count if self.row_count else 0.0)

    @cached_property
    def _standardized(self) -> DataFrame:
        pairs = zip(self.inputs, self.spreads)
        values = F.array(
            [F.col(name) / spread if spread else F.lit(0.0) for name, spread in pairs]
        )
        return self.examples.select(
            array_to_vector(values).alias("features"), "label", WEIGHT_COLUMN
        )

    def _sample_stddevs(self, ranges: list[Row]) -> tuple[float, ...]:
        """Each input's spread, in units of its largest magnitude so that no square overflows."""
        weight = F.col(WEIGHT_COLUMN)
        rows = self.row_count
        spreads = []
        for name, (lowest, highest) in zip(self.inputs, ranges):
            if lowest == highest:
                spreads.append(F.lit(0.0))
                continue
            unit = float(max(-lowest, highest))
            value = F.col(name) / unit
            squares = (
                F.sum(weight * value * value) - F.pow(F.sum(weight * value), 2) / rows
            )
            spreads.append(F.sqrt(F.greatest(squares, F.lit(0.0)) / (rows - 1)) * unit)
        return tuple(self.examples.agg(*spreads).first())

    def _model(
        self,
        settings: FitSettings,
        intercept: float,
        weights: tuple[float, ...],
        iterations: int,
    ) -> RedemptionModel:
        setting = (settings.penalty, settings.l1_share)
        return RedemptionModel(
            intercept, weights, self.calendar, iterations, *setting, self.inputs
        )

    def _base_log_odds(self) -> float:
        logger.warning(
            "%d of %d training rows are redeemed, so the model can only give their base rate",
            self.positive_count,
            self.row_count,
        )
        return math.log(
            (self.positive_count + 0.5) / (self.row_count - self.positive_count + 0.5)
        )


@dataclass(frozen=True)
class HoldoutFit:
    """A model fitted on one part of a log, with the counted examples of both parts."""

    model: RedemptionModel
    train: DataFrame
    validation: DataFrame
    train_rows: int

    def sizes(self) -> DataFrame:
        """One row with ``total_rows`` and ``validation_rows``."""
        held_out = F.coalesce(F.sum(WEIGHT_COLUMN), F.lit(0))
        return self.validation.agg(*self._sizes(held_out))

    def validate(self) -> DataFrame:
        """One row that says how the model does on the part it hasn't seen."""
        return self.assess(self.model.score_inputs(self.validation))

    def assess(self, scored_validation: DataFrame) -> DataFrame:
        """One row with the sizes of the log and of the held-out part, and the scores' quality."""
        quality = model_quality(scored_validation, weight=WEIGHT_COLUMN)
        return quality.select(
            *self._sizes(F.col("row_count")), "auc", "accuracy", "log_loss"
        )

    def _sizes(self, held_out: Column) -> list[Column]:
        return [
            (held_out + self.train_rows).alias("total_rows"),
            held_out.alias("validation_rows"),
        ]


def fit_with_holdout(
    log: DataFrame,
    settings: FitSettings = QUICK_FIT,
    *,
    calendar: bool = False,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> HoldoutFit:
    """Fit on a random share of a labelled log and keep the rest for validation, in one scan."""
    split = assign_splits(log, train_share, seed)
    examples = materialize(count_examples(split, "split_name", calendar=calendar))
    is_train = F.col("split_name") == "train"
    train = TrainingSet(examples.filter(is_train), calendar)
    validation = examples.filter(~is_train)
    return HoldoutFit(train.fit(settings), train.examples, validation, train.row_count)


def build_full_training_set(log: DataFrame, calendar: bool = False) -> TrainingSet:
    """All rows of a labelled log as a training set, for the final fit."""
    return TrainingSet(materialize(count_examples(log, calendar=calendar)), calendar)
