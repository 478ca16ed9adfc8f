"""Model selection: cross-validation, monthly backtesting and comparison with a random forest.

Each job scans the log once. Its fits then share the weighted examples and run concurrently, since
each is only a sequence of short Spark jobs.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.concurrency import run_concurrently
from couponworks.functions.dates import to_day, year_month
from couponworks.model.evaluation import model_quality
from couponworks.model.examples import (
    SEED,
    WEIGHT_COLUMN,
    assemble_features,
    assign_folds,
    count_examples,
    merge_example_counts,
)
from couponworks.model.logistic import RedemptionModel, add_scores
from couponworks.model.predictions import from_mllib
from couponworks.model.training import (
    CONVERGED_FIT,
    QUICK_FIT,
    FitSettings,
    HoldoutFit,
    TrainingSet,
    fit_with_holdout,
)
from couponworks.operators.features import MODEL_INPUTS
from couponworks.operators.tables import union_with_source
from couponworks.sources.views import create_small_dataframe
from couponworks.workspace import materialize

REG_PARAMS = (0.001, 0.01, 0.1)
L1_RATIOS = (0.0, 0.5, 1.0)
TUNING_FIT = FitSettings(max_iterations=100)


@dataclass(frozen=True)
class TuningResult:
    """The mean validation AUC per grid point, the best settings, and a model refit on all rows."""

    results: DataFrame
    settings: FitSettings
    model: RedemptionModel


def tune(
    log_df: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    l1_ratios: Sequence[float] = L1_RATIOS,
    *,
    folds: int = 3,
    solver: FitSettings = TUNING_FIT,
    calendar: bool = False,
    seed: int = SEED,
) -> TuningResult:
    """Grid-search the regularization parameters, cross-validating each pair on the same folds."""
    spark = log_df.sparkSession
    folds_df = assign_folds(log_df, folds, seed)
    examples_df = materialize(count_examples(folds_df, "fold", calendar=calendar))
    param_grid = [
        replace(solver, penalty=reg_param, l1_share=l1_ratio)
        for reg_param, l1_ratio in product(reg_params, l1_ratios)
    ]

    def build_training_set(validation_fold: int) -> TrainingSet:
        train_df = merge_example_counts(
            examples_df.filter(F.col("fold") != validation_fold)
        )
        return TrainingSet(materialize(train_df), calendar)

    training_sets = run_concurrently(
        spark, [partial(build_training_set, fold) for fold in range(folds)]
    )

    def fit_trial(grid_index: int, fold: int) -> dict[str, Any]:
        return {
            "setting": grid_index,
            "fold": fold,
            **asdict(training_sets[fold].fit(param_grid[grid_index])),
        }

    trial_args = product(range(len(param_grid)), range(folds))
    trials = run_concurrently(spark, [partial(fit_trial, *args) for args in trial_args])
    scored_df = _score_with_models(
        examples_df, trials, on="fold", key_columns="setting int, fold int"
    )
    fold_metrics_df = model_quality(
        scored_df, by=["setting", "fold"], weight=WEIGHT_COLUMN
    )
    mean_auc = dict(fold_metrics_df.groupBy("setting").agg(F.avg("auc")).collect())

    best_index = max(
        range(len(param_grid)), key=lambda index: mean_auc.get(index) or 0.0
    )
    rows = [
        {
            **asdict(settings),
            "mean_auc": mean_auc.get(index),
            "is_best": index == best_index,
        }
        for index, settings in enumerate(param_grid)
    ]
    schema = "penalty double, l1_share double, mean_auc double, is_best boolean"
    best_settings = replace(
        CONVERGED_FIT,
        penalty=param_grid[best_index].penalty,
        l1_share=param_grid[best_index].l1_share,
    )
    model = TrainingSet(materialize(merge_example_counts(examples_df)), calendar).fit(
        best_settings
    )
    return TuningResult(
        create_small_dataframe(spark, rows, schema), best_settings, model
    )


def backtest(
    log_df: DataFrame, settings: FitSettings = QUICK_FIT, *, calendar: bool = False
) -> DataFrame:
    """Compute the AUC for each receipt month after the first, training on all earlier months."""
    dated_df = log_df.filter(to_day("date_received").isNotNull())
    with_month_df = dated_df.withColumn("test_month", year_month("date_received"))
    examples_df = materialize(
        count_examples(with_month_df, "test_month", calendar=calendar)
    )
    months = sorted(
        row.test_month for row in examples_df.select("test_month").distinct().collect()
    )

    def fit_on_prior_months(month: str) -> dict[str, Any]:
        train_df = merge_example_counts(examples_df.filter(F.col("test_month") < month))
        training_set = TrainingSet(materialize(train_df), calendar)
        return {
            "test_month": month,
            "train_rows": training_set.row_count,
            "learned": training_set.has_both_labels,
            **asdict(training_set.fit(settings)),
        }

    models = run_concurrently(
        log_df.sparkSession,
        [partial(fit_on_prior_months, month) for month in months[1:]],
    )
    key_columns = "test_month string, train_rows bigint, learned boolean"
    scored_df = _score_with_models(
        examples_df, models, on="test_month", key_columns=key_columns
    )
    metrics_df = model_quality(
        scored_df, by=["test_month", "train_rows", "learned"], weight=WEIGHT_COLUMN
    )
    return metrics_df.select(
        "test_month",
        "train_rows",
        F.col("row_count").alias("test_rows"),
        F.col("positive_count").alias("test_positives"),
        F.when(F.col("learned"), F.col("auc")).alias("auc"),
    )


def compare_models(
    log_df: DataFrame, *, calendar: bool = False, seed: int = SEED
) -> DataFrame:
    """Compare the logistic model with a random forest on the same train/validation split."""
    holdout = fit_with_holdout(log_df, calendar=calendar, seed=seed)
    metrics_by_model = {
        "logistic": holdout.validate(),
        "nonlinear": holdout.assess(_score_with_forest(holdout, seed)),
    }
    rows = [
        row.asDict()
        for row in union_with_source(metrics_by_model, "model_name").collect()
    ]
    best_row = max(
        rows, key=lambda row: (row["auc"] or 0.0, row["model_name"] == "logistic")
    )
    return create_small_dataframe(
        log_df.sparkSession,
        [{**row, "is_best": row is best_row} for row in rows],
        "model_name string, total_rows bigint, validation_rows bigint, "
        "auc double, log_loss double, is_best boolean",
    )


def _score_with_forest(
    holdout: HoldoutFit, seed: int, min_leaf_rows: int = 30
) -> DataFrame:
    """Fit a random forest on the training examples and score the validation examples.

    The trees differ only through feature subsampling. Bootstrapping is disabled because sampling
    weighted examples would keep or drop all rows of an example together.
    """
    if holdout.train_rows == 0:
        return holdout.model.score_inputs(holdout.validation)
    forest = RandomForestClassifier(
        weightCol=WEIGHT_COLUMN,
        numTrees=12,
        maxDepth=7,
        bootstrap=False,
        minWeightFractionPerNode=min(min_leaf_rows / holdout.train_rows, 0.1),
        seed=seed,
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    forest_model = forest.fit(
        assemble_features(holdout.train).withMetadata("label", label_metadata)
    )
    # Copying drops the training summary, which holds the session and can't be serialized to tasks.
    return from_mllib(
        forest_model.copy().transform(assemble_features(holdout.validation))
    )


def _score_with_models(
    examples_df: DataFrame, models: list[dict[str, Any]], on: str, key_columns: str
) -> DataFrame:
    """Score each example with every model that matches on the join key ``on``, in one pass.

    The broadcast side is small: one row of seven coefficients per model.
    """
    schema = f"{key_columns}, intercept double, weights array<double>"
    joined_df = examples_df.join(
        F.broadcast(create_small_dataframe(examples_df.sparkSession, models, schema)),
        on,
    )
    terms = (F.col(name) * F.col("weights")[i] for i, name in enumerate(MODEL_INPUTS))
    return add_scores(joined_df, sum(terms, F.col("intercept")))
