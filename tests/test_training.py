"""Tests for data splits, training and model selection against a NumPy reference implementation."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from couponworks.model import examples, predictions, selection, training
from couponworks.model.logistic import RedemptionModel
from couponworks.plans import prediction
from couponworks.queries import inputs
from couponworks.queries import training as queries
from couponworks.sources.logs import read_offline_log
from couponworks.sources.schemas import OFFLINE_TEST, OFFLINE_TRAIN
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows

UNREDEEMED_ROW = ("u", "m", "7", "0.9", "9", "20240105", None)
REDEEMED_ROW = ("u", "m", "7", "0.9", "1", "20240105", "20240106")


class ReferenceFit:
    """A converged reference logistic regression with its design matrix and labels."""

    def __init__(self, rows, calendar=False, **penalty):
        self.calendar = calendar
        self.x = brute_force.build_design_matrix(rows, calendar)
        self.y = brute_force.labels(rows, calendar)
        self.fit = brute_force.fit_to_convergence(self.x, self.y, **penalty)
        self.n = len(rows)

    def probabilities(self, rows):
        return brute_force.probabilities(
            brute_force.build_design_matrix(rows, self.calendar), *self.fit
        )

    def auc(self, rows):
        return brute_force.auc(
            self.probabilities(rows), brute_force.labels(rows, self.calendar)
        )


@pytest.fixture(scope="module")
def log_rows(sample_dir):
    return made_up.read_rows(sample_dir, "offline_train")


@pytest.fixture(scope="module")
def truth(log_rows):
    return ReferenceFit(log_rows)


def test_split_preserves_rows_and_is_independent_of_partitioning(
    spark, settings, awkward_dir
):
    split = collect_rows(queries.train_validation_split(spark, awkward_dir))
    assert_same_rows(
        [row[:-1] for row in split], made_up.read_rows(awkward_dir, "offline_train")
    )
    assert {row[-1] for row in split} == {"train", "validation"}
    with settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    ):
        assert_same_rows(
            collect_rows(queries.train_validation_split(spark, awkward_dir)), split
        )


@pytest.mark.parametrize("name", ["log.parquet", "log.csv"])
def test_split_preserves_ratio_when_all_rows_are_duplicates(spark, tmp_path, name):
    write = made_up.write_parquet if name.endswith("parquet") else made_up.write_csv_log
    write(tmp_path / name, [UNREDEEMED_ROW] * 20_000, OFFLINE_TRAIN)
    log_df = read_offline_log(spark, str(tmp_path / name), with_row_key=True)
    split_dfs = (examples.assign_splits(log_df, seed=seed) for seed in (42, 1))
    assignments = [
        [row.split_name for row in split_df.collect()] for split_df in split_dfs
    ]
    assert assignments[0].count("train") / 20_000 == pytest.approx(0.8, abs=0.01)
    assert assignments[0] != assignments[1]


@pytest.mark.parametrize("n_folders", [100, 365])
def test_split_samples_same_named_files_independently_and_ignores_root_path(
    spark, log_rows, tmp_path, n_folders
):
    splits = []
    for root in (tmp_path / "log.parquet", tmp_path / "another place" / "copy.parquet"):
        for partition_index in range(n_folders):
            file = root / f"day={partition_index}" / "part-0.parquet"
            made_up.write_parquet(
                file, log_rows[partition_index::n_folders], OFFLINE_TRAIN
            )
        log_df = read_offline_log(spark, str(root), with_row_key=True)
        splits.append(collect_rows(examples.assign_splits(log_df)))
    train_fraction = np.mean([row[-1] == "train" for row in splits[0]])
    assert train_fraction == pytest.approx(
        0.8, abs=0.002 + 2 / math.sqrt(len(log_rows))
    )
    assert_same_rows(*splits)


def test_quick_fit_loss_is_close_to_converged_loss(spark, sample_dir, truth):
    fit_df = queries.fit_redemption_model(spark, sample_dir)
    total_rows, iterations, intercept, *weights = fit_df.first()
    assert total_rows == truth.n and 1 <= iterations <= 10
    assert collect_rows(queries.training_summary(spark, sample_dir)) == [(iterations,)]
    loss = brute_force.log_loss(truth.x, truth.y, intercept, weights)
    assert loss <= 1.01 * brute_force.log_loss(truth.x, truth.y, *truth.fit)


def test_validation_metrics_are_computed_on_holdout_rows(
    spark, sample_dir, truth, log_rows
):
    split = collect_rows(queries.train_validation_split(spark, sample_dir))
    holdout_rows = [row for row in split if row[-1] == "validation"]
    _, _, intercept, *weights = queries.fit_redemption_model(spark, sample_dir).first()
    scores = brute_force.probabilities(
        brute_force.build_design_matrix(holdout_rows), intercept, weights
    )
    labels = brute_force.labels(holdout_rows)

    result = queries.validate_redemption_model(spark, sample_dir).first()
    assert (result.total_rows, result.validation_rows) == (truth.n, len(holdout_rows))
    assert result.auc == pytest.approx(brute_force.auc(scores, labels), abs=1e-5)
    assert result.accuracy == pytest.approx(((scores > 0.5) == labels).mean())
    assert result.auc == pytest.approx(
        truth.auc(log_rows), abs=0.01 + 2 / math.sqrt(len(holdout_rows))
    )


@pytest.mark.parametrize("data", ["sample_dir", "small_dir", "awkward_dir"])
def test_converged_fit_minimizes_objective(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference = ReferenceFit(made_up.read_rows(data_dir, "offline_train"))
    fit_df = queries.fit_model_to_convergence(spark, data_dir)
    row_count, objective, intercept, *weights = fit_df.first()
    assert row_count == reference.n
    assert objective == pytest.approx(
        brute_force.objective(reference.x, reference.y, intercept, weights)
    )
    assert objective == pytest.approx(
        brute_force.objective(reference.x, reference.y, *reference.fit), rel=1e-5
    )


def test_validation_does_not_rescan_source(spark, tmp_path):
    path = tmp_path / "log.parquet"
    made_up.write_parquet(path, [REDEEMED_ROW, UNREDEEMED_ROW] * 100, OFFLINE_TRAIN)
    holdout = training.fit_with_holdout(
        read_offline_log(spark, str(path), with_row_key=True)
    )
    made_up.write_parquet(path, [], OFFLINE_TRAIN)
    result = holdout.validate().first()
    assert (result.total_rows, result.auc) == (200, 1.0)


def test_weighted_fit_matches_row_level_fit_on_skewed_data(spark):
    near_unredeemed_row = (*REDEEMED_ROW[:6], None)
    far_redeemed_row = (*UNREDEEMED_ROW[:6], "20240107")
    rows = (
        [UNREDEEMED_ROW] * 900
        + [REDEEMED_ROW] * 60
        + [near_unredeemed_row] * 30
        + [far_redeemed_row] * 10
    )
    log_df = made_up.table(spark, rows, OFFLINE_TRAIN)
    model = training.build_full_training_set(log_df).fit(training.CONVERGED_FIT)
    intercept, weights = ReferenceFit(rows).fit
    assert (model.intercept, *model.weights) == pytest.approx(
        (intercept, *weights), abs=2e-3
    )
    assert [weight != 0 for weight in model.weights] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0), ([UNREDEEMED_ROW] * 9, 0), ([REDEEMED_ROW] * 9, 1)]
)
def test_fit_falls_back_to_base_rate_on_empty_or_single_class_data(
    spark, caplog, rows, expected
):
    model = training.build_full_training_set(
        made_up.table(spark, rows, OFFLINE_TRAIN)
    ).fit()
    assert "base rate" in caplog.text
    scored = model.score(made_up.table(spark, [REDEEMED_ROW[:6]], OFFLINE_TEST)).first()
    assert 0 < scored.prob < 1 and scored.prediction == expected


def test_objective_does_not_clip_outlier_loss(spark):
    rows = [REDEEMED_ROW, UNREDEEMED_ROW, (*REDEEMED_ROW[:4], "900", *REDEEMED_ROW[5:])]
    model = RedemptionModel(0.5, (0.0, -0.25, 0.0, 0.0, 0.0, 0.0))
    training_set = training.build_full_training_set(
        made_up.table(spark, rows, OFFLINE_TRAIN)
    )
    x = brute_force.build_design_matrix(rows)
    y = brute_force.labels(rows)
    expected = brute_force.objective(x, y, model.intercept, model.weights)
    assert training_set.objective(model, training.QUICK_FIT) == pytest.approx(expected)


def test_fit_retains_discount_feature_with_extreme_outlier(spark):
    def make_rows_with_outlier(discount):
        return [REDEEMED_ROW, UNREDEEMED_ROW] * 20 + [
            (*UNREDEEMED_ROW[:3], discount, "9", *REDEEMED_ROW[5:])
        ]

    training_set = training.build_full_training_set(
        made_up.table(spark, make_rows_with_outlier("1e200"), OFFLINE_TRAIN)
    )
    model = training_set.fit(training.CONVERGED_FIT)
    assert training_set.spreads[0] == pytest.approx(1e200 / math.sqrt(41))
    assert model.weights[0] > 0
    # After standardization, any sufficiently large discount outlier gives the same objective.
    reference = ReferenceFit(make_rows_with_outlier("1e100"))
    min_objective = brute_force.objective(reference.x, reference.y, *reference.fit)
    assert training_set.objective(model, training.CONVERGED_FIT) == pytest.approx(
        min_objective, rel=1e-5
    )


def test_training_and_scoring_handle_extreme_values(spark):
    extreme_rows = [
        (*REDEEMED_ROW[:3], "1e-300:1e300:0", "-1e308", *REDEEMED_ROW[5:]),
        (*UNREDEEMED_ROW[:3], "1e308", *UNREDEEMED_ROW[4:]),
    ]
    log_df = made_up.table(
        spark, [REDEEMED_ROW, UNREDEEMED_ROW] * 20 + extreme_rows, OFFLINE_TRAIN
    )
    scored = training.build_full_training_set(log_df).fit().score(log_df).collect()
    assert all(0 <= row.prob <= 1 for row in scored)


@pytest.mark.parametrize("calendar", [False, True])
def test_predictions_are_close_to_reference_fit(spark, sample_dir, log_rows, calendar):
    if calendar:
        log_rows = [
            r
            for r in log_rows
            if brute_force.is_present(r[2]) and brute_force.day(r[5])
        ]
    query = (
        queries.predict_redemption_calendar
        if calendar
        else queries.job_predict_redemption
    )
    test_rows = made_up.read_rows(sample_dir, "offline_test")
    expected = ReferenceFit(log_rows, calendar).probabilities(test_rows)

    scored = query(spark, sample_dir).collect()
    assert [tuple(row[:4]) for row in scored] == [
        (*row[:3], row[5]) for row in test_rows
    ]
    assert np.abs([row.prob for row in scored] - expected).mean() < 0.02
    assert all(row.prediction == (row.prob > 0.5) for row in scored)


def test_prediction_job_logs_inputs_iterations_and_metrics(
    spark, small_dir, tmp_path, caplog
):
    train_df = inputs.offline_train(spark, small_dir)
    test_df = inputs.offline_test(spark, small_dir)
    with caplog.at_level(logging.INFO, "couponworks"):
        result = prediction.run_prediction_job(
            train_df, test_df.limit(0), str(tmp_path)
        )
    assert tuple(result.summary) == (0, 0, 0.0)
    assert f"{train_df.count()} rows, columns {train_df.columns}" in caplog.text
    assert f"{result.model.iterations} iterations" in caplog.text
    assert (
        f"AUC {result.validation.auc}, accuracy {result.validation.accuracy}"
        in caplog.text
    )


def test_missing_or_invalid_probability_is_exported_as_zero(spark):
    vectors = [
        Vectors.dense(0.2, 0.8),
        None,
        Vectors.dense([1.0]),
        Vectors.dense(0.0, math.nan),
    ]
    columns = ["user_id", "coupon_id", "date_received", "probability"]
    transformed_df = spark.createDataFrame(
        [("u", "7", "20240105", v) for v in vectors], columns
    )
    submission_df = predictions.submission_table(predictions.from_mllib(transformed_df))
    assert [row.probability for row in submission_df.collect()] == [0.8, 0.0, 0.0, 0.0]


def test_tuning_evaluates_full_grid_and_saves_best_model(
    spark, sample_dir, log_rows, tmp_path
):
    path = str(tmp_path / "model.json")
    tuning = prediction.run_tuning_job(
        inputs.offline_train(spark, sample_dir, with_row_key=True), path
    )
    results = tuning.results.collect()
    assert len({(row.penalty, row.l1_share) for row in results}) == 9
    (best,) = [row for row in results if row.is_best]
    assert best.mean_auc == max(row.mean_auc for row in results)

    saved_model = RedemptionModel.load(spark, path)
    assert saved_model == tuning.model
    for row in results:
        reference = ReferenceFit(log_rows, penalty=row.penalty, l1_share=row.l1_share)
        assert row.mean_auc == pytest.approx(reference.auc(log_rows), abs=0.01)
        if row.is_best:
            assert saved_model.weights == pytest.approx(reference.fit[1], abs=1e-3)
            expected = reference.probabilities(
                made_up.read_rows(sample_dir, "offline_test")
            )

    test_df = inputs.offline_test(spark, sample_dir)
    scored = prediction.score_with_saved_model(test_df, path).collect()
    assert {row[-2:] for row in scored} == {(best.penalty, best.l1_share)}
    probs = [row.prob for row in scored]
    assert probs == [row.prob for row in tuning.model.score(test_df).collect()]
    assert np.abs(probs - expected).mean() < 1e-3


@pytest.mark.parametrize("data", ["sample_dir", "small_dir"])
def test_backtest_trains_only_on_prior_months(spark, request, data):
    data_dir = request.getfixturevalue(data)
    dated_rows = [
        row
        for row in made_up.read_rows(data_dir, "offline_train")
        if brute_force.day(row[5])
    ]
    results = (
        queries.backtest_redemption_model(spark, data_dir)
        .orderBy("test_month")
        .collect()
    )
    assert [row.test_month for row in results] == sorted(
        {row[5][:6] for row in dated_rows}
    )[1:]
    for month, train_count, test_count, test_positives, auc in results:
        train_rows = [row for row in dated_rows if row[5][:6] < month]
        test_rows = [row for row in dated_rows if row[5][:6] == month]
        assert (train_count, test_count) == (len(train_rows), len(test_rows))
        assert test_positives == brute_force.labels(test_rows).sum()
        assert auc == pytest.approx(ReferenceFit(train_rows).auc(test_rows), abs=0.01)


def test_backtest_auc_is_null_for_single_class_train_or_test_data(spark):
    def set_month(month, *rows):
        return [(*row[:5], f"{month}05", row[6] and f"{month}06") for row in rows]

    rows = set_month("202401", UNREDEEMED_ROW) + set_month(
        "202402", REDEEMED_ROW, UNREDEEMED_ROW
    )
    rows += (
        set_month("202404", REDEEMED_ROW)
        + set_month("202405", REDEEMED_ROW, UNREDEEMED_ROW)
        + set_month("202413", REDEEMED_ROW)
    )
    results_df = selection.backtest(made_up.table(spark, rows, OFFLINE_TRAIN))
    expected = [
        ("202402", 1, 2, 1, None),
        ("202404", 3, 1, 1, None),
        ("202405", 4, 2, 1, 1.0),
    ]
    assert_same_rows(collect_rows(results_df), expected)


@pytest.mark.parametrize("data", ["sample_dir", "small_dir"])
def test_nonlinear_model_auc_is_comparable_to_logistic_auc(spark, request, data):
    data_dir = request.getfixturevalue(data)
    comparison_df = queries.compare_redemption_models(spark, data_dir)
    logistic, nonlinear = comparison_df.orderBy("model_name").collect()
    validation = queries.validate_redemption_model(spark, data_dir).first()
    assert (
        logistic[1:4] == pytest.approx(validation[:3])
        and nonlinear[1:3] == logistic[1:3]
    )
    assert nonlinear.auc > logistic.auc - 0.01 and math.isfinite(nonlinear.log_loss)
    assert nonlinear.is_best == (nonlinear.auc > logistic.auc) != logistic.is_best


def test_nonlinear_model_learns_feature_interaction(spark):
    rows = [
        (
            "u",
            "m",
            "7",
            discount,
            distance,
            "20240105",
            "20240106" if is_redeemed else None,
        )
        for discount, distance, is_redeemed, row_count in [
            ("0.5", "0", True, 310),
            ("0.5", "9", False, 300),
            ("0.9", "0", False, 290),
            ("0.9", "9", True, 300),
        ]
        for _ in range(row_count)
    ]
    comparison_df = selection.compare_models(made_up.table(spark, rows, OFFLINE_TRAIN))
    logistic, nonlinear = comparison_df.orderBy("model_name").collect()
    assert logistic.auc < 0.8 and nonlinear.auc == 1.0 and nonlinear.is_best


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.fit_redemption_model, 1),
        (queries.validate_redemption_model, 1),
        (queries.tune_redemption_model, 9),
        (queries.compare_redemption_models, 2),
    ],
)
def test_model_queries_handle_dirty_and_empty_logs(spark, request, data, query, rows):
    assert len(query(spark, request.getfixturevalue(data)).collect()) == rows


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RedemptionModel.load(spark, str(tmp_path / "absent.json"))
