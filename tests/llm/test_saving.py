"""Tests that models produce the same results after a save/load round trip."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from couponworks.llm.language_model import LanguageModel, fit_language_model
from couponworks.llm.neighbours import ForestIndex, build_index
from couponworks.llm.quality import N_FEATURES, QualityModel
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, generate_text
from tests.made_up import table


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def test_saved_classifier_preserves_weights_and_rejects_overwrite(spark, folder):
    model = QualityModel(np.random.default_rng(0).normal(size=N_FEATURES))
    model.save(spark, folder)
    with pytest.raises(FileExistsError):
        QualityModel(np.zeros(N_FEATURES)).save(spark, folder)
    assert np.array_equal(QualityModel.load(spark, folder).weights, model.weights)


@pytest.mark.parametrize(
    "training", [[], [(1, generate_text(1, 2000, 300))]], ids=["empty", "text"]
)
def test_loaded_language_model_matches_original_on_unseen_text(spark, folder, training):
    model = fit_language_model(
        make_documents_df(spark, training), n_iterations=1, max_listed=50
    )
    model.save(spark, folder)
    unseen_df = make_documents_df(spark, [(2, generate_text(2, 100, 400)), (3, None)])
    loaded = LanguageModel.load(spark, folder)
    assert_same_rows(
        collect_rows(loaded.score(unseen_df)), collect_rows(model.score(unseen_df))
    )


def test_loaded_index_returns_same_neighbours(spark, folder):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(600, 6)).tolist()))
    vectors = table(spark, rows, "vec_id long, embedding array<double>")
    index = build_index(vectors, leaf_size=16)
    queries = vectors.filter("vec_id % 20 = 0")
    index.save(spark, folder)
    result_df = ForestIndex.load(spark, folder).search(queries, 5, n_leaves=3)
    assert_same_rows(
        collect_rows(result_df), collect_rows(index.search(queries, 5, n_leaves=3))
    )


def test_load_rejects_partially_saved_model(spark, folder):
    spark.range(1).write.parquet(f"{folder}/vocabulary")
    with pytest.raises(AnalysisException, match="parameters"):
        LanguageModel.load(spark, folder)
