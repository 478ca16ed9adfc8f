"""Tests for intermediate results shared between the jobs of a full run, on synthetic logs."""

from unittest import mock

import pytest

from couponworks.model.logistic import RedemptionModel
from couponworks.plans import prediction, reports
from couponworks.plans.full_run import run_all_jobs
from couponworks.queries import inputs
from couponworks.sources.schemas import MERCHANT_TABLE
from tests import made_up
from tests.compare import read_output_lines


def spy_on(module, name):
    return mock.patch.object(module, name, wraps=getattr(module, name))


@pytest.mark.parametrize(
    ("data", "single_file"), [("awkward_dir", False), ("empty_dir", True)]
)
def test_reused_results_are_computed_once(spark, request, tmp_path, data, single_file):
    data_dir = request.getfixturevalue(data)
    paths = [
        f"{data_dir}/{log}.parquet"
        for log in ("online_log", "offline_train", "offline_test")
    ]
    with (
        spy_on(reports, "sort_by_id") as sort_spy,
        spy_on(reports, "first_by_id") as head_spy,
        spy_on(prediction, "_export") as export_spy,
    ):
        run_all_jobs(spark, *paths, str(tmp_path), single_file=single_file)
    for spy in (sort_spy, head_spy, export_spy):
        assert [call.args[0].inputFiles() for call in spy.call_args_list] == [[], []]

    model = RedemptionModel.load(spark, f"{tmp_path}/model.json")
    standalone_dir = tmp_path / "alone"
    for name, write in [
        ("predictions", prediction.write_predictions),
        ("submission", prediction.write_submission),
    ]:
        write(
            model,
            inputs.offline_test(spark, data_dir),
            str(standalone_dir),
            single_file,
        )
        assert sorted(read_output_lines(tmp_path / name)) == sorted(
            read_output_lines(standalone_dir)
        )


def test_merchant_report_head_matches_saved_rows(spark, tmp_path):
    rows = [
        ("7", 1, None, 3),
        ("", 0, 0, 1),
        ("null", 2, 2, 2),
        ("7", 1, None, 3),
        ("7 ", 0, 1, 0),
    ]
    report = reports.save_merchant_table(
        made_up.table(spark, rows, MERCHANT_TABLE), str(tmp_path)
    )
    assert [row.merchant_id for row in report.head] == [None, "7", "7", "7 ", "null"]
    assert report.head == report.table.orderBy("merchant_id").collect()
