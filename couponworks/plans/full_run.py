"""Resumable pipeline that runs the four reports and the prediction jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from couponworks.model.logistic import RedemptionModel
from couponworks.model.predictions import prediction_table
from couponworks.operators.consumption import consumption_by_merchant_and_coupon
from couponworks.operators.coupons import sum_usage_per_coupon
from couponworks.operators.merchants import sum_counts_per_merchant
from couponworks.plans import outputs, prediction, reports
from couponworks.sources import files
from couponworks.sources.logs import read_offline_log, read_online_log
from couponworks.sources.schemas import MERCHANT_TABLE
from couponworks.sources.sinks import read_saved_csv
from couponworks.sources.views import create_small_dataframe
from couponworks.workspace import materialize

logger = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job fails; ``job`` names its output. Earlier outputs are complete."""

    def __init__(self, job: str, cause: Exception):
        super().__init__(f"Job {job} failed: {cause}")
        self.job = job


@dataclass(frozen=True)
class Job:
    """An output name, its input paths, and a writer that takes a path and returns the row count."""

    output: str
    inputs: list[str]
    write: Callable[[str], int]


def run_all_jobs(
    spark: SparkSession,
    online_log_path: str,
    offline_train_path: str,
    offline_test_path: str,
    output_dir: str,
    *,
    multi_line: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Write all six outputs from the three input logs and return their row counts.

    Rerunning after an interruption or failure skips completed outputs and writes the rest.
    """
    paths = (online_log_path, offline_train_path, offline_test_path, output_dir)
    return _RunAttempt(spark, *paths, multi_line, single_file).run()


@dataclass
class _RunAttempt:
    """A single pipeline attempt, with cached inputs shared between its jobs."""

    spark: SparkSession
    online_log: str
    offline_train: str
    offline_test: str
    folder: str
    multi_line: bool
    single_file: bool
    _fingerprints: dict[str, int | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def run(self) -> DataFrame:
        row_counts = []
        for job in self._jobs():
            try:
                row_count = self._run_unless_finished(job)
            except Exception as error:
                raise JobFailed(job.output, error) from error
            if job.output != outputs.MODEL:
                row_counts.append({"output_name": job.output, "row_count": row_count})
        return create_small_dataframe(self.spark, row_counts, outputs.ROW_COUNTS_SCHEMA)

    def _jobs(self) -> list[Job]:
        merchant_table_path = f"{self.folder}/{outputs.MERCHANT_CONSUMPTION}"
        model_path = f"{self.folder}/{outputs.MODEL}"
        return [
            Job(outputs.COUPON_USAGE, [self.online_log], self._coupon_usage),
            Job(
                outputs.MERCHANT_CONSUMPTION,
                [self.online_log],
                self._merchant_consumption,
            ),
            Job(outputs.TOP_MERCHANTS, [merchant_table_path], self._top_merchants),
            Job(
                outputs.PERIOD_DISTRIBUTION,
                [self.offline_train],
                self._period_distribution,
            ),
            Job(outputs.MODEL, [self.offline_train], self._fit),
            Job(
                outputs.PREDICTIONS, [model_path, self.offline_test], self._predictions
            ),
            Job(outputs.SUBMISSION, [model_path, self.offline_test], self._submission),
        ]

    def _run_unless_finished(self, job: Job) -> int:
        """Run a job unless its completion marker matches the current output, inputs and options.

        Returns the row count. The marker is written last, so a partial output never matches one.
        """
        path = f"{self.folder}/{job.output}"
        marker_path = f"{self.folder}/_finished/{job.output}"
        provenance = {
            "inputs": {
                input_path: self._fingerprint(input_path) for input_path in job.inputs
            },
            "multi_line": self.multi_line,
            "single_file": self.single_file,
        }
        marker = files.read_json_record(self.spark, marker_path) or {}
        row_count = marker.pop("row_count", None)
        if row_count is not None and files.exists(self.spark, path):
            if marker == provenance | {
                "output": files.compute_fingerprint(self.spark, path)
            }:
                logger.info("Keeping %s, which is finished", job.output)
                return row_count
        logger.info("Writing %s", job.output)
        marker = {"row_count": job.write(path), "output": self._fingerprint(path)}
        files.write_record(self.spark, marker_path, provenance | marker)
        return marker["row_count"]

    def _fingerprint(self, path: str) -> int | None:
        """Return the fingerprint of a log or completed output, computed once per run."""
        if path not in self._fingerprints:
            self._fingerprints[path] = files.compute_fingerprint(self.spark, path)
        return self._fingerprints[path]

    def _coupon_usage(self, path: str) -> int:
        usage_df = sum_usage_per_coupon(self._online_counts)
        return reports.save_coupon_ranking(usage_df, path, replace=True).row_count

    def _merchant_consumption(self, path: str) -> int:
        return reports.save_merchant_table(
            sum_counts_per_merchant(self._online_counts), path
        ).row_count

    def _top_merchants(self, path: str) -> int:
        table_path = f"{self.folder}/{outputs.MERCHANT_CONSUMPTION}"
        merchants_df = read_saved_csv(self.spark, table_path, MERCHANT_TABLE)
        return reports.top_merchants_job(merchants_df, path).row_count

    def _period_distribution(self, path: str) -> int:
        log = self._read_offline(self.offline_train)
        return reports.period_distribution_job(log, path).row_count

    def _fit(self, path: str) -> int:
        log = self._read_offline(self.offline_train, with_row_key=True)
        prediction.train_model(log).model.save(self.spark, path)
        return 1

    def _predictions(self, path: str) -> int:
        model = self._saved_model
        coupons_df = self._new_coupons
        summary = prediction.write_predictions(
            model, coupons_df, path, self.single_file, self._scores
        )
        return summary.total_count

    def _submission(self, path: str) -> int:
        model = self._saved_model
        coupons_df = self._new_coupons
        return prediction.write_submission(
            model, coupons_df, path, self.single_file, self._scores
        )

    @cached_property
    def _online_counts(self) -> DataFrame:
        """Online counts per merchant and coupon, materialized so both reports share one scan."""
        log = read_online_log(self.spark, self.online_log, multi_line=self.multi_line)
        return materialize(consumption_by_merchant_and_coupon(log))

    @cached_property
    def _scores(self) -> DataFrame:
        """Predictions for the new coupons, materialized so both exports share one scan."""
        return materialize(prediction_table(self._saved_model.score(self._new_coupons)))

    @cached_property
    def _saved_model(self) -> RedemptionModel:
        return RedemptionModel.load(self.spark, f"{self.folder}/{outputs.MODEL}")

    @cached_property
    def _new_coupons(self) -> DataFrame:
        return self._read_offline(self.offline_test)

    def _read_offline(self, path: str, **options: bool) -> DataFrame:
        return read_offline_log(self.spark, path, multi_line=self.multi_line, **options)
