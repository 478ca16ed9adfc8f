"""Tests for concurrent job execution."""

import pytest

from couponworks.concurrency import run_concurrently


def test_preserves_result_order_and_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "reports")
    try:
        jobs = [spark.range(10**6).count, lambda: sc.getLocalProperty("owner")]
        assert run_concurrently(spark, jobs) == [10**6, "reports"]
    finally:
        sc.setLocalProperty("owner", None)


def test_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
