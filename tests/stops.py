"""Fault injection that simulates a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from couponworks.sources import files


@contextmanager
def stop_at_record(path_part: str, after_writing: bool = False):
    """Fail the record write whose path contains ``path_part`` and assert that the job raises."""
    write_record = files.write_record

    def write_or_fail(spark, path, record):
        if path_part not in path or after_writing:
            write_record(spark, path, record)
        if path_part in path:
            raise OSError("stopped on purpose")

    with mock.patch.object(files, "write_record", write_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
