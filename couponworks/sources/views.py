"""Helpers for querying temporary views and building small DataFrames from driver-side results."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Temporary view names registered by the report jobs.
MERCHANT_VIEW = "online_consumption_table"
OFFLINE_VIEW = "offline_data"


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the tables as temporary views and run a SQL statement against them.

    ``parameters`` are bound to the statement's ``:name`` markers.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters) if parameters else None)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as model coefficients, without a Python worker.

    ``schema`` is a DDL string of column names and types.
    """
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))
