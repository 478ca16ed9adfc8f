"""Model persistence, so that later runs can apply a model without retraining.

A model is saved as a folder: Parquet for tables that grow with the corpus, and one NumPy archive
for the bounded-size parameters. The archive is written last, so a partial save can't be loaded.
"""

import io
from collections.abc import Mapping
from dataclasses import fields
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from couponworks.sources import files

_PARAMETERS_FILE = "parameters.npz"

Part = TypeVar("Part")


def save_model(
    spark: SparkSession, folder: str, parameters: Mapping[str, Any], **tables: DataFrame
) -> None:
    """Write the parameters and each named table to ``folder``, which must not exist yet."""
    if files.exists(spark, folder):
        raise FileExistsError(f"The folder for a model must be new: {folder}")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    archive = io.BytesIO()
    np.savez_compressed(archive, **parameters)
    files.write_bytes(spark, f"{folder}/{_PARAMETERS_FILE}", archive.getvalue())


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the arrays and scalars written by ``save_model``. Nothing is unpickled."""
    content = (
        spark.read.format("binaryFile")
        .load(f"{folder}/{_PARAMETERS_FILE}")
        .first()
        .content
    )
    with np.load(io.BytesIO(content)) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }


def restore_dataclass(cls: type[Part], parameters: Mapping[str, Any]) -> Part:
    """Instantiate a dataclass from the entries of ``parameters`` that match its fields."""
    return cls(**{field.name: parameters[field.name] for field in fields(cls)})
