"""Directory listing and small-file JSON I/O for any file system that Spark supports."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for use outside the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(
    spark: SparkSession, path: str, *partition_columns: str
) -> None:
    """Raise ``FileExistsError`` if the path exists and contains anything but Spark output.

    An overwrite clears the directory first, so this guards against data loss from a mistyped path.
    """
    markers = ("_SUCCESS", "._SUCCESS", "_temporary", ".spark-staging", "__magic")
    output_prefixes = (
        "part-",
        ".part-",
        *markers,
        *(f"{name}=" for name in partition_columns),
    )
    if unexpected := [
        name
        for name in list_child_names(spark, path)
        if not name.startswith(output_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not replaced, as {unexpected[0]} is no earlier output"
        )


def compute_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the data files under an existing path.

    Spark lists the files in parallel without opening them.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a non-empty data file. The path must exist."""
    return compute_fingerprint(spark, path) is not None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a JSON object to a file, creating parent directories as needed."""
    write_bytes(spark, path, json.dumps(record).encode())


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object from a file, or return None if the file is missing or truncated.

    A truncated JSON object never parses, so a partial write is treated as a missing record.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
