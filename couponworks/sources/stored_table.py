"""A versioned Parquet table with atomic commits, so readers never see partial writes."""

from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponworks.sources import files

_COMMIT_FILE = "_commit.json"


class VersionedTable:
    """A table stored as one Parquet directory per version, numbered consecutively from 0.

    A version becomes visible once its commit record is written, after its data files. If a job
    fails before that, the previous version stays current and the retry overwrites the directory.
    Concurrent writers are not supported.

    A version is a full snapshot, an append or an upsert delta; a table must not mix appends and
    upserts. After ``max_changes`` upsert deltas, the next version is compacted into a full
    snapshot, which bounds read amplification.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = 15):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_changes = max_changes

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return next(filter(self.has_version, reversed(self._numbers())), None)

    def current_version(self) -> int:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"The table at {self.path} has not been started")
        return version

    def versions(self) -> list[int]:
        """List the committed versions that have not been expired."""
        return list(filter(self.has_version, self._numbers()))

    def has_version(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return (
            files.read_json_record(self.spark, self._commit_path(version)) is not None
        )

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the user metadata committed with a version, by default the latest."""
        return self._commit(version)["notes"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest."""
        commit = self._commit(version)
        if commit["keys"]:
            return _get_latest_rows(self._parts(commit), commit["keys"])
        return self._reader(commit).parquet(*self._folders(commit))

    def replace(
        self, version: int, df: DataFrame, notes: dict[str, Any] | None = None
    ) -> None:
        """Atomically commit ``df`` as a full snapshot, with ``notes`` as user metadata."""
        self._write(version, df, base=version, keys=[], notes=notes or {})

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df`` to the table as a new version."""
        base_version = self._commit(version - 1)["base"] if version > 0 else 0
        self._write(version, df, base=base_version, keys=[], notes={})

    def fold_in(
        self, version: int, df: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``df`` with incremental compaction, for tables that are read in every batch.

        ``compact`` merges the new rows with the latest directories on a binary-counter schedule.
        After n versions, both directories per read and writes per row are bounded by about log2(n).
        """
        live_versions = self._needed(self._commit(version - 1)) if version > 0 else []
        num_retained = len(live_versions) - (version ^ (version + 1)).bit_length() + 1
        if paths_to_compact := [self._folder(v) for v in live_versions[num_retained:]]:
            df = df.unionByName(
                self.spark.read.schema(df.schema).parquet(*paths_to_compact)
            )
        self._write(
            version,
            compact(df),
            earlier=live_versions[:num_retained],
            base=version,
            keys=[],
            notes={},
        )

    def upsert(self, version: int, df: DataFrame, keys: list[str]) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality."""
        if version == 0:
            self.replace(version, df)
            return
        previous_commit = self._commit(version - 1)
        if version - previous_commit["base"] > self.max_changes:
            self.replace(
                version, _get_latest_rows([*self._parts(previous_commit), df], keys)
            )
        else:
            self._write(version, df, base=previous_commit["base"], keys=keys, notes={})

    def superseded_folders(self) -> list[str]:
        """List directories the latest version no longer needs, for a retention job to expire."""
        commit = self._commit(None)
        unreferenced_versions = sorted(set(self._numbers()) - set(self._needed(commit)))
        return [self._folder(v) for v in unreferenced_versions if v < commit["version"]]

    def _write(self, version: int, df: DataFrame, **commit: Any) -> None:
        df.write.mode("overwrite").parquet(self._folder(version))
        record = {"version": version, "schema": df.schema.jsonValue(), **commit}
        files.write_record(self.spark, self._commit_path(version), record)

    def _commit(self, version: int | None) -> dict[str, Any]:
        if version is None:
            version = self.current_version()
        commit = files.read_json_record(self.spark, self._commit_path(version))
        if commit is None:
            raise FileNotFoundError(
                f"The table at {self.path} has no version {version}"
            )
        return commit

    def _parts(self, commit: dict[str, Any]) -> list[DataFrame]:
        return [
            self._reader(commit).parquet(folder) for folder in self._folders(commit)
        ]

    def _reader(self, commit: dict[str, Any]) -> DataFrameReader:
        return self.spark.read.schema(StructType.fromJson(commit["schema"]))

    def _folders(self, commit: dict[str, Any]) -> list[str]:
        return [self._folder(version) for version in self._needed(commit)]

    @staticmethod
    def _needed(commit: dict[str, Any]) -> list[int]:
        return [
            *commit.get("earlier", []),
            *range(commit["base"], commit["version"] + 1),
        ]

    def _numbers(self) -> list[int]:
        names = files.list_child_names(self.spark, self.path)
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _commit_path(self, version: int) -> str:
        return f"{self._folder(version)}/{_COMMIT_FILE}"


def _get_latest_rows(version_dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Return the latest row per key. Inputs are ordered oldest first, each with unique keys."""
    tagged_dfs = (
        df.withColumn("_age", F.lit(age))
        for age, df in enumerate(reversed(version_dfs))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    latest_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumn("_place", row_number)
        .filter("_place = 1")
    )
    return latest_df.drop("_age", "_place")
