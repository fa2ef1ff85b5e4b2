"""A Parquet table with one row per key and atomic commits.

Each write goes to a new directory and is committed by creating a marker file, so a failed job
leaves the previous version readable. An upsert writes only the changed rows. Parts of similar size
are compacted together, so small upserts rarely rewrite a large table. A writer deletes its own
files once no retained version references them. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.sources import files
from fivestack.sources.tables import empty_table

# A commit's kind sets how many earlier parts stay active: none, all, or an explicit count.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _Commit(NamedTuple):
    """Commit metadata encoded in a marker file name."""

    version: str
    kind: str
    folder: str
    label: str


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits whose parts make up the table as of the last commit, oldest first."""
    active_commits: list[_Commit] = []
    for commit in commits:
        if commit.kind != _CHANGES:
            del active_commits[0 if commit.kind == _SNAPSHOT else int(commit.kind) :]
        active_commits.append(commit)
    return active_commits


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path`` with the DDL schema ``columns`` and non-null ``keys``.

    The latest row per key is kept, unless ``merge`` is given to reduce each key's rows to one.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_parts: int = 16
    kept_versions: int = 32
    _own_files: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table has never been written."""
        return max((int(commit.version) for commit in self._commits()), default=0)

    def has_applied(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == quote(label, safe="") for commit in self._commits())

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid for the next ``kept_versions`` commits."""
        parts = self._live_parts()
        return self._overlay(parts) if parts else empty_table(self.spark, self.columns)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit(df, _SNAPSHOT, label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows."""
        parts = self._live_parts()
        if len(parts) < self.max_parts:
            return self._commit(df, _CHANGES, label)
        sizes = [files.get_input_size_bytes(part) for part in parts]
        compaction_candidates = (
            index
            for index, size in enumerate(sizes)
            if size <= sum(sizes[index + 1 :]) / 2
        )
        num_retained = next(compaction_candidates, len(parts) - 1)
        return self._commit(df, str(num_retained), label, folded=parts[num_retained:])

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.path}/commits")
        return [
            _Commit(*name.split("_", 3)) for name in names if not name.startswith(".")
        ]

    def _commit(
        self, df: DataFrame, kind: str, label: str, folded: Sequence[DataFrame] = ()
    ) -> DataFrame:
        data_dirs = [self._write(df)]
        if folded:
            data_dirs.append(
                self._write(self._overlay([*folded, self._part(data_dirs[0].name)]))
            )
        commit = _Commit(
            f"{self.version() + 1:010d}",
            kind,
            data_dirs[-1].name,
            quote(label, safe=""),
        )
        marker = files.create_marker(
            self.spark, f"{self.path}/commits/{'_'.join(commit)}"
        )
        self._own_files[commit] = data_dirs if label else [*data_dirs, marker]
        self._remove_superseded()
        return self.spark.read.schema(df.schema).parquet(data_dirs[0].path)

    def _write(self, df: DataFrame) -> files.OwnedPath:
        data_dir = files.create_folder(self.spark, f"{self.path}/data")
        df.write.parquet(data_dir.path, mode="append")
        return data_dir

    def _remove_superseded(self) -> None:
        """Delete expired files, except labelled markers (load history) and earlier runs' files."""
        old_commits = self._commits()[: -self.kept_versions]
        for commit in (
            set(old_commits) - set(_get_active_commits(old_commits))
        ) & self._own_files.keys():
            for owned_path in self._own_files.pop(commit):
                owned_path.remove()

    def _part(self, dir_name: str) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            f"{self.path}/data/{dir_name}"
        )

    def _live_parts(self) -> list[DataFrame]:
        return [
            self._part(commit.folder) for commit in _get_active_commits(self._commits())
        ]

    def _overlay(self, parts: list[DataFrame]) -> DataFrame:
        snapshot_df, *deltas = parts
        if not deltas:
            return snapshot_df
        if self.merge:
            return self.merge(reduce(DataFrame.unionByName, parts))
        latest_df = deltas[0]
        if len(deltas) > 1:
            deltas_with_age = [
                part.withColumn("age", F.lit(-i)) for i, part in enumerate(deltas)
            ]
            latest_df = (
                reduce(DataFrame.unionByName, deltas_with_age)
                .groupBy(*self.keys)
                .agg(F.min_by(F.struct(*snapshot_df.columns), "age").alias("row"))
                .select("row.*")
            )
        unchanged_df = snapshot_df.join(latest_df, list(self.keys), "left_anti")
        return latest_df.unionByName(unchanged_df)
