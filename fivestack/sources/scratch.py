"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that feed the next step of an iteration, are materialized here.
This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fivestack.sources import files
from fivestack.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_temporary_folder(spark: SparkSession) -> files.OwnedPath:
    temp_dir = files.create_folder(spark, get_shared_folder(spark))
    temp_dir.remove_at_exit()
    return temp_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory that is deleted at application exit."""
    return f"{_get_temporary_folder(spark).path}/{name}"


def materialize(
    frame: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write ``frame`` to the shared directory and return a DataFrame that reads it back."""
    return write_table(frame, new_scratch_path(frame.sparkSession, name), partition_by)


@contextmanager
def materialized(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, then delete its files."""
    temp_dir = _get_temporary_folder(frame.sparkSession)
    try:
        yield write_table(frame, f"{temp_dir.path}/{name}")
    finally:
        temp_dir.remove()


class Steps:
    """Checkpoints for an iterative computation. Only the latest state is kept on disk."""

    def __init__(self, name: str):
        self._name = name
        self._folder: files.OwnedPath | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous one, which must not be read again."""
        temp_dir = _get_temporary_folder(frame.sparkSession)
        state_df = write_table(frame, f"{temp_dir.path}/{self._name}")
        self.release()
        self._folder = temp_dir
        return state_df

    def release(self) -> None:
        """Delete the latest checkpoint. Call this only when it is no longer needed."""
        if self._folder:
            self._folder.remove()
        self._folder = None
