"""Input tables with explicit schemas, for batch and streaming reads.

A dataset is a directory that stores each table as ``<name>.parquet``, either a file or a directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fivestack import schema

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 10_000


def stream_files(
    reader: DataStreamReader, path: str, files_per_batch: int
) -> DataFrame:
    """Stream a file or directory. Late-arriving files are read regardless of their timestamps."""
    # The streaming file source accepts a single file only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    return reader.load(pattern, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def empty_table(spark: SparkSession, columns: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{columns}>>))").limit(
        0
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partition(
    df: DataFrame, path: str, partition_col: str, value: int, within: Sequence[str] = ()
) -> None:
    """Overwrite one partition of a Parquet table, replacing any output from an earlier attempt.

    If ``within`` lists parent partition columns, the partition is written under each parent
    partition that receives rows.
    """
    writer = df.withColumn(partition_col, F.lit(value)).write.partitionBy(
        *within, partition_col
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


@dataclass(frozen=True)
class Table:
    """A named Parquet table and its DDL schema."""

    name: str
    columns: str

    def path(self, dataset: str) -> str:
        """Return the table's path within a dataset."""
        return f"{dataset}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` with the table's schema."""
        return spark.read.schema(self.columns).parquet(path)

    def load(self, spark: SparkSession, dataset: str) -> DataFrame:
        """Read the table from a dataset."""
        return self.read(spark, self.path(dataset))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream existing and newly arriving files from ``path``."""
        reader = spark.readStream.format("parquet").schema(self.columns)
        return stream_files(reader, path, files_per_batch)


MATCH_LINES = Table("match_lines", schema.MATCH_LINES_SCHEMA)
MATCH_RECORDS = Table("match_records", schema.MATCH_RECORDS_SCHEMA)
FEED_PAGES = Table("feed_pages", schema.FEED_PAGES_SCHEMA)
SEQ_RANGES = Table("seq_ranges", schema.SEQ_RANGES_SCHEMA)
HERO_NAMES = Table("hero_names", schema.HERO_NAMES_SCHEMA)
