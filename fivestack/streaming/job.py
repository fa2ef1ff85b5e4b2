"""Base class and batch log shared by the incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fivestack.session import scoped_settings
from fivestack.sources import files
from fivestack.sources.keyed_table import KeyedTable
from fivestack.sources.tables import empty_table, replace_partition

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


class BatchLog:
    """A table with idempotent streaming appends: a retried batch overwrites its own rows.

    Rows are partitioned into buckets of 2**``bucket_bits`` consecutive integer ``key`` values, so
    a lookup lists and reads only the relevant buckets, regardless of the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        bucket_bits: int = 22,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = key
        self._bucket = F.shiftright(key, bucket_bits)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the output of batch ``batch_id``."""
        bucketed_df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        replace_partition(bucketed_df, self.path, "batch", batch_id, within=["bucket"])

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self._read([self.path]).drop("batch")

    def earlier_near(self, batch_id: int, incoming_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches within the buckets and key range of ``incoming_df``."""
        key_stats = F.collect_set(self._bucket), F.min(self.key), F.max(self.key)
        buckets, min_key, max_key = incoming_df.agg(*key_stats).first()
        in_key_range = F.col(self.key).between(F.lit(min_key), F.lit(max_key))
        candidates_df = self._read(
            [f"{self.path}/bucket={bucket}" for bucket in buckets]
        )
        return candidates_df.filter((F.col("batch") < batch_id) & in_key_range).drop(
            "batch"
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema_ddl = f"{self.columns}, batch BIGINT"
        if not (paths := [path for path in paths if files.exists(self.spark, path)]):
            return empty_table(self.spark, schema_ddl)
        reader = self.spark.read.schema(schema_ddl).option("basePath", self.path)
        return reader.parquet(*paths).drop("bucket")


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint in ``folder``.

    Spark replays an incomplete batch after a restart. Every ``write_batch`` must be idempotent,
    so that no rows are lost or counted twice.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's transformations to the source stream."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at each ``interval``, e.g. "1 minute"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with scoped_settings(self.spark, self._state_settings()):
            return writer.start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process the data added since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema_ddl: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema_ddl, keys, **options
        )

    def _state_settings(self) -> dict[str, str]:
        """Keep unbounded state on disk with RocksDB, unless the session sets a state store."""
        if self.output_mode != "update" or self.spark.conf.get(_STATE_STORE, None):
            return {}
        return {_STATE_STORE: _ROCKSDB, _CHANGELOG: "true"}
