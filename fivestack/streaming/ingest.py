"""Incremental ingestion of feed pages into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fivestack.operators.ranges import select_block_lines
from fivestack.sources.archive import BOUNDS, read_range_blocks, write_range_blocks
from fivestack.sources.scratch import materialized
from fivestack.sources.tables import FEED_PAGES
from fivestack.streaming.job import BatchLog, StreamJob

_LINE_KEYS = [*BOUNDS, "match_seq_num"]


class ArchiveIngest(StreamJob):
    """Append each new match exactly once to the block of every range that contains it.

    Matches are deduplicated against an index table rather than streaming state. Index entries
    never expire, and each batch reads only the buckets covering its own sequence numbers.
    A range added between runs is not backfilled; it receives only pages that arrive afterwards.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame):
        super().__init__(spark, folder)
        self.ranges = ranges
        self.archive = f"{folder}/archive"
        schema_ddl = ", ".join(f"{name} BIGINT" for name in _LINE_KEYS)
        self.index = BatchLog(spark, f"{folder}/index", schema_ddl, "match_seq_num")

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("page_id", "body")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(
            select_block_lines(batch, self.ranges), "arrived-lines"
        ) as incoming_df:
            existing_df = self.index.earlier_near(batch_id, incoming_df)
            if not existing_df.inputFiles():
                self._add(incoming_df, batch_id)
                return
            with materialized(
                incoming_df.join(existing_df, _LINE_KEYS, "left_anti"), "new-lines"
            ) as new_df:
                self._add(new_df, batch_id)

    def _add(self, lines_df: DataFrame, batch_id: int) -> None:
        write_range_blocks(lines_df, self.archive, batch=batch_id)
        self.index.append(lines_df.select(*_LINE_KEYS), batch_id)

    def read(self) -> DataFrame:
        return read_range_blocks(self.spark, self.archive)


def incremental_ingest(
    spark: SparkSession, pages_path: str, ranges: DataFrame, folder: str
) -> StreamingQuery:
    """Start a query that archives the pages added since the last run and then stops."""
    return ArchiveIngest(spark, folder, ranges).start(
        FEED_PAGES.stream(spark, pages_path)
    )
