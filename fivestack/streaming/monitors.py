"""Streaming monitors for the archive and the feed.

Pages can arrive weeks late and must still be counted, so these jobs use no watermark. Instead,
sequence numbers are stored in bitmaps, at one bit per number, and merged before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.functions import players, times
from fivestack.functions.numbers import floor_to_multiple, sums
from fivestack.operators import feed, parsing
from fivestack.operators.ranges import build_progress_report, select_seq_ranges
from fivestack.sources.scratch import materialized
from fivestack.streaming.job import BatchLog, StreamJob

_ALERTS_PER_PIECE = 100_000

# A Spark bitmap covers 2**15 consecutive values.
_SPAN_BITS = 15


def _count_distinct_seq_nums(matches: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the distinct count and maximum of sequence numbers per ``keys`` and ``span``."""
    seq_num = F.col("match_seq_num")
    bitmap = F.bitmap_construct_agg(seq_num.bitwiseAND(2**_SPAN_BITS - 1))
    return matches.groupBy(*keys, F.shiftright(seq_num, _SPAN_BITS).alias("span")).agg(
        F.bitmap_count(bitmap).alias("matches"), F.max(seq_num).alias("last_seq")
    )


def _build_new_alerts(counts_df: DataFrame, prior_alerts_df: DataFrame) -> DataFrame:
    """Return one alert per unreported duplicate ``occurrence`` of a match ID, up to its ``count``.

    Alerts for heavily duplicated IDs are generated in chunks across tasks to mitigate skew.
    """
    last_alerts_df = prior_alerts_df.groupBy("match_id").agg(
        F.max("occurrence").alias("last_alert")
    )
    first = F.coalesce("last_alert", F.lit(1)) + 1
    last = F.col("count")
    chunk_start = F.col("piece")
    occurrences = F.sequence(
        chunk_start, F.least(chunk_start + _ALERTS_PER_PIECE - 1, last)
    )
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        counts_df.join(last_alerts_df, "match_id", "left")
        .withColumn(
            "piece", F.explode(F.sequence(first, last, F.lit(_ALERTS_PER_PIECE)))
        )
        .repartition(num_partitions, "match_id", "piece")
        .select("match_id", F.explode(occurrences).alias("occurrence"))
    )


class DuplicateAlerts(StreamJob):
    """Emit an alert for each duplicate occurrence of a match ID in the archive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = "match_id BIGINT, occurrence BIGINT"
        self.alerts = BatchLog(spark, f"{folder}/alerts", schema_ddl, "match_id")

    def transform(self, source: DataFrame) -> DataFrame:
        counts_df = (
            parsing.parse_matches(source, parsing.SANITY).groupBy("match_id").count()
        )
        return counts_df.filter(F.col("count") > 1)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, "repeated-ids") as counts_df:
            prior_alerts_df = self.alerts.earlier_near(batch_id, counts_df)
            self.alerts.append(_build_new_alerts(counts_df, prior_alerts_df), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class HourlyLobbyCounts(StreamJob):
    """Count distinct feed matches by start hour and lobby type, including late-arriving data."""

    keys = ("hour_start", "lobby")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = "hour_start TIMESTAMP_NTZ, lobby STRING, matches BIGINT"
        self.spans = self._table(
            "spans", f"{schema_ddl}, span BIGINT", [*self.keys, "span"]
        )
        self.hours = self._table("hours", schema_ddl, self.keys)

    def transform(self, source: DataFrame) -> DataFrame:
        start_time = F.col("start_time")
        lobby_type = F.col("lobby_type")
        matches = feed.extract_feed_matches(source, "lobby_type", "start_time")
        return _count_distinct_seq_nums(
            matches.filter(
                lobby_type.isNotNull() & start_time.between(*times.PLAUSIBLE_START)
            ),
            times.from_epoch_seconds(floor_to_multiple(start_time, 3600)).alias(
                "hour_start"
            ),
            players.lobby_name(lobby_type).alias("lobby"),
        ).drop("last_seq")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates_df = self.spans.upsert(batch)
        affected_df = self.spans.read().join(
            updates_df.select(*self.keys).distinct(), list(self.keys)
        )
        self.hours.upsert(affected_df.groupBy(*self.keys).agg(*sums("matches")))

    def read(self) -> DataFrame:
        return self.hours.read()


class RangeProgress(StreamJob):
    """Track each requested range's match count, resume point and completion as pages arrive.

    A range added between runs is not backfilled; it counts only pages that arrive afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str, ranges: DataFrame):
        super().__init__(spark, folder)
        self.ranges = ranges
        spans_ddl = "wanted BOOLEAN, range_ord BIGINT, span BIGINT, matches BIGINT, last_seq BIGINT"
        progress_ddl = (
            "range_ord BIGINT, matches BIGINT, next_seq BIGINT, complete BOOLEAN"
        )
        self.spans = self._table("spans", spans_ddl, ["wanted", "range_ord", "span"])
        self.progress = self._table("progress", progress_ddl, ["range_ord"])

    def transform(self, source: DataFrame) -> DataFrame:
        # Keep out-of-range matches too, because they can show that a range is complete.
        matches = select_seq_ranges(
            feed.extract_feed_matches(source), self.ranges, keep_unwanted=True
        )
        ordinal = F.col("range_ord")
        keys = ordinal.isNotNull().alias("wanted"), F.coalesce(ordinal, F.lit(0)).alias(
            "range_ord"
        )
        return _count_distinct_seq_nums(matches, *keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.spans.upsert(batch)
        self.progress.replace(self._report())

    def read(self) -> DataFrame:
        return self.progress.read() if self.progress.version() else self._report()

    def _report(self) -> DataFrame:
        spans_df = self.spans.read()
        last_seq = F.max("last_seq").alias("last_seq")
        totals_df = (
            spans_df.filter("wanted")
            .groupBy("range_ord")
            .agg(*sums("matches"), last_seq)
        )
        report_df = build_progress_report(
            self.ranges, totals_df, spans_df.agg(last_seq).first()[0]
        )
        return report_df.select("range_ord", "matches", "next_seq", "complete")
