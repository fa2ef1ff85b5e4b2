"""Match deduplication and upserts by version. A correction has a higher sequence number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.functions.numbers import floor_to_multiple
from fivestack.sources.archive import BLOCK_SIZE

_VERSION_ORDER_COLUMNS = (
    "match_seq_num",
    "start_time",
    "duration",
    "lobby_type",
    "radiant_win",
)


def get_latest_matches(matches: DataFrame) -> DataFrame:
    """Return the typed row with the highest ``match_seq_num`` for each ``match_id``.

    Ties are broken by the greatest value, field by field with nulls lowest, so the result does not
    depend on row order.
    """
    version = F.struct(
        *_VERSION_ORDER_COLUMNS,
        F.array_size("players").alias("player_count"),
        "players"
    )
    latest = matches.groupBy("match_id").agg(F.max(version).alias("version"))
    return latest.select("match_id", "version.*").drop("player_count")


def compute_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming matches that are new or no older than the stored ones, with an ``action``."""
    stored_versions = stored.select(
        "match_id", F.col("match_seq_num").alias("stored_seq")
    )
    stored_seq = F.col("stored_seq")
    action = F.when(stored_seq.isNull(), "inserted").when(
        F.col("match_seq_num") >= stored_seq, "updated"
    )
    compared = (
        get_latest_matches(incoming)
        .join(stored_versions, "match_id", "left")
        .withColumn("action", action)
    )
    return compared.filter(F.col("action").isNotNull()).drop("stored_seq")


def summarize_merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each match after applying ``changes``, with its ``player_count`` and ``action``."""

    def summarize_matches(matches: DataFrame) -> DataFrame:
        counted = matches.withColumn("players", F.array_size("players"))
        return counted.withColumnRenamed("players", "player_count")

    stored_summary = summarize_matches(stored).withColumn("action", F.lit("kept"))
    return summarize_matches(changes).unionByName(
        stored_summary.join(changes, "match_id", "left_anti")
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Keep one parsed line per ``match_id``: highest ``match_seq_num``, then smallest text."""
    version = F.struct(
        F.bitwise_not("match_seq_num").alias("age"), "line_text", "match_seq_num"
    )
    latest = lines.groupBy("match_id").agg(F.min(version).alias("version"))
    return latest.select("match_id", "version.match_seq_num", "version.line_text")


def with_block_bounds(lines: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add each line's block bounds, where a block spans ``block_size`` sequence numbers."""
    start = floor_to_multiple(F.col("match_seq_num"), block_size)
    return lines.withColumns(
        {"start_seq": start, "limit_seq": F.try_add(start, F.lit(block_size))}
    )
