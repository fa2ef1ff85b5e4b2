"""Data-quality audits of the archive and the typed store."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fivestack.functions.arrays import has_no_nulls
from fivestack.functions.binding import evaluate_once
from fivestack.functions.numbers import bit_mask, floor_to_multiple, total
from fivestack.functions.teams import has_regular_slots
from fivestack.operators.feed import extract_feed_matches
from fivestack.operators.parsing import SANITY, parse_matches, with_line_fields
from fivestack.schema import ANONYMOUS_ACCOUNT, NO_HERO, PLAYER_FIELDS, SLOTS
from fivestack.session import scoped_settings
from fivestack.sources.archive import BLOCK_SIZE
from fivestack.sources.scratch import materialize

_BLOCK_NAME = r"\Amatches_([0-9]{1,18})-([0-9]{1,18})(?:\.gz)?\z"

# Low bits dropped to group sequence numbers at each level of gap detection, finest level first.
_GAP_LEVELS = (20, 42)

# Maps Spark variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _extract_sequence_numbers(lines: DataFrame) -> DataFrame:
    return with_line_fields(lines, "match_seq_num").select("match_seq_num").dropna()


def duplicate_match_ids(lines: DataFrame) -> DataFrame:
    """Find match ids on multiple lines. ``seq_nums > 1`` means relisted rather than copied."""
    return (
        with_line_fields(lines, "match_id", "match_seq_num")
        .filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("block_name").alias("blocks"),
            F.count_distinct("match_seq_num").alias("seq_nums"),
        )
        .filter(F.col("occurrences") > 1)
    )


def block_audit(lines: DataFrame) -> DataFrame:
    """Summarise each block's contents and validate them against the sequence range in its name."""
    seq_num = F.col("match_seq_num")
    copies = F.col("copies")
    start = F.col("start_seq")
    limit = F.col("limit_seq")
    bounds = {
        name: F.regexp_extract("block_name", _BLOCK_NAME, group).try_cast("long")
        for group, name in enumerate(("start_seq", "limit_seq"), 1)
    }
    out_of_range_count = total(F.when((seq_num < start) | (seq_num >= limit), copies))
    return (
        with_line_fields(lines, "match_seq_num")
        .groupBy("block_name", "match_seq_num")
        .agg(F.count("*").alias("copies"))
        .withColumns(bounds)
        .groupBy("block_name", *bounds)
        .agg(
            total(copies).alias("line_count"),
            total(F.when(seq_num.isNull(), copies)).alias("unnumbered"),
            total(F.when(seq_num.isNotNull(), copies - 1)).alias("repeats"),
            F.min(seq_num).alias("min_seq"),
            F.max(seq_num).alias("max_seq"),
            F.when(start.isNotNull(), out_of_range_count).alias("out_of_range"),
        )
    )


def block_overlaps(lines: DataFrame, blocks_per_tile: int = 64) -> DataFrame:
    """Find block pairs that share match ids, with the overlap as a fraction of the smaller block.

    Only ids in multiple blocks are joined. Skewed ids are salted into tiles of about
    ``blocks_per_tile`` blocks, so their pairs are counted across many tasks.
    """
    block_matches = (
        parse_matches(lines, SANITY).select("match_id", "block_name").distinct()
    )
    block_matches = materialize(block_matches, "block-ids")
    duplicate_ids = block_matches.groupBy("match_id").count().filter(F.col("count") > 1)
    num_tiles = F.ceil(F.col("count") / blocks_per_tile)
    shared_matches = block_matches.join(duplicate_ids, "match_id")
    salted = shared_matches.select(
        "match_id",
        F.pmod(F.xxhash64("block_name"), num_tiles).alias("tile"),
        F.col("block_name").alias("block_a"),
    )
    replicated = shared_matches.select(
        "match_id",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.col("block_name").alias("block_b"),
    )
    overlaps = (
        salted.join(replicated.hint("merge"), ["match_id", "tile"])
        .filter(F.col("block_a") < F.col("block_b"))
        .groupBy("block_a", "block_b")
        .agg(F.count("*").alias("shared_ids"))
    )
    sizes = block_matches.groupBy("block_name").count()
    share = F.col("shared_ids") / F.least("size_a", "size_b")
    return (
        overlaps.join(sizes.toDF("block_a", "size_a"), "block_a")
        .join(sizes.toDF("block_b", "size_b"), "block_b")
        .select(*overlaps.columns, share.alias("share_of_smaller"))
    )


def sequence_gaps(lines: DataFrame) -> DataFrame:
    """Find the ranges of sequence numbers missing from the archive, for backfilling.

    To avoid a global sort, gaps are found within groups of nearby numbers, then between those
    groups' ranges at each coarser level. No group can exceed 2**22 rows, regardless of the data.
    """
    seq_nums = materialize(
        _extract_sequence_numbers(lines).distinct(), "archive-numbers"
    )
    ranges = seq_nums.select(
        *[F.col("match_seq_num").alias(bound) for bound in ("low", "high")]
    )
    gap_candidates = []
    for bits in _GAP_LEVELS:
        ranges = ranges.withColumn("group", F.shiftright("low", bits))
        next_low = F.lead("low").over(Window.partitionBy("group").orderBy("low"))
        gap_candidates.append(ranges.select("high", next_low.alias("limit_seq")))
        ranges = ranges.groupBy("group").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    next_low = F.lead("low").over(Window.orderBy("low"))
    gap_candidates.append(ranges.select("high", next_low.alias("limit_seq")))
    return (
        reduce(DataFrame.unionByName, gap_candidates)
        .select(F.try_add("high", F.lit(1)).alias("start_seq"), "limit_seq")
        .filter(F.col("start_seq") < F.col("limit_seq"))
        .withColumn("missing", F.try_subtract("limit_seq", "start_seq"))
    )


def _count_members(lines: DataFrame) -> DataFrame:
    map_type = "MAP<STRING, VARIANT>"
    match = F.col("match")
    parsed = F.try_variant_get(F.try_parse_json("line_text"), "$", map_type)
    players = F.try_variant_get(match["players"], "$", f"ARRAY<{map_type}>")
    objects = F.concat(F.array(match), F.coalesce(players, F.array()))
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_types = [
        F.when(F.col("type") == dtype, name) for dtype, name in _JSON_TYPES.items()
    ]
    return (
        lines.select(evaluate_once(parsed).alias("match"))
        .select(F.posexplode(objects).alias("place", "members"))
        .select((F.col("place") > 0).alias("is_player"), F.explode("members"))
        .groupBy("is_player", "key", variant_type.alias("type"))
        .count()
        .groupBy(
            F.when(F.col("is_player"), "player").otherwise("match").alias("scope"),
            F.col("key").alias("field_name"),
            F.coalesce(*json_types, F.lit("number")).alias("json_type"),
        )
        .agg(F.sum("count").alias("occurrences"))
    )


def field_census(lines: DataFrame) -> DataFrame:
    """Count occurrences of each match and player field by JSON type.

    A duplicate key within one object is counted once, using its last value.
    """
    with scoped_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(_count_members(lines), "field-census")


def _has_duplicates(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check for duplicates matching ``predicate``. Only arrays with duplicates are filtered."""

    def is_non_unique(array: Column) -> Column:
        return F.size(F.array_distinct(array)) < F.size(array)

    return is_non_unique(values) & is_non_unique(F.filter(values, predicate))


def find_roster_violations(matches: DataFrame) -> DataFrame:
    """Return each stored match's failed checks, such as not having ten unique players or heroes."""
    accounts, slots, heroes, statuses = (
        F.col(f"players.{name}") for name in PLAYER_FIELDS
    )
    has_bot_markers = ~(has_no_nulls(accounts) & has_no_nulls(statuses))
    has_marker_mismatch = F.exists(
        "players",
        lambda player: player["account_id"].isNull()
        != player["leaver_status"].isNull(),
    )
    checks = {
        "no_lobby": F.col("lobby_type").isNull(),
        "no_outcome": F.col("radiant_win").isNull(),
        "not_ten_players": ~F.array_size("players").eqNullSafe(len(SLOTS)),
        "bad_slot": ~has_regular_slots(slots),
        "repeated_slot": _has_duplicates(slots, F.isnotnull),
        "no_hero": ~has_no_nulls(heroes) | (F.array_min(heroes) <= NO_HERO),
        "repeated_hero": _has_duplicates(heroes, lambda hero: hero > NO_HERO),
        "repeated_account": _has_duplicates(
            F.array_remove(accounts, ANONYMOUS_ACCOUNT), F.isnotnull
        ),
        "bot_marks_differ": has_bot_markers & has_marker_mismatch,
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    return (
        matches.withColumn("found", violations)
        .select("match_id", "match_seq_num", F.explode_outer("found").alias("problem"))
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def reconcile(pages: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Per block, count sequence numbers in feed, archive and store, and those missing downstream.

    The three sets are shuffled as 64-bit masks; the block size is a multiple of 64.
    """
    sources = {
        "feed": extract_feed_matches(pages),
        "archive": _extract_sequence_numbers(lines),
        "store": matches,
    }
    tagged = [
        df.select("match_seq_num", F.lit(name).alias("source"))
        for name, df in sources.items()
    ]
    seq_num = F.col("match_seq_num")
    mask = bit_mask(F.pmod(seq_num, F.lit(64)))
    masks = [
        F.bit_or(F.when(F.col("source") == s, mask).otherwise(0)).alias(s)
        for s in sources
    ]
    feed, archive, store = map(F.col, sources)
    bitsets = {
        "in_feed": feed,
        "in_archive": archive,
        "in_store": store,
        "not_archived": feed.bitwiseAND(F.bitwise_not(archive)),
        "not_stored": archive.bitwiseAND(F.bitwise_not(store)),
    }
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(floor_to_multiple(seq_num, 64).alias("first_seq"))
        .agg(*masks)
        .groupBy(floor_to_multiple(F.col("first_seq"), BLOCK_SIZE).alias("start_seq"))
        .agg(
            *[
                total(F.bit_count(bitset)).alias(name)
                for name, bitset in bitsets.items()
            ]
        )
    )
