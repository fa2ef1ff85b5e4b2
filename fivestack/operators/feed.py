"""Extract matches from landed API response pages.

A *feed match* is an object with an integer ``match_seq_num`` in the ``result.matches`` array of a
valid JSON body, regardless of the HTTP status. Pages may be duplicated or overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fivestack.functions import times
from fivestack.functions.binding import let, evaluate_once
from fivestack.functions.numbers import total
from fivestack.functions.strict_json import (
    has_lossy_numbers,
    wrap_decimals,
    parse_scalar_fields,
    unshield_decimals,
    parse_strict_value,
)
from fivestack.schema import json_fields_ddl
from fivestack.sources.scratch import materialize

HTTP_OK = 200
FEED_POSITION_COLUMNS = ("page_id", "match_pos")


def _has_bad_status() -> Column:
    return ~F.col("http_status").eqNullSafe(HTTP_OK)


def _parse_page_matches(body: Column, element_type: str) -> Column:
    page = parse_strict_value(
        body, f"STRUCT<result STRUCT<matches ARRAY<{element_type}>>>"
    )
    return page["result"]["matches"]


def _extract_json_objects(body: Column) -> Column:
    """Return a page's elements as single-line JSON strings, with null for non-object elements."""
    # Parsed as STRING, a string containing a JSON object looks like the object itself. If a page
    # may contain one, parse it again with those strings padded to distinguish the two.
    is_ambiguous = body.contains('"{') | body.contains('"\\u007')
    padded = _parse_page_matches(
        F.regexp_replace(body, r'"(?=\{|\\u007[bB])', '" '), "STRING"
    )
    return let(
        _parse_page_matches(body, "STRING"),
        lambda texts: F.zip_with(
            texts,
            F.when(is_ambiguous, padded).otherwise(texts),
            lambda text, probe: F.when(probe.startswith("{"), text),
        ),
    )


def _extract_json_objects_lossless(body: Column) -> Column:
    """Like ``_extract_json_objects``, but reparse pages whose numbers may have lost precision."""
    reparsed = F.transform(
        _extract_json_objects(wrap_decimals(body)), unshield_decimals
    )

    def reparse_if_lossy(texts: Column) -> Column:
        # Spark writes every decimal with a point or as Infinity, so run this cheaper check first.
        has_decimals = F.exists(
            texts, lambda text: text.contains(".") | text.contains("Infinity")
        )
        may_be_lossy = has_decimals.eqNullSafe(True) & has_lossy_numbers(body)
        return F.when(may_be_lossy, reparsed).otherwise(texts)

    return let(_extract_json_objects(body), reparse_if_lossy)


def page_listings(pages: DataFrame, *fields: str) -> DataFrame:
    """Replace ``body`` with a ``matches`` array of ``match_seq_num`` and any extra ``fields``.

    ``matches`` is null for an unparseable page. A valid page is parsed once; only pages with a type
    mismatch fall back to per-element parsing.
    """
    body = F.col("body")
    ddl = json_fields_ddl("match_seq_num", *fields)
    fallback = F.transform(
        _extract_json_objects(body), lambda text: parse_scalar_fields(text, ddl)
    )
    listing = F.coalesce(_parse_page_matches(body, f"STRUCT<{ddl}>"), fallback)
    return pages.withColumn("matches", evaluate_once(listing)).drop("body")


def explode_page_listings(listings: DataFrame) -> DataFrame:
    """Explode ``page_listings`` to one row per feed match, with ``page_id`` and ``match_pos``."""
    exploded = listings.select(
        "page_id", F.posexplode("matches").alias("match_pos", "match")
    )
    flattened = exploded.select(*FEED_POSITION_COLUMNS, "match.*")
    return flattened.filter(F.col("match_seq_num").isNotNull())


def extract_feed_matches(pages: DataFrame, *fields: str) -> DataFrame:
    """Extract ``match_seq_num`` and top-level ``fields`` per feed match, keeping duplicates."""
    return explode_page_listings(page_listings(pages, *fields))


def flatten_match_pages(pages: DataFrame) -> DataFrame:
    """Return each feed match's position, ids and full JSON as ``line_text``, keeping duplicates.

    Numeric values are preserved, even those that exceed the precision or range of a double.
    """
    texts = F.posexplode(_extract_json_objects_lossless(F.col("body"))).alias(
        "match_pos", "line_text"
    )
    ids = parse_scalar_fields(
        F.col("line_text"), json_fields_ddl("match_seq_num", "match_id")
    )
    return (
        pages.select("page_id", texts)
        .withColumn("ids", evaluate_once(ids))
        .select(*FEED_POSITION_COLUMNS, "ids.*", "line_text")
        .filter(F.col("match_seq_num").isNotNull())
    )


def once_per_seq(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on ``match_seq_num``, keeping the lowest ``page_id``, then lowest ``match_pos``.

    Columns in ``extra_keys`` are added to the deduplication key.
    """
    keys = ["match_seq_num", *extra_keys]
    value_cols = [
        name for name in records.columns if name not in (*FEED_POSITION_COLUMNS, *keys)
    ]
    first = F.min(F.struct(*FEED_POSITION_COLUMNS, *value_cols)).alias("first")
    return (
        records.groupBy(*keys)
        .agg(first)
        .select(*keys, "first.*")
        .select(*records.columns)
    )


def mark_first_copies(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a ``first_copy`` flag to flattened matches, using the listings of the same pages.

    The join key is the feed position, which is unique even for heavily duplicated matches.
    """
    first_copies = once_per_seq(explode_page_listings(listings))
    flags = first_copies.select(*FEED_POSITION_COLUMNS, F.lit(True).alias("first_copy"))
    flagged = records.join(flags, list(FEED_POSITION_COLUMNS), "left").fillna(
        {"first_copy": False}
    )
    return flagged.select(
        *FEED_POSITION_COLUMNS, "match_seq_num", "match_id", "first_copy", "line_text"
    )


def bad_pages(listings: DataFrame) -> DataFrame:
    """Return pages with a ``bad_status`` or an ``unreadable`` match list."""
    return listings.select(
        "page_id",
        "start_seq",
        "http_status",
        _has_bad_status().alias("bad_status"),
        F.col("matches").isNull().alias("unreadable"),
    ).filter(F.col("bad_status") | F.col("unreadable"))


def find_pagination_gaps(pages: DataFrame) -> DataFrame:
    """Find pagination gaps and the sequence numbers to resume fetching from.

    Each request starts one above the previous page's highest sequence number. A gap occurs after a
    number that is the highest on every page containing it and has no non-empty next page. Skipped
    numbers within a page are normal and are not reported.
    """

    def make_event(kind: Column, seq_num: Column) -> Column:
        return F.struct(kind.alias("kind"), seq_num.alias("number"))

    seq_nums, kind = F.col("numbers"), F.col("kind")
    page_seq_nums = page_listings(pages).select(
        "start_seq",
        F.coalesce("matches.match_seq_num", F.array()).alias("numbers"),
        F.array_max("matches.match_seq_num").alias("highest"),
    )
    match_events = F.transform(
        seq_nums,
        lambda n: make_event(
            F.when(n == F.col("highest"), "last").otherwise("passed"), n
        ),
    )
    outcome = F.when(F.col("highest").isNull(), "failed").otherwise("passed")
    request_event = make_event(outcome, F.try_subtract("start_seq", F.lit(1)))
    page_ends = materialize(
        page_seq_nums.select(F.inline(F.array_append(match_events, request_event)))
        .groupBy("number")
        .agg(
            *[
                F.count_if(kind == name).alias(name)
                for name in ("last", "passed", "failed")
            ]
        )
        .filter(F.col("last") > 0),
        "page-ends",
    )
    max_seq_num = page_ends.agg(F.max("number")).scalar()
    return page_ends.filter(F.col("passed") == 0).select(
        F.try_add("number", F.lit(1)).alias("resume_seq"),
        F.col("failed").alias("failed_requests"),
        (F.col("number") == max_seq_num).alias("end_of_history"),
    )


def compute_request_stats(pages: DataFrame) -> DataFrame:
    """Compute request counts, outcomes and the mean interval between requests per landing date."""
    match_count = F.array_size(F.array_compact("matches.match_seq_num"))
    elapsed = times.epoch_seconds(F.max("fetched_at")) - times.epoch_seconds(
        F.min("fetched_at")
    )
    return (
        page_listings(pages)
        .withColumn("listed", match_count)
        .groupBy(F.col("fetched_at").cast("date").alias("landing_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(_has_bad_status()).alias("bad_status_pages"),
            F.count_if(F.col("listed").isNull()).alias("unreadable_pages"),
            F.count_if(F.col("listed") == 0).alias("empty_pages"),
            total("listed").alias("matches"),
            F.try_divide(elapsed, F.count("*") - 1).alias("mean_seconds_apart"),
        )
    )


def find_conflicting_duplicates(pages: DataFrame) -> DataFrame:
    """Find sequence numbers with multiple ``versions``, ignoring whitespace and key order.

    The archive keeps only the first copy, so these are the matches where that choice matters.
    """
    canonical_json = F.coalesce(F.to_json(F.try_parse_json("line_text")), "line_text")
    return (
        flatten_match_pages(pages)
        .groupBy("match_seq_num")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.xxhash64(canonical_json)).alias("versions"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
        .filter(F.col("versions") > 1)
    )
