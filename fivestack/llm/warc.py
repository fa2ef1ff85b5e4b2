"""Write pages to WARC archives and read archives back, tolerating corruption.

All I/O uses Spark's own writer and reader, so it works on any file system that Spark supports,
and output from failed tasks is never committed.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fivestack.llm.frames import map_batches
from fivestack.llm.kernels import warc_records
from fivestack.llm.kernels.warc_records import GAP
from fivestack.llm.raw_files import read_file_chunks, reassemble_files
from fivestack.sources import files
from fivestack.sources.scratch import materialize
from fivestack.sources.tables import write_table

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**26

_SALTS = 4096


def _record_id(*key_cols: Column) -> Column:
    """Build a name-based UUID, so a page's record id is deterministic across task retries."""
    hex_digest = F.md5(F.concat_ws("\n", *key_cols))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build each page's record fields; for a revisit, ``original`` is the response it refers to.

    Originals are selected by digest, so payloads are shuffled only once, in the join. The join key
    is salted by id to avoid skew when many pages share a payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
        F.pmod(F.xxhash64("page_id", "url"), _SALTS).alias("salt"),
    ).withColumn(
        "record_id", _record_id(F.col("page_id"), F.col("digest"), F.col("url"))
    )
    originals = (
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest", "salt")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "record_id", "url")).alias(
                "original"
            )
        )
        .withColumn("original", F.min("original").over(Window.partitionBy("digest")))
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return (
        records.join(originals, ["digest", "salt"], "left")
        .withColumn(
            "original",
            F.when(is_revisit, F.struct("original.record_id", "original.url")),
        )
        .drop("salt")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one gzip member per row of ``pages (page_id, url, html)`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the rest as revisits of it. Files roll over at about ``archive_bytes``.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and spaces and control characters in urls are percent-encoded. Null ids sort
    last. Ties on id and payload are broken by record id; rows identical in all three columns
    produce identical records. Other columns are ignored. Empty input produces no archives.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    build = partial(warc_records.build_members, date=date, archive_bytes=archive_bytes)
    members = plan_records(pages, min_revisit_bytes).transform(
        map_batches, build, from_arrow_schema(warc_records.MEMBER_SCHEMA)
    )
    writer = members.select(
        "segment", F.col("member").cast("string")
    ).write.partitionBy("segment")
    writer.mode("errorifexists").text(
        path, compression="none", lineSep=warc_records.MEMBER_END
    )
    files.change_suffix(pages.sparkSession, path, ".txt", ".warc.gz")


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records and gaps of every ``.warc`` and ``.warc.gz`` file at or below ``path``.

    Records and gaps together cover each file, so no data is silently dropped. A record must pass
    gzip member, header, length and digest validation. A gap is a corrupt byte range: it has
    ``record_type`` "gap", the first failed check in ``damage``, and the quarantined bytes in
    ``payload``. A revisit's payload is null.

    A gzip member can contain multiple records, e.g. with whole-file compression. If it fails
    validation, records that match their own digests are still returned, with ``damage`` set as a
    warning.

    Files are streamed, so they can be of any size. A task buffers one record at a time, at the
    length declared in its header, plus the enclosing compressed gzip member. A leading byte order
    mark is skipped and excluded from offsets.
    """
    uncompressed = read_file_chunks(spark, path, ".warc", separator="WARC/")
    # Any two-byte separator occurs about once per 64 KB of compressed data.
    compressed = read_file_chunks(spark, path, ".warc.gz", separator="\r\n")
    return map_batches(
        uncompressed.union(compressed),
        lambda batches: warc_records.recover_files(reassemble_files(batches)),
        from_arrow_schema(warc_records.SPAN_SCHEMA),
    )


def recover_archives(
    spark: SparkSession, path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new table and return the recovered records and quarantined gaps."""
    spans = scan_archives(spark, path).withColumn(
        "quarantined", F.col("record_type") == GAP
    )
    table = write_table(spans, output, ["quarantined"])
    gaps = table.where("quarantined").select(
        "archive", "offset", "length", "damage", "payload"
    )
    return table.where(~F.col("quarantined")).drop("quarantined"), gaps


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its response, whose page id is ``refers_to``.

    The columns stay null if the response is missing. Non-revisit records join on their own id to
    avoid null-key skew, and adaptive query execution handles skew from heavily revisited responses.
    """
    referenced_ids = records.select(F.col("refers_to_id").alias("record_id")).distinct()
    responses = records.join(referenced_ids, "record_id", "left_semi")
    responses = responses.select("record_id", "page_id", *inherited_cols).distinct()
    responses = materialize(responses, "responses")
    is_revisit = F.col("own.refers_to_id").isNotNull()
    join_key = F.coalesce("own.refers_to_id", "own.record_id")

    def resolve_column(name: str) -> Column:
        record_col = F.col(f"own.`{name}`")
        response_col = F.col(f"response.`{name}`")
        return (
            F.coalesce(record_col, response_col).alias(name)
            if name in inherited_cols
            else record_col
        )

    return (
        records.alias("own")
        .join(
            responses.alias("response"), join_key == F.col("response.record_id"), "left"
        )
        .select(
            *map(resolve_column, records.drop("refers_to").columns),
            F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        )
    )
