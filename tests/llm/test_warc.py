"""Test WARC round trips and recovery of intact records from corrupt files, on synthetic data."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fivestack.llm import warc
from fivestack.llm.kernels import warc_records
from fivestack.llm.kernels.tape import StreamBuffer
from fivestack.session import scoped_settings
from tests.compare import collect_tuples
from tests.llm.corpus import create_df, prose

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(record_id: int, block: bytes | None = None) -> bytes:
    """Build a record as other tools write it: WARC 1.0, a folded header, a base32 SHA-1 digest."""
    block = prose(random.Random(record_id), 20).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n  <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def salvage(data: bytes, piece_bytes: int = 997):
    chunks = (
        data[offset : offset + piece_bytes]
        for offset in range(0, len(data), piece_bytes)
    )
    return warc_records.recover_records(StreamBuffer(chunks, len(data)))


def summarize_spans(data: bytes) -> list:
    return [
        span.get("damage") or int(span["record_id"][10:-1]) for span in salvage(data)
    ]


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    shared = "é" * 50
    small = "x" * 99
    nested = make_warc_record(1).decode() + "\0\x1f"
    rows = [
        (7, "http://a/", shared),
        (3, "http://b/ \r\nX: y", shared),
        (None, None, shared),
    ]
    rows += [
        (1, "", small),
        (2, "u", small),
        (4, "u", None),
        (5, "u", nested),
        (5, "u", nested),
    ]
    pages = create_df(
        spark, f"{PAGES_SCHEMA}, digest INT", [(*row, 1) for row in rows], partitions=1
    )
    warc.write_archives(pages, str(tmp_path / "a"), archive_bytes=1000)
    records, gaps = warc.recover_archives(
        spark, str(tmp_path / "a"), str(tmp_path / "b")
    )
    actual = warc.resolve_revisits(records).select(
        "page_id", "url", "record_type", "refers_to", "payload"
    )
    assert gaps.count() == 0
    assert Counter(collect_tuples(actual)) == {
        (7, "http://a/", "revisit", 3, shared.encode()): 1,
        (3, "http://b/%20%0D%0AX:%20y", "response", None, shared.encode()): 1,
        (None, "about:blank", "revisit", 3, shared.encode()): 1,
        (1, "about:blank", "response", None, small.encode()): 1,
        (2, "u", "response", None, small.encode()): 1,
        (4, "u", "response", None, b""): 1,
        (5, "u", "response", None, nested.encode()): 2,
    }
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("a/*/*.warc.gz")
    ]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert b"".join(contents).count(shared.encode()) == 1
    orphans = warc.resolve_revisits(records.filter("record_type = 'revisit'"))
    assert collect_tuples(orphans.select("payload", "refers_to")) == [(None, None)] * 2


def test_record_over_16_mb_round_trips(spark, tmp_path):
    pages = spark.sql(
        "SELECT 1L AS page_id, 'u' AS url, repeat('long ', 3500000) AS html"
    )
    warc.write_archives(pages, str(tmp_path / "a"))
    actual = warc.scan_archives(spark, str(tmp_path / "a")).select(
        "record_type", F.length("payload")
    )
    assert collect_tuples(actual) == [("response", 17_500_000)]


def test_empty_input_writes_no_records_and_existing_path_is_rejected(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "a"))
    assert warc.scan_archives(spark, str(tmp_path / "a")).count() == 0
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "a"))


def test_duplicate_payloads_do_not_skew_partitions(spark):
    pages = create_df(spark, PAGES_SCHEMA, [(n, "u", "same " * 30) for n in range(800)])
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, shuffle_conf):
        planned = warc.plan_records(pages).select(
            F.spark_partition_id(), F.isnull("original")
        )
        partition_ids, is_response = zip(*collect_tuples(planned))
    assert max(Counter(partition_ids).values()) < 200 and sum(is_response) == 1


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"stray bytes WARC/1.0\r\n\x1f\x8b\x08 and false starts", "bad_header"),
        (make_warc_record(2)[:85], "bad_header"),
        (make_warc_record(2)[:-30], "bad_length"),
        (make_warc_record(2).replace(b"Length: ", b"Length: 9999"), "truncated"),
        (make_warc_record(2, b"right").replace(b"right", b"wrong"), "bad_digest"),
        (gzip.compress(make_warc_record(2))[:-8] + b"\0" * 8, "bad_member"),
        (gzip.compress(make_warc_record(2)[:-30]), "truncated"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_and_recovers_subsequent_records(damaged, reason):
    data = (
        make_warc_record(1)
        + damaged
        + make_warc_record(3)
        + gzip.compress(make_warc_record(4) + make_warc_record(5))
    )
    assert summarize_spans(data) == [1, reason, 3, 4, 5]
    gap = list(salvage(data))[1]
    assert (gap["offset"], gap["length"]) == (len(make_warc_record(1)), len(damaged))


@settings(deadline=None, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 500), st.binary(max_size=20))
def test_intact_records_are_recovered_and_spans_cover_file(
    compressed, offset_fraction, deleted_bytes, noise
):
    raw_records = [
        (
            gzip.compress(make_warc_record(n), mtime=0)
            if compressed
            else make_warc_record(n)
        )
        for n in range(6)
    ]
    original = b"".join(raw_records)
    offset = int(offset_fraction * len(original))
    data = original[:offset] + noise + original[offset + deleted_bytes :]
    spans = list(salvage(data))
    assert b"".join(data[span["offset"] :][: span["length"]] for span in spans) == data
    intact_ids = {
        f"<urn:test:{n}>" for n, record in enumerate(raw_records) if record in data
    }
    assert intact_ids <= {span.get("record_id") for span in spans}


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_single_member_gzip_yields_each_complete_record_once(level):
    raw_records = [make_warc_record(n) for n in range(300)]
    compressed = gzip.compress(b"".join(raw_records), level)
    data = compressed[: len(compressed) // 2]
    decompressed = zlib.decompressobj(31).decompress(data)
    *records, gap = salvage(data)
    expected = [
        f"<urn:test:{n}>"
        for n, record in enumerate(raw_records)
        if record in decompressed
    ]
    assert len(expected) > 100 and [span["record_id"] for span in records] == expected
    assert {(span["damage"], span["length"]) for span in records} == {("truncated", 0)}
    assert (gap["record_type"], gap["payload"]) == ("gap", data)


def test_recovers_only_digest_verified_records_from_corrupt_gzip_member():
    no_digest = make_warc_record(2).replace(b"WARC-Block-Digest", b"Other-Field")
    bad_digest = make_warc_record(3, b"right").replace(b"right", b"wrong")
    corrupt_member = (
        gzip.compress(
            make_warc_record(1) + no_digest + bad_digest + make_warc_record(4)
        )[:-8]
        + b"\0" * 8
    )
    actual = [
        (span.get("record_id"), span.get("damage"))
        for span in salvage(corrupt_member + make_warc_record(5))
    ]
    assert actual == [
        ("<urn:test:1>", "bad_member"),
        ("<urn:test:4>", "bad_member"),
        (None, "bad_member"),
        ("<urn:test:5>", None),
    ]


def test_memory_is_bounded_for_large_gzip_member():
    data = gzip.compress(
        b"".join(make_warc_record(n, b"%06d" % n * 20_000) for n in range(600)), 1
    )
    tracemalloc.start()
    try:
        record_ids = summarize_spans(data)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_ids == list(range(600)) and peak < 600 * 120_000 / 3


def test_memory_is_bounded_for_large_file_with_long_gap_and_bad_content_length():
    raw_records = b"".join(
        make_warc_record(n, b"%06d" % n * 20_000) for n in range(200)
    )
    bad_length_record = make_warc_record(0).replace(b"Length: ", b"Length: 99999999")
    data = bad_length_record + raw_records + bytes(30_000_000) + raw_records
    record_ids, offset = [], 0
    tracemalloc.start()
    try:
        for span in salvage(data, piece_bytes=2**16):
            assert span["offset"] == offset
            offset += span["length"]
            record_ids += [int(span["record_id"][10:-1])] if "record_id" in span else []
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        record_ids == 2 * list(range(200))
        and offset == len(data)
        and peak < len(data) / 4
    )


@pytest.mark.parametrize("length", range(4084, 4112))
def test_finds_record_start_across_search_window_boundaries(length):
    junk = b"?" * length
    data = junk + make_warc_record(1) + junk + gzip.compress(make_warc_record(2))
    assert summarize_spans(data) == ["bad_header", 1, "bad_header", 2]


def test_parses_long_headers():
    for length in [*range(3880, 4100), 300_000]:
        field = b"Note: " + b"x" * length + b"\r\nWARC-Date"
        assert summarize_spans(make_warc_record(1).replace(b"WARC-Date", field)) == [1]


def test_gap_log_includes_file_offset_and_payload(spark, tmp_path):
    intact = gzip.compress(make_warc_record(1))
    truncated = gzip.compress(make_warc_record(2))[:50]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.warc.gz").write_bytes(intact + truncated)
    (tmp_path / "in" / "plain.warc").write_bytes(make_warc_record(3))
    records, gaps = warc.recover_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    ((archive, *gap),) = collect_tuples(gaps)
    assert archive.endswith("cut.warc.gz") and gap == [
        len(intact),
        50,
        "truncated",
        truncated,
    ]
    assert records.count() == 2
