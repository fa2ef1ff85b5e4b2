"""Serialisation of WARC 1.1 records (ISO 28500) and recovery from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa

from fivestack.llm.kernels.tape import StreamBuffer

# Spark's text writer appends this separator to every row, so members omit their final byte.
MEMBER_END = "\0"
GAP = "gap"
MEMBER_SCHEMA = pa.schema([("segment", pa.int64()), ("member", pa.binary())])
SPAN_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("damage", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload", pa.binary()),
    ]
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_UNFINISHED_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+[^\r\n]*\r?"
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_STEP_BYTES = 2**12
_VERSION_LINE_BYTES = 10
_WINDOW_BYTES = 2**22


class CorruptRecordError(Exception):
    """Raised when validation fails. The message is the reason recorded in the gap log."""


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    batch_rows, batch_bytes = [], 0
    for row in rows:
        batch_rows.append(row)
        batch_bytes += 256 + len(row[binary_col] or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch_rows, schema)
            batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _format_target_uri(url: str | None) -> str:
    return (
        _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def build_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record without payload if ``original`` is set."""
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (page["payload_bytes"], b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def _compress_unterminated_member(record: bytes) -> bytes:
    """Compress a record as a gzip member and drop the trailing zero byte.

    The last byte is the high byte of the uncompressed size, so it is zero below 16 MB. If it is
    nonzero, an empty member is appended first.
    """
    member = zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)
    if member[-1] != ord(MEMBER_END):
        member += zlib.compress(b"", wbits=_GZIP_WBITS)
    return member[:-1]


def build_members(
    batches: Iterable[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build one gzip member per page, tagged with the index of its output file within the task."""

    def iter_members() -> Iterator[dict]:
        bytes_written = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for page in batch.slice(start, 256).to_pylist():
                    member = _compress_unterminated_member(build_record(page, date))
                    yield {"segment": bytes_written // archive_bytes, "member": member}
                    bytes_written += len(member)

    return _to_record_batches(iter_members(), MEMBER_SCHEMA, "member")


def _inflate(stream: StreamBuffer, start: int) -> Iterator[tuple[bytes, int]]:
    """Decompress the gzip member at ``start``, yielding each chunk and the stream offset reached.

    On corruption, the preceding data is yielded before ``CorruptRecordError`` is raised.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    position = start
    while not decompressor.eof:
        chunk = stream.read(position, _STEP_BYTES)
        if not chunk:
            raise CorruptRecordError("truncated")
        snapshot = decompressor.copy()
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            # A failed call returns no output, so replay the chunk byte by byte up to the error.
            with suppress(zlib.error):
                for i in range(len(chunk)):
                    yield snapshot.decompress(chunk[i : i + 1]), position + i + 1
            raise CorruptRecordError("bad_member") from error
        position += len(chunk)
        yield decompressed, position - len(decompressor.unused_data)


def _check_digest(content: bytes, digest_header: str) -> bool:
    """Verify the content's digest, raising ``CorruptRecordError`` on a mismatch.

    Return True if it matches, or False if the header is empty or its algorithm is unsupported.
    """
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex():
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise CorruptRecordError("bad_digest")
    return True


def _parse_long(text: str) -> int | None:
    is_long = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None


def _read_header(stream: StreamBuffer, start: int) -> re.Match:
    """Match the header at ``start``, reading ahead only while the data is a valid header prefix."""
    length = _STEP_BYTES
    while not (header := _HEADER.match(lookahead := stream.read(start, length))):
        if len(lookahead) < length or not _UNFINISHED_HEADER.fullmatch(lookahead):
            raise CorruptRecordError("bad_header")
        length *= 2
    return header


def _parse_record(stream: StreamBuffer, start: int) -> tuple[dict, int]:
    """Parse and validate the uncompressed record at ``start``, returning it and its end offset."""
    header = _read_header(stream, start)
    lines = _HEADER_CONTINUATION.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    names = [line.partition(":")[0].lower() for line in lines]
    fields = {
        name: line.partition(":")[2].strip(" \t") for name, line in zip(names, lines)
    }
    length = _parse_long(fields.get("content-length", ""))
    if (
        length is None
        or length < 0
        or any(names.count(name) != 1 for name in _REQUIRED_HEADERS)
    ):
        raise CorruptRecordError("bad_header")
    block_start = start + header.end()
    end = block_start + length + len(_BLANK_LINE)
    if not stream.reaches(end):
        raise CorruptRecordError("truncated")
    if stream.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("bad_length")
    payload = block = stream.read(block_start, length)
    is_verified = _check_digest(block, fields.get("warc-block-digest", ""))
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if fields["warc-type"] == "revisit":
        payload = None
    elif not is_verified:
        is_verified = _check_digest(payload, fields.get("warc-payload-digest", ""))
    record = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload": payload,
        "is_verified": is_verified,
    }
    return record, end


def _stream_member(stream: StreamBuffer, start: int) -> Iterator[dict]:
    """Stream the records and gaps from as much of a gzip member as can be decompressed."""

    def iter_chunks() -> Iterator[bytes]:
        with suppress(CorruptRecordError):
            yield from (chunk for chunk, _ in _inflate(stream, start))

    return recover_records(StreamBuffer(iter_chunks()), in_member=True)


def _read_member(stream: StreamBuffer, start: int) -> tuple[Iterator[dict], int]:
    """Validate a gzip member and return its spans and end offset.

    A member too large to buffer is decompressed twice: once to validate and once to parse.
    """
    content, end = bytearray(), start
    for chunk, end in _inflate(stream, start):
        if len(content) < _WINDOW_BYTES:
            content += chunk
    if len(content) < _WINDOW_BYTES:
        return recover_records(StreamBuffer([content]), in_member=True), end
    return _stream_member(stream, start), end


def _recover_member_records(stream: StreamBuffer, start: int) -> Iterator[dict]:
    """Yield the digest-verified records of a corrupt member, if it contains multiple spans."""
    spans = _stream_member(stream, start)
    if len(first_spans := list(islice(spans, 2))) > 1:
        yield from (
            span for span in chain(first_spans, spans) if span.get("is_verified")
        )


def _find_resync_offset(stream: StreamBuffer, start: int) -> int:
    """Return the offset of the next gzip member or WARC version line.

    If the lookahead contains neither, advance by up to ``_STEP_BYTES``.
    """
    lookahead = stream.read(start, _STEP_BYTES + _VERSION_LINE_BYTES)
    match = _NEXT_START.search(lookahead)
    return start + (match.start() if match else min(len(lookahead), _STEP_BYTES))


def recover_records(stream: StreamBuffer, in_member: bool = False) -> Iterator[dict]:
    """Yield every valid record, and a gap for each unreadable byte range.

    After a validation failure, reading resumes at the next gzip member or version line. A range
    over 4 MB is logged as several adjacent gaps. Spans inside a member are reported with that
    member's offset and length. A corrupt member is part of a gap, so records recovered from it
    have length 0. They also carry its ``damage`` reason, because digests do not cover WARC headers.
    """
    position, gap_start, reason, recovered_ids = 0, 0, None, set()

    def build_gap() -> dict:
        gap = {"offset": gap_start, "length": position - gap_start}
        return gap | {
            "record_type": GAP,
            "damage": reason,
            "payload": stream.read(*gap.values()),
        }

    while stream.reaches(position + 1):
        if position - gap_start >= _WINDOW_BYTES:
            yield build_gap()
            gap_start = position
        stream.release(gap_start)
        is_member = (
            not in_member and stream.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        )
        try:
            if is_member:
                spans, end = _read_member(stream, position)
            else:
                record, end = _parse_record(stream, position)
                spans = [record]
        except CorruptRecordError as error:
            reason = reason or str(error)
            for record in (
                _recover_member_records(stream, position) if is_member else ()
            ):
                recovered_ids.add(record["record_id"])
                yield record | {"offset": position, "length": 0, "damage": str(error)}
            position = _find_resync_offset(stream, position + 1)
            continue
        # Skip duplicates: gzip stores incompressible data verbatim, so resyncing can find a record
        # that was already recovered from the corrupt member.
        if reason and not is_member and record["record_id"] in recovered_ids:
            position = end
            continue
        if position > gap_start:
            yield build_gap()
        for span in spans:
            yield span | {"offset": position, "length": end - position}
        position, gap_start, reason = end, end, None
    if position > gap_start:
        yield build_gap()


def recover_files(
    archives: Iterable[tuple[str, int, Iterable[bytes]]],
) -> Iterator[pa.RecordBatch]:
    """Read the records and gaps of each ``(path, size, content)`` archive as Arrow batches."""
    spans = (
        span | {"archive": path}
        for path, size, content in archives
        for span in recover_records(StreamBuffer(content, size))
    )
    return _to_record_batches(spans, SPAN_SCHEMA, "payload")
