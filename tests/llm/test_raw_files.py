"""Test that files read in chunks are reassembled byte for byte, using synthetic contents."""

import hashlib
import random
from codecs import BOM_UTF8

import pyarrow as pa
import pytest

from fivestack.llm.raw_files import read_file_chunks, reassemble_files
from fivestack.session import scoped_settings
from tests.compare import collect_tuples


@pytest.mark.parametrize(
    "suffix, separator", [(".warc.gz", "\r\n"), (".warc", "WARC/")]
)
def test_files_are_not_decompressed_modified_or_split_across_tasks(
    spark, tmp_path, suffix, separator
):
    rng = random.Random(1)
    sep_bytes = separator.encode()
    fragments = [
        sep_bytes,
        sep_bytes[:-1],
        sep_bytes[1:],
        sep_bytes[:1],
        b"\xff",
        b"\0",
        b"\n",
    ]
    contents = {
        "noise": rng.randbytes(2_000_000),
        "near misses 100%+": b"".join(rng.choices(fragments, k=300_000)),
        "only": sep_bytes,
        "around": sep_bytes + sep_bytes + b"x" + sep_bytes + sep_bytes,
        "unfinished": b"x" + sep_bytes[:-1],
        "marked": BOM_UTF8 + b"x",
        "marked and ended": BOM_UTF8 + b"x" + sep_bytes,
    }
    for name, content in (contents | {"empty": b""}).items():
        (tmp_path / f"{name}{suffix}").write_bytes(content)
    (tmp_path / "other.txt").write_bytes(b"passed over")

    def compute_digests(batches):
        for path, _, content in reassemble_files(batches):
            digest = hashlib.sha256(b"".join(content)).hexdigest()
            yield pa.record_batch(
                {"name": [path.rpartition("/")[2]], "digest": [digest]}
            )

    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        chunks_df = read_file_chunks(spark, str(tmp_path), suffix, separator)
        actual = collect_tuples(
            chunks_df.mapInArrow(compute_digests, "name STRING, digest STRING")
        )
    assert sorted(actual) == sorted(
        (name + suffix, hashlib.sha256(content.removeprefix(BOM_UTF8)).hexdigest())
        for name, content in contents.items()
    )


def test_incomplete_file_raises_error():
    row = {
        "file_path": "file:/a",
        "file_size": 100,
        "separator": b"\r\n",
        "piece": b"little",
    }
    with pytest.raises(OSError, match="6 of the 100 bytes"):
        for _, _, content in reassemble_files([pa.RecordBatch.from_pylist([row])]):
            list(content)
