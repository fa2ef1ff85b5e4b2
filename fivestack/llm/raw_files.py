"""Stream raw file bytes into tasks from any file system that Spark supports.

Spark's binary source loads each file as a single value, which must fit in memory and cannot exceed
2 GB. The text source streams instead and accepts arbitrary bytes. Hadoop's pass-through codec
disables decompression and splitting, so a single task reads all of a file's lines in order.
"""

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file_chunks(
    spark: SparkSession, path: str, suffix: str, separator: str
) -> DataFrame:
    """Recursively read files ending in ``suffix`` from ``path``, split on ``separator``.

    The separator only affects chunk size. Pass the rows to ``reassemble_files`` without shuffling.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same setting, under the key used by Spark's shaded Hadoop client.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    lines = spark.read.options(**passthrough_options).text(
        path, lineSep=separator, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    return lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.lit(separator).cast("binary").alias("separator"),
        F.col("value").cast("binary").alias("piece"),
    )


def _restore_separators(
    path: str, size: int, separator: bytes, chunks: Iterable[bytes]
) -> Iterator[bytes]:
    """Yield chunks with separators restored, using the file size to detect a trailing separator."""
    prefix, remaining_bytes = b"", size
    for chunk in chunks:
        yield prefix + chunk
        prefix, remaining_bytes = separator, remaining_bytes - len(prefix) - len(chunk)
    possible_bom_lengths = (0, len(BOM_UTF8))
    if remaining_bytes - len(separator) in possible_bom_lengths:
        yield separator
    elif remaining_bytes not in possible_bom_lengths:
        raise OSError(f"read {size - remaining_bytes} of the {size} bytes of {path}")


def reassemble_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield ``(path, size, content)`` per file. Consume ``content`` fully before advancing.

    The text source strips a leading byte order mark and skips empty files.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (url, size, separator), file_rows in groupby(rows, lambda row: row[:-1]):
        path = unquote(url)
        yield path, size, _restore_separators(
            path, size, separator, (row[-1] for row in file_rows)
        )
