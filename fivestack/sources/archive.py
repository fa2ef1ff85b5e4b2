"""Read and write the raw archive: one JSON match per line, in blocks named by sequence range.

A block is either a single file such as ``matches_0-1000000.gz`` or, as written here, a partition
``block=matches_0-1000000`` of gzip part files, so that a large block can be processed in parallel.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from fivestack.sources import files
from fivestack.sources.tables import (
    FILES_PER_BATCH,
    MATCH_LINES,
    empty_table,
    stream_files,
)

BLOCK_SIZE = 1_000_000
BOUNDS = ("start_seq", "limit_seq")
MIN_OVERSIZED_BYTES = 4 * 2**20

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_UNFINISHED = "unfinished"


def _is_parquet_table(spark: SparkSession, path: str, file_format: str | None) -> bool:
    if file_format not in (None, "text", "parquet"):
        raise ValueError(f"an archive is text or parquet, not {file_format}")
    if file_format:
        return file_format == "parquet"
    return path.rstrip("/").endswith(".parquet") or files.glob_exists(
        spark, f"{path}/*.parquet"
    )


def _block_name_column() -> Column:
    partition_value = F.regexp_extract("_metadata.file_path", "/block=([^/]+)/", 1)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.nullif(partition_value, F.lit("")), file_name).alias(
        "block_name"
    )


def _repartition_oversized_files(text: DataFrame) -> DataFrame:
    """Return ``(block_name, line_text)`` rows, rebalancing those from oversized gzip files.

    Gzip is not splittable, so one task decompresses each file, but parsing can run in parallel.
    Only a file well above the input size per core justifies the shuffle, so an archive without
    skew is never shuffled.
    """
    parallelism = text.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = max(
        MIN_OVERSIZED_BYTES, 2 * files.get_input_size_bytes(text) // parallelism
    )
    metadata = F.col("_metadata")
    is_oversized = metadata["file_name"].endswith(".gz") & (
        metadata["file_size"] > threshold_bytes
    )
    columns = [_block_name_column(), "line_text"]
    rebalanced_df = text.filter(is_oversized).select(columns).hint("rebalance")
    return text.filter(~is_oversized).select(columns).union(rebalanced_df)


def scan_match_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read an archive as ``(block_name, line_text)``.

    ``path`` is a file, directory or glob of plain or compressed "text", or a "parquet" table that
    already has both columns. If ``file_format`` is omitted, Parquet is inferred when the path or a
    file directly under it ends in ``.parquet``.
    """
    if _is_parquet_table(spark, path, file_format):
        return MATCH_LINES.read(spark, path)
    text = spark.read.schema("line_text STRING").options(**_TEXT_OPTIONS).text(path)
    return _repartition_oversized_files(text)


def stream_match_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str | None = None,
) -> DataFrame:
    """Stream archive blocks as they arrive, with the same schema as ``scan_match_lines``.

    Unfinished blocks are skipped because their lines arrive again when the block is overwritten.
    """
    if _is_parquet_table(spark, path, file_format):
        return MATCH_LINES.stream(spark, path, files_per_batch)
    reader = (
        spark.readStream.format("text")
        .schema("line_text STRING")
        .options(**_TEXT_OPTIONS)
    )
    lines_df = stream_files(reader, path, files_per_batch)
    finished_df = lines_df.filter(
        ~F.col("_metadata.file_name").startswith(f"{_UNFINISHED}-")
    )
    return finished_df.select(_block_name_column(), "line_text")


def write_range_blocks(
    lines_df: DataFrame,
    path: str,
    batch: int | None = None,
    wanted: DataFrame | None = None,
    finished: bool = True,
) -> None:
    """Write ``(start_seq, limit_seq, line_text)`` rows as one gzip block per range.

    Blocks that receive rows are overwritten. Ranges in ``wanted`` that have no rows are overwritten
    with an empty block, to distinguish "fetched and empty" from "never fetched". Other blocks are
    unchanged. If ``finished`` is false, the files get a prefix that streaming readers skip.

    If a ``batch`` ID is given, only that batch's subpartition of each block is overwritten, which
    makes appends idempotent. Do not mix batched and unbatched writes in one archive.

    Rebalancing writes a small block as one file and splits a large block across multiple tasks.
    """

    def build_writer(df: DataFrame) -> DataFrameWriter:
        batch_columns = {} if batch is None else {"batch": F.lit(batch)}
        return (
            df.withColumns(batch_columns)
            .write.partitionBy("block", *batch_columns)
            .mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression="gzip")
            .option("mapreduce.output.basename", "part" if finished else _UNFINISHED)
        )

    single_line = F.replace("line_text", F.lit("\n"), F.lit(" ")).alias("line_text")
    block = F.concat(F.lit("matches_"), F.concat_ws("-", *BOUNDS)).alias("block")
    output_df = lines_df.select(single_line, block).hint("rebalance", "block")
    if wanted is None:
        build_writer(output_df).text(path)
        return
    observation = Observation()
    build_writer(
        output_df.observe(observation, F.collect_set("block").alias("blocks"))
    ).text(path)
    empty_blocks_df = (
        wanted.select(block)
        .filter(~F.col("block").isin(observation.get["blocks"]))
        .distinct()
    )
    # The CSV writer produces an empty file from a row with a single null; the text writer cannot.
    placeholder_df = empty_blocks_df.withColumn("line_text", F.lit(None).cast("string"))
    build_writer(placeholder_df).option("extension", "txt").csv(path)


def read_range_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_range_blocks``. Filters on the bounds prune block partitions."""
    schema_ddl = "line_text STRING, block STRING"
    if files.glob_exists(spark, f"{path}/block=*"):
        blocks_df = spark.read.schema(schema_ddl).text(path, lineSep="\n")
    else:
        blocks_df = empty_table(spark, schema_ddl)
    bounds = [
        F.regexp_extract("block", r"_(-?\d+)-?(-?\d*)", group)
        .try_cast("long")
        .alias(name)
        for group, name in enumerate(BOUNDS, 1)
    ]
    return blocks_df.select(*bounds, "line_text")
