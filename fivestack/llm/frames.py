"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fivestack.llm.kernels.ragged import slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def _limit_task_memory(
    spark: SparkSession, task: Callable[[Iterator], Iterator]
) -> Callable:
    """Limit an Arrow task's off-heap memory so it can run on a small executor with a full heap.

    Spark's default batches hold tens of megabytes of text, copied several times off-heap, so the
    batch size is lowered unless the session already sets it. Python workers are reused across
    tasks, so the wrapper also releases unused Arrow memory when the task finishes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def run_and_release(batches: Iterator) -> Iterator:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run_and_release


def map_batches(
    rows: DataFrame, kernel: Callable, columns: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, for wide rows or memory-intensive kernels."""
    return rows.mapInArrow(_limit_task_memory(rows.sparkSession, kernel), columns)


def with_kernel_columns(
    rows: DataFrame, kernel: Callable[[pa.Array], list], input_col: Column, columns: str
) -> DataFrame:
    """Add the ``columns`` (DDL) that ``kernel`` computes from ``input_col``, without a shuffle.

    The kernel receives about a megabyte at a time and returns one array per column. Only
    ``input_col`` is sent to Python, and a downstream filter does not re-evaluate the kernel.
    Existing columns with the output names are replaced.
    """
    output_schema = StructType.fromDDL(columns)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch):
                yield pa.StructArray.from_arrays(kernel(values), output_names)

    task = _limit_task_memory(rows.sparkSession, process_batches)

    @F.arrow_udf(output_schema)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return task(batches)

    passthrough_cols = [
        _quote_identifier(name) for name in rows.drop(*output_names).columns
    ]
    return rows.select(*passthrough_cols, F.inline(F.array(run_kernel(input_col))))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sanitized_text(column: str = "text") -> Column:
    """Cast a column to string, converting null to an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count, so it is intended for materialized tables with narrow rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
