"""Sequence ranges to archive, and the persisted worklist that tracks their progress across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack import schema
from fivestack.functions.strict_json import parse_strict_value
from fivestack.sources.keyed_table import KeyedTable
from fivestack.sources.tables import SEQ_RANGES

RANGE_COLUMNS = ("range_ord", "start_seq", "limit_seq")


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(range_ord, start_seq, limit_seq)`` from a table or a hand-written ``.json`` file.

    The file lists half-open ranges in processing order: ``{"ranges": [[0, 1000], [3000, 4000]]}``.
    """
    if not path.endswith(".json"):
        return SEQ_RANGES.read(spark, path)
    document = parse_strict_value(F.col("value"), "STRUCT<ranges ARRAY<ARRAY<BIGINT>>>")
    parsed_df = spark.read.text(path, wholetext=True).select(
        document["ranges"].alias("ranges")
    )
    is_valid = F.forall(
        "ranges", lambda pair: (F.size(pair) == 2) & ~F.exists(pair, F.isnull)
    )
    if parsed_df.filter(is_valid).count() != 1:
        raise ValueError(f'{path} must hold {{"ranges": [[start, limit], ...]}}')
    return parsed_df.select(F.posexplode("ranges").alias("place", "pair")).select(
        F.col("place").cast("long").alias("range_ord"),
        F.get("pair", 0).alias("start_seq"),
        F.get("pair", 1).alias("limit_seq"),
    )


def _get_worklist_table(spark: SparkSession, path: str) -> KeyedTable:
    schema_ddl = f"{schema.SEQ_RANGES_SCHEMA}, finished_in_run INT, matches BIGINT"
    return KeyedTable(spark, path, schema_ddl, ["range_ord"])


def save_worklist(ranges: DataFrame, path: str) -> KeyedTable:
    """Save ``ranges``, ordered and marked unfinished, as the next archiving run's worklist."""
    worklist = _get_worklist_table(ranges.sparkSession, path)
    initial_state = {
        "finished_in_run": F.lit(None).cast("int"),
        "matches": F.lit(0).cast("long"),
    }
    worklist.replace(
        ranges.select(*RANGE_COLUMNS).withColumns(initial_state).orderBy("range_ord")
    )
    return worklist


def open_worklist(spark: SparkSession, path: str) -> KeyedTable:
    """Open the saved worklist. Raise if it is missing or corrupt rather than treat it as empty."""
    worklist = _get_worklist_table(spark, path)
    if not worklist.version():
        raise FileNotFoundError(f"no saved worklist at {path}")
    has_nulls = F.exists(F.array(*RANGE_COLUMNS), F.isnull)
    if not worklist.read().filter(has_nulls).isEmpty():
        raise ValueError(
            f"the worklist at {path} holds ranges without a place or bounds"
        )
    return worklist
