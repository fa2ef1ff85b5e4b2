"""Read and write reports as text files of ``key<TAB>value`` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_value_text(
    df: DataFrame, key: str, value: Column | str, path: str
) -> None:
    """Write one line per row to a new directory.

    Read in name order, the part files are globally sorted by the key's data type: numerically for
    numbers and bytewise for strings. Fails if the directory already exists.
    """
    lines_df = df.select(
        F.col(key).alias("key"), F.concat_ws("\t", key, value).alias("line")
    )
    lines_df.orderBy("key").select("line").write.mode("errorifexists").text(path)


def read_key_value_text(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a key-value report using a two-column DDL schema."""
    return spark.read.schema(schema_ddl).csv(path, sep="\t", quote="", mode="FAILFAST")
