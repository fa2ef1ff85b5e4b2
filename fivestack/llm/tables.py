"""Load corpus tables from a dataset directory and define the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def load(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a dataset directory without enforcing a schema."""
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, the 20% of ids reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training rows: those with a non-null id outside the holdout fold."""
    return df.filter(~is_held_out())
