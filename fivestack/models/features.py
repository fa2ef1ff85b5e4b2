"""Encode sets of heroes as sparse feature vectors for Spark ML."""

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fivestack.models.hero_matrix import MAX_DENSE_HEROES, collect_catalog_if_small
from fivestack.sources.scratch import materialize, new_scratch_path

_SPARSE_VECTOR_TYPE = 0


def _with_hero_indices(df: DataFrame, max_dense: int) -> tuple[DataFrame, int]:
    """Return ``df`` with its heroes' feature indices in ``places``, and the distinct hero count.

    Small hero catalogs use a per-row array lookup; large ones use a join.
    """
    hero_ids = df.select(F.explode("heroes").alias("hero_id"))
    if (catalog := collect_catalog_if_small(hero_ids, max_dense)) is not None:
        indices = F.transform(
            "heroes", lambda hero: F.array_position(F.lit(catalog), hero) - 1
        )
        return df.withColumn("places", indices), len(catalog)
    hero_index = F.row_number().over(Window.orderBy("hero_id")) - 1
    lookup = materialize(
        hero_ids.distinct().withColumn("place", hero_index), "hero-places"
    )
    df = materialize(
        df.withColumn("row", F.monotonically_increasing_id()), "numbered-rows"
    )
    entries = df.select("row", F.explode("heroes").alias("hero_id")).join(
        lookup, "hero_id"
    )
    index_lists = entries.groupBy("row").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    indexed_df = df.join(index_lists, "row", "left")
    return (
        indexed_df.withColumn("places", F.coalesce("places", F.array())),
        lookup.count(),
    )


def hero_vectors(df: DataFrame, max_dense: int = MAX_DENSE_HEROES) -> DataFrame:
    """Replace sorted ``heroes`` and their ``weights`` with sparse ``features``, indexed by hero.

    The vectors are written to Parquet as ``VectorUDT``'s underlying struct and read back as
    vectors, which avoids a per-row UDF call in this or any later pass.
    """
    spark = df.sparkSession
    df = materialize(df, "hero-rows")
    indexed_df, hero_count = _with_hero_indices(df, max_dense)
    udt_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE), F.lit(hero_count + 1), "places", "weights"
    )
    vectors = indexed_df.withColumn(
        "features", udt_struct.cast(VectorUDT.sqlType().toNullable())
    )

    base_schema = df.drop("heroes", "weights").schema
    path = new_scratch_path(spark, "hero-vectors")
    vectors.select(*base_schema.names, "features").write.parquet(path)
    schema = StructType([*base_schema, StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def dot(features_col: str, coefficients: np.ndarray) -> Column:
    """Return the dot product of a ``hero_vectors`` column with one coefficient per feature."""
    vector = F.unwrap_udt(features_col)
    coefs = F.lit(coefficients)
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda i, value: coefs[i] * value
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
