"""Hero similarity and per-player recommendations using item-based collaborative filtering."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fivestack.models import hero_matrix
from fivestack.operators.accounts import hero_pools
from fivestack.operators.matches import keep_started_before
from fivestack.operators.ranking import top_n_per_group
from fivestack.schema import NO_HERO
from fivestack.sources.scratch import materialize

# Small enough that popularity only breaks ties between heroes with the same model score.
_POPULARITY_WEIGHT = 1e-9


def similar_heroes(matches: DataFrame, count: int = 5) -> DataFrame:
    """Return each hero's ``count`` most similar heroes by Jaccard index of their player sets."""
    pools = materialize(hero_pools(matches).select("heroes"), "hero-pools")
    overlaps = hero_matrix.pair_products(hero_matrix.with_equal_weights(pools))
    shared = F.col("product")
    is_self_pair = F.col("hero_id") == F.col("partner_id")
    hero_players, partner_players = (
        F.max(F.when(is_self_pair, shared)).over(Window.partitionBy(id_col))
        for id_col in ("hero_id", "partner_id")
    )
    similarities = overlaps.withColumn(
        "similarity", shared / (hero_players + partner_players - shared)
    ).filter(~is_self_pair)
    order = [F.desc("similarity"), "partner_id"]
    return top_n_per_group(
        similarities, ["hero_id"], order, count, "similarity_rank"
    ).select(
        "hero_id",
        "similarity_rank",
        F.col("partner_id").alias("similar_hero_id"),
        shared.cast("long").alias("shared_accounts"),
        "similarity",
    )


def _item_similarity_weights(products: DataFrame, exponent: float) -> DataFrame:
    """Weight hero pairs by the cosine similarity of their player vectors, raised to ``exponent``.

    The exponent lets a few very similar heroes outweigh many weakly related ones (Aiolli, 2013).
    """
    is_self_pair = F.col("hero_id") == F.col("partner_id")
    squared_norms = materialize(
        products.filter(is_self_pair).drop("hero_id"), "audience-sizes"
    )
    cosine = F.col("product") / F.sqrt(F.col("own") * F.col("theirs"))
    affinities = (
        products.filter(~is_self_pair)
        .join(squared_norms.toDF("hero_id", "own"), "hero_id")
        .join(squared_norms.toDF("partner_id", "theirs"), "partner_id")
        .select("hero_id", "partner_id", F.pow(cosine, exponent).alias("taste"))
    )
    popularity = F.log1p("product") * _POPULARITY_WEIGHT
    return affinities.union(
        squared_norms.select(F.lit(NO_HERO), "partner_id", popularity)
    )


def recommend_heroes(
    matches: DataFrame,
    cutoff: datetime,
    count: int = 5,
    min_games: int = 5,
    exponent: float = 3.0,
) -> DataFrame:
    """Recommend unplayed heroes to accounts with at least ``min_games`` games before ``cutoff``."""
    pools = hero_pools(keep_started_before(matches, cutoff))
    pools = materialize(
        pools.withColumn("weights", F.transform("plays", F.log1p)), "hero-pools"
    )
    affinities = _item_similarity_weights(
        materialize(hero_matrix.pair_products(pools), "products"), exponent
    )
    active_accounts = pools.filter(F.col("games") >= min_games).select(
        "account_id", "heroes", "weights"
    )
    recommendations = hero_matrix.best_partners(
        active_accounts, "account_id", affinities, lambda s: s["taste"], count
    )
    picks = F.posexplode("picks.partner_id").alias("pick_rank", "hero_id")
    return recommendations.select("account_id", picks).withColumn(
        "pick_rank", F.col("pick_rank") + 1
    )
