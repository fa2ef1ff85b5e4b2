"""Playing styles: clusters of accounts with similar hero pick distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.models.features import hero_vectors
from fivestack.operators.accounts import hero_pools
from fivestack.sources.scratch import materialize

_ROUNDING_ERROR = 1e-12
_MAX_ITERATIONS = 10_000


def _with_distances(clustered: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each account's ``distance`` to its centroid; also return the non-empty cluster ids."""
    mean = vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    centroids = materialize(clustered.groupBy("cluster_id").agg(mean), "cluster-means")
    diffs = F.zip_with("shares", "mean", lambda share, centre: share - centre)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    distances = clustered.join(centroids, "cluster_id").withColumn("distance", distance)
    return distances, set(centroids.agg(F.collect_set("cluster_id")).first()[0])


def style_clusters(
    matches: DataFrame, num_clusters: int = 6, min_games: int = 10, num_runs: int = 3
) -> DataFrame:
    """Group accounts with at least ``min_games`` games into ``num_clusters`` k-means clusters.

    An account's features are each hero's share of its games. K-means can converge to a poor local
    optimum, so it runs with ``num_runs`` seeds and the model with the lowest cost is used.
    """
    shares = F.transform("plays", lambda plays: plays / F.col("games"))
    pools = hero_pools(matches).filter(F.col("games") >= min_games)
    accounts = hero_vectors(pools.withColumn("weights", shares).drop("plays"))
    accounts = accounts.withColumn("shares", vector_to_array("features"))
    if accounts.isEmpty():
        clustered = accounts.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
        )
        models = [kmeans.setSeed(seed).fit(accounts) for seed in range(num_runs)]
        if any(model.summary.numIter >= _MAX_ITERATIONS for model in models):
            raise ArithmeticError("the playing styles did not converge")
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            accounts
        )
    distances, non_empty_ids = _with_distances(clustered)

    # K-means can leave a cluster empty. Reseed it with the account farthest from its centroid and
    # any accounts with identical features.
    for empty_id in sorted(set(range(num_clusters)) - non_empty_ids):
        farthest = distances.orderBy(F.desc("distance"), "account_id").first()
        if farthest is None or farthest["distance"] < _ROUNDING_ERROR:
            break
        reassigned_id = F.when(F.col("shares") == F.lit(farthest["shares"]), empty_id)
        clustered = clustered.withColumn(
            "cluster_id", reassigned_id.otherwise(F.col("cluster_id"))
        )
        distances, _ = _with_distances(clustered)
    return distances.select("account_id", "games", "cluster_id", "distance")
