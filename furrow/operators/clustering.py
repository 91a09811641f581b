"""Deterministic k-means over sparse profiles in long format."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators.columns import agg_exprs, create_literal_df
from furrow.operators.joins import broadcast_if_small
from furrow.operators.ordered import with_row_number
from furrow.workspace import materialize

_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 4
_MAX_ATTEMPTS = 10
# Centroids have converged once they move less than this fraction of sqrt(total profile variance).
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_profiles(entries: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Assign owners to `k` non-empty clusters, capped at the number of distinct profiles.

    `entries` has one row of `owner`, `feature` and `value` per non-zero value. The result has
    `owner`, `n_features`, `cluster` and the `distance` to the cluster centroid. All features are
    used in the fit. Centroids are dense, so each task holds `k` values per distinct feature.
    """
    entries = materialize(entries)
    feature_rarity = entries.groupBy("feature").agg(F.expr("-count(*) AS rarity"))
    feature_index = materialize(
        with_row_number(feature_rarity, "at", ["rarity", "feature"])
    )
    num_features = feature_index.count()
    if num_features == 0:
        owner_type = dict(entries.dtypes)["owner"]
        schema = f"owner {owner_type}, n_features INT, cluster INT, distance DOUBLE"
        return create_literal_df(entries.sparkSession, [], schema)

    profiles = materialize(
        entries.join(broadcast_if_small(feature_index), "feature")
        .groupBy("owner")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(at - 1) AS at, value))) AS profile"
            )
        )
    )
    model = _fit(profiles, num_features, k, seed)
    assignments = model.transform(
        profiles.withColumn("features", _to_sparse_vector(num_features))
    )
    return _with_distances(
        materialize(assignments.select("owner", "profile", "cluster"))
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert `profile` to a sparse ML vector. Only the JSON reader can do this without a UDF."""
    fields = f"struct(0 AS type, {size} AS size, profile.at AS indices, profile.value AS values)"
    vector_json = F.to_json(F.expr(f"struct({fields} AS vector)"))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit(profiles: DataFrame, num_features: int, k: int, seed: int) -> KMeansModel:
    """Fit k-means on the distinct profiles, weighted by frequency.

    Initialization depends on partitioning and row order, so both are derived from the owner keys.
    Profile values are unsuitable for this: a change in the last digit would reorder everything.
    """
    num_partitions = max(_MIN_TASKS, profiles.count() // _PROFILES_PER_TASK)
    train_df = materialize(
        profiles.groupBy("profile")
        .agg(*agg_exprs(count="count(*)", first_owner="min(owner)"))
        .repartition(num_partitions, "first_owner")
        .sortWithinPartitions("first_owner")
        .select(_to_sparse_vector(num_features).alias("features"), "count")
    )
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster", maxIter=100, solver="row"
    )
    variances = train_df.select(Summarizer.variance(F.col("features"))).first()[0]
    kmeans.setTol(_CONVERGENCE_TOLERANCE * float(variances.norm(1)) ** 0.5)
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt * k).fit(train_df)
        )
        sizes = model.summary.clusterSizes
        if sum(size > 0 for size in sizes) == min(k, sum(sizes)):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    entries = assignments.selectExpr("owner", "cluster", "inline(profile)")
    centroids = materialize(
        entries.groupBy("cluster", "at")
        .agg(F.sum("value").alias("total"))
        .join(F.broadcast(assignments.groupBy("cluster").count()), "cluster")
        .selectExpr("cluster", "at", "total / count AS centre")
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.expr("sum(centre * centre) AS norm")
    )
    # Each absent feature contributes its squared centroid value, which `norm` already includes.
    squared_distance = "max(norm) + sum(value * (value - 2 * centre))"
    return (
        entries.join(broadcast_if_small(centroids), ["cluster", "at"])
        .join(F.broadcast(squared_norms), "cluster")
        .groupBy("owner")
        .agg(
            *agg_exprs(
                n_features="int(count(*))",
                cluster="max(cluster)",
                distance=f"round(sqrt(greatest(round({squared_distance}, 14), 0)), 10)",
            )
        )
    )
