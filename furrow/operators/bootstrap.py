"""Confidence intervals for correlations using the Poisson cluster bootstrap."""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs
from furrow.operators.correlation import (
    SUM_EXPRS,
    compute_cluster_sums,
    correlation_from_sums,
)

# Pickle by value so that executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLUSTERS_PER_BLOCK = 512


def bootstrap_intervals(
    points: DataFrame,
    cluster_col: str,
    resamples: int = 2000,
    confidence: float = 0.95,
    min_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return `n`, `n_clusters`, Pearson's `r` and its interval (`r_low`, `r_high`) for each pair.

    Rows are never replicated. Each cluster is aggregated to six sums, from which a task computes
    the sums of all resamples by matrix multiplication. Weights depend only on the cluster key and
    the seed, so they are deterministic across partitionings and retries. `points` is read twice.
    """
    pair_stats, cluster_sums = compute_cluster_sums(points, cluster_col)
    sums_ddl = ", ".join(f"{name} DOUBLE" for name in SUM_EXPRS)
    resample_sums = (
        cluster_sums.select(
            "pair", F.xxhash64(cluster_col, F.lit(seed)).alias("stream"), *SUM_EXPRS
        )
        .mapInPandas(
            partial(_resampled_sums, resamples=resamples),
            f"pair INT, resample INT, n_clusters BIGINT, {sums_ddl}",
        )
        .groupBy("pair", "resample")
        .agg(
            *agg_exprs(**{name: f"sum({name})" for name in ["n_clusters", *SUM_EXPRS]})
        )
    )
    tail_prob = (1 - confidence) / 2
    intervals = resample_sums.groupBy("pair", "n_clusters").agg(
        F.percentile(correlation_from_sums(), [tail_prob, 1 - tail_prob]).alias("ends")
    )
    is_valid = f"r IS NOT NULL AND n_clusters >= {min_clusters}"
    return intervals.join(F.broadcast(pair_stats), "pair").selectExpr(
        "pair",
        "total_n AS n",
        "n_clusters",
        "round(r, 12) AS r",
        f"IF({is_valid}, round(ends[0], 12), NULL) AS r_low",
        f"IF({is_valid}, round(ends[1], 12), NULL) AS r_high",
    )


def _resampled_sums(
    batches: Iterator[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    sums, cluster_counts = {}, {}
    quantiles = poisson_quantiles()
    for batch in batches:
        for pair, clusters in batch.groupby("pair"):
            cluster_counts[pair] = cluster_counts.get(pair, 0) + len(clusters)
            seeds = clusters["stream"].to_numpy()
            cluster_sums = clusters[list(SUM_EXPRS)].to_numpy()
            for start in range(0, len(clusters), _CLUSTERS_PER_BLOCK):
                block = slice(start, start + _CLUSTERS_PER_BLOCK)
                weights = quantiles[random_words(seeds[block], resamples)]
                sums[pair] = sums.get(pair, 0) + weights.T @ cluster_sums[block]
    for pair, total in sums.items():
        metadata = {
            "pair": pair,
            "resample": range(resamples),
            "n_clusters": cluster_counts[pair],
        }
        yield pd.DataFrame(metadata | dict(zip(SUM_EXPRS, total.T)))


def poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table from uniform 16-bit integers to Poisson(1) counts."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)


def random_words(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` uniform 16-bit integers for each 64-bit seed using SplitMix64."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = seeds.astype(np.uint64)[:, None] + steps
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.uint16)[:, :count]
