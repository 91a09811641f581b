"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.workspace import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, root) rows mapping each node to its component's minimum.

    Roots themselves have no row. Each iteration links every node to its smallest neighbour, if
    smaller than itself, and contracts the resulting trees, so the iteration count is logarithmic
    in component size. Only aggregations and equi-joins are used, so no node's adjacency list is
    collected in one place.
    """
    roots = None
    edges = _orient_edges(edges)
    while roots is None or not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        edges = store(
            _orient_edges(_relabel(_relabel(edges, "a", parents), "b", parents)),
            "edges",
        )
        if roots is not None:
            parents = store(
                _relabel(roots, "root", parents).unionByName(parents), "roots"
            )
        roots = parents
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and put the larger node of each edge first."""
    endpoints = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(*endpoints)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Link every node of a forest directly to its root by pointer jumping."""
    while True:
        parents = store(
            _relabel(parents.withColumn("before", F.col("root")), "root", parents),
            "hooks",
        )
        if parents.where(F.col("before") != F.col("root")).isEmpty():
            return parents.drop("before")


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `root` in `parents`, if it has one."""
    lookup_df = parents.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("target", column)).select(df.columns)
