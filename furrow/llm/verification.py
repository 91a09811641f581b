"""Verify the candidate pairs of a similarity join without materializing them as rows.

Candidates are grouped into *cells*. A large cell is split into partitions, and each pair of
partitions forms a *tile* of bounded size. A tile compares its pairs on their full n-gram sets and
returns only link counts and a spanning forest.

Jaccard distance is a metric, so texts within half the maximum distance of a common center are all
linked. They form a *clique* whose pairs need no comparison. This keeps the work linear for the
most common kind of very large group: copies of one template, each with a small change.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.minhash import jaccard_matrix, jaccard_to_consensus
from furrow.operators.joins import lookup_join
from furrow.workspace import store

# Approximate upper bounds on the number of texts and bytes in a partition.
TEXTS_PER_PARTITION = 256
BYTES_PER_PARTITION = 2**21


def verify_links(
    candidates: DataFrame, n: int, threshold: float, texts_per_partition: int
) -> DataFrame:
    """Return rows (a, b, links): node `a` is connected to `b` and gains `links` matching documents.

    `candidates` has one row per candidate, with its `node`, `copies`, `size` and `data`, its
    per-band `leaders`, and the `cells` it belongs to.
    """
    cliques = store(
        _find_cliques(candidates, n, threshold, texts_per_partition), "cliques"
    )
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("total")
    )
    clique_members = lookup_join(cliques, totals, ["clique"])

    nodes = candidates.select("node", "size", "cells").join(
        cliques.drop("copies"), "node", "left"
    )
    tiles = (
        candidates.select("node", "copies", "leaders", "data")
        .join(_assign_partitions(nodes, texts_per_partition), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .groupBy("cell", "low", "high")
    )
    verified = tiles.applyInArrow(
        lambda t: _verify(t, n, threshold), "a long, b long, links long"
    )
    return verified.union(clique_members.selectExpr("node", "b", "total - copies"))


def _parts(num_texts: Column, num_bytes: Column, texts_per_partition: int) -> Column:
    return F.least(
        F.ceil(
            F.greatest(num_texts / texts_per_partition, num_bytes / BYTES_PER_PARTITION)
        ),
        num_texts,
    )


def _find_cliques(
    candidates: DataFrame, n: int, threshold: float, texts_per_partition: int
) -> DataFrame:
    """Return the nodes of large cells that are near their partition's consensus, with a `clique`.

    The clique id is a hash of its center, so partitions that find the same clique need not be
    compared.
    """

    def find_clique_members(partition: pa.Table) -> pa.Table:
        center_hash, similarity = jaccard_to_consensus(partition["data"].to_pylist(), n)
        members = partition.select(["node", "copies"]).filter(
            similarity >= (1 + threshold) / 2
        )
        return members.append_column("clique", pa.repeat(center_hash, len(members)))

    nodes = candidates.select(
        "node", "copies", "size", "data", F.array_min("cells").alias("cell")
    )
    num_partitions = _parts(F.count("*"), F.sum("size"), texts_per_partition).alias(
        "parts"
    )
    return (
        lookup_join(
            nodes,
            nodes.groupBy("cell").agg(num_partitions).where("parts > 1"),
            ["cell"],
        )
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        # Repartition explicitly, or Spark would reuse the join's partitioning by cell.
        .repartition("cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(find_clique_members, "node long, copies long, clique long")
    )


def _assign_partitions(nodes: DataFrame, texts_per_partition: int) -> DataFrame:
    """Assign each node a `part` per cell, to be compared with the first `partners` partitions.

    The cell's largest clique takes the last partitions, which are paired only with the partitions
    outside that clique.
    """
    exploded = nodes.select("node", "size", "clique", F.explode("cells").alias("cell"))
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("texts", "size", "clique"))
    )
    core_totals = [F.zeroifnull(largest_clique[field]) for field in ("texts", "size")]
    non_core_totals = [
        F.sum(field) - total for field, total in zip(("texts", "size"), core_totals)
    ]
    cells = (
        exploded.groupBy("cell", "clique")
        .agg(F.count("*").alias("texts"), F.sum("size").alias("size"))
        .groupBy("cell")
        .agg(
            largest_clique["clique"].alias("core"),
            _parts(*core_totals, texts_per_partition).alias("core_parts"),
            _parts(*non_core_totals, texts_per_partition).alias("loose_parts"),
        )
    )
    return (
        exploded.join(store(cells, "cells"), "cell")
        .withColumn("draw", F.xxhash64("node", "cell"))
        .selectExpr(
            "node",
            "cell",
            "coalesce(clique, node) AS clique",
            "IF(clique = core, loose_parts + pmod(draw, core_parts), pmod(draw, loose_parts))"
            " AS part",
            "IF(clique = core, loose_parts, loose_parts + core_parts) AS partners",
        )
        .where("partners > 0")
    )


def _verify(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each linked node `a` with its component root `b` and link count within the tile."""
    pair_mask = _owned_pair_mask(tile)
    paired_rows = np.flatnonzero(pair_mask.any(axis=1))
    tile = tile.take(paired_rows)
    is_similar = jaccard_matrix(tile["data"].to_pylist(), n) >= threshold
    adjacency = pair_mask[np.ix_(paired_rows, paired_rows)] & is_similar
    nodes = tile["node"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    roots = _component_roots(adjacency, nodes)
    return pa.table({"a": nodes, "b": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _owned_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to verify here. The leader of its first shared band owns a pair."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    part = tile["part"].to_numpy()
    clique = tile["clique"].to_numpy()
    unassigned = (clique[:, None] != clique) & ((part[:, None] != part) | (low == high))
    owned = np.zeros_like(unassigned)
    for leader in (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(part), -1).T
    ):
        assigned = unassigned & (leader[:, None] == leader)
        owned |= assigned & (leader == cell)
        unassigned ^= assigned
        if not unassigned.any():
            break
    return owned


def _component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component. `adjacency` must be symmetric."""
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
