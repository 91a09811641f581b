"""Shards of near-equal size that each hold one region of a metadata space: a k-d tree.

The tree grows a level at a time. Every node is split along its widest dimension, at the weighted
median of its rows. Medians are found by narrowing histograms, so only partial sums are shuffled,
and only the tree, which has one leaf per shard, ever leaves the cluster. All work is in built-in
functions.

Along a dimension, rows are ordered by a 60-bit key: the coordinate, then a hash of the row's group,
then a hash of its identity. A value or group that holds much of the data can so be split too.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from furrow.llm.rows import unwrap_rows, wrap_rows, long_array
from furrow.operators.columns import with_computed_columns
from furrow.session import get_parallelism
from furrow.workspace import store

MAX_SHARDS = 2**20
# How far a cut may miss the median, as a share of one shard: in general, and to keep a group whole.
CUT_SLACK = 0.001
GROUP_SLACK = 0.025

_COORDINATE_BITS = 20
_GROUP_BITS = 22
_IDENTITY_BITS = 18
_TIE_BITS = _GROUP_BITS + _IDENTITY_BITS
_KEY_BITS = _COORDINATE_BITS + _TIE_BITS
_DIGIT_BITS = 12
_SHARD_SPLITS_PER_TASK = 4


class TreeLevel(NamedTuple):
    """Per node of one level: the dimension that splits it, and the least key of its right child."""

    dimensions: list[int]
    cuts: list[int]


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    target_bytes: int = 2**30,
    shards: int | None = None,
    identity: Column | str = "doc_id",
    group: Column | str | None = None,
) -> DataFrame:
    """Add each row's `shard`, and its `slot` in that shard, both counted from 0.

    There are as many shards as make them about `target_bytes` in `size` at most, unless `shards`
    fixes their number. A node that must yield an odd number of them is split in proportion.
    Width is measured against a dimension's whole range. One that is not numeric is ordered by hash,
    which keeps equal values together. Null, NaN and infinite values count as the least, and a null
    or negative size as 0.

    Rows at the same point and of the same `group` share a shard, unless that would unbalance it by
    more than `GROUP_SLACK`. Rows that also have the same `identity` always do. A shard may be empty
    if single rows outweigh it.
    """
    point = F.array(*[_as_number(rows, dimension) for dimension in dimensions])
    tie = F.shiftleft(
        _hash_bits(identity if group is None else group, _GROUP_BITS), _IDENTITY_BITS
    )
    weight = F.greatest(size, F.lit(0)).cast("long")
    located = wrap_rows(
        rows, point=point, tie=tie + _hash_bits(identity, _IDENTITY_BITS), weight=weight
    )
    points = store(located.drop("row"), "shard-points")

    axes = [F.col("point")[axis] for axis in range(len(dimensions))]
    total, lows, highs = points.agg(
        F.zeroifnull(F.sum("weight")),
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
    ).first()
    if shards is None:
        shards = max(1, math.ceil(total / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )
    on_grid = F.array(*map(_quantize, axes, lows, highs))
    points = points.withColumn("point", on_grid)
    located = located.withColumn("point", on_grid)

    tree, leaves = [], [shards]
    while max(leaves) > 1:
        in_nodes = with_computed_columns(points, node=_leaf_index(tree))
        tree.append(_split_level(in_nodes, len(dimensions), leaves, total / shards))
        leaves = [half for count in leaves for half in (count - count // 2, count // 2)]
    shard = long_array(accumulate(leaves, initial=0))[_leaf_index(tree)].cast("int")
    lanes = math.ceil(
        _SHARD_SPLITS_PER_TASK * get_parallelism(rows.sparkSession) / shards
    )
    return _assign_slots(located, points, shard, lanes)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, with one folder for each shard."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _hash_bits(column: Column | str, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(bits), column), F.lit(2**bits))


def _as_number(rows: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(rows.select(value).schema[0].dataType, NumericType):
        value = F.when(value.isNotNull(), _hash_bits(value, _COORDINATE_BITS))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _quantize(value: Column, low: float | None, high: float | None) -> Column:
    """A value's place in its range, as an integer. Halving avoids overflow."""
    if low == high:
        return F.lit(0).cast("long")
    share = (F.coalesce(value, F.lit(low)) / 2 - low / 2) / (high / 2 - low / 2)
    return F.floor(share * (2**_COORDINATE_BITS - 1))


def _split_key(axis: Column) -> Column:
    return F.shiftleft(F.col("point")[axis], _TIE_BITS) + F.col("tie")


def _leaf_index(tree: list[TreeLevel]) -> Column:
    """The node that a row reaches below the last level, counted from the left."""
    if not tree:
        return F.lit(0)
    axes = long_array(axis for level in tree for axis in level.dimensions)
    cuts = long_array(cut for level in tree for cut in level.cuts)

    def descend(node: Column, earlier_nodes: Column) -> Column:
        place = earlier_nodes + node
        return 2 * node + (_split_key(axes[place]) >= cuts[place]).cast("int")

    return F.aggregate(
        long_array(2**depth - 1 for depth in range(len(tree))), F.lit(0), descend
    )


def _split_level(
    points: DataFrame, n_dimensions: int, leaves: list[int], shard_size: float
) -> TreeLevel:
    """Split every node that is to yield more than one of the `leaves`."""
    axes = [F.col("point")[axis] for axis in range(n_dimensions)]
    extents = points.groupBy("node").agg(
        F.sum("weight"), F.array(*[F.max(a) - F.min(a) for a in axes])
    )
    dimensions, wanted = [0] * len(leaves), {}
    for node, weight, widths in extents.collect():
        if leaves[node] > 1:
            dimensions[node] = widths.index(max(widths))
            wanted[node] = weight - weight * (leaves[node] // 2) // leaves[node]
    keyed = points.select(
        "node", "weight", _split_key(long_array(dimensions)[F.col("node")]).alias("key")
    )
    return TreeLevel(
        dimensions, _find_weighted_split_keys(keyed, len(leaves), wanted, shard_size)
    )


def _find_weighted_split_keys(
    keyed: DataFrame, nodes: int, wanted: dict[int, int], shard_size: float
) -> list[int]:
    """Per node, the key that has about the `wanted` weight below it, found digit by digit."""
    cuts = [2**_KEY_BITS] * nodes
    prefixes = [0] * nodes
    node = F.col("node")
    key = F.col("key")
    shift = _KEY_BITS
    while wanted:
        in_question = F.shiftright(key, shift) == long_array(prefixes)[node]
        shift -= _DIGIT_BITS
        through = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        goal = long_array(wanted.get(number, 0) for number in range(nodes))[node]
        median_bins = (
            keyed.where(in_question & (goal > 0))
            .groupBy("node", F.shiftright(key, shift).alias("bin"))
            .agg(
                F.sum("weight").alias("weight"),
                F.min(key).bitwiseXOR(F.max(key)).alias("differing"),
            )
            .withColumn("missing", goal - through + F.col("weight"))
            .where("0 < missing AND missing <= weight")
        )
        wanted = {}
        for number, prefix, weight, differing, missing in median_bins.collect():
            slack = CUT_SLACK if differing >> _IDENTITY_BITS else GROUP_SLACK
            if differing and min(missing, weight - missing) > slack * shard_size:
                prefixes[number], wanted[number] = prefix, missing
            else:
                cuts[number] = (prefix + (2 * missing >= weight)) << shift
    return cuts


def _assign_slots(
    located: DataFrame, points: DataFrame, shard: Column, lanes: int
) -> DataFrame:
    """Number the rows of each shard in `lanes` parts, so that no task has to hold a whole shard."""
    parts = {"shard": shard, "lane": F.pmod("tie", F.lit(lanes))}
    through = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    counts = with_computed_columns(points, **parts).groupBy(*parts).count()
    # At most one row per shard and lane, whatever the size of the data.
    starts = F.broadcast(
        counts.select(*parts, (through - F.col("count")).alias("start"))
    )
    place = F.row_number().over(
        Window.partitionBy(*parts).orderBy("tie", "point", "weight")
    )
    numbered = with_computed_columns(located, **parts).join(starts, list(parts))
    return unwrap_rows(numbered, shard=F.col("shard"), slot=F.col("start") + place - 1)
