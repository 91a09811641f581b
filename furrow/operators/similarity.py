"""Exact Jaccard similarity join that uses prefix filtering to prune candidate pairs."""

import math
from fractions import Fraction
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import salted_join, broadcast_if_small, lookup_join
from furrow.operators.ordered import with_row_number
from furrow.workspace import materialize

MAX_KEY_ITEMS = 4
# Approximate limit on prefix keys per set and key width. Larger sets use shorter keys to meet it.
KEYS_PER_SET = 250


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    Takes rows of `owner` and `item`, and returns `owner_a` < `owner_b`, `n_shared` and `n_union`.
    Identical sets are deduplicated before comparison. Each set is encoded as an array of integer
    IDs, so it must fit in a single row.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")
    owner_sets = materialize(
        _encode_items_by_frequency(memberships).where(F.size("items") >= min_size)
    )
    distinct_sets = materialize(
        owner_sets.groupBy("items").agg(F.min("owner").alias("set"))
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*[f"{column}_{suffix}" for column in df.columns])

    verified_pairs = (
        _generate_candidate_pairs(distinct_sets, threshold)
        .join(add_suffix(distinct_sets, "a"), "set_a")
        .join(add_suffix(distinct_sets, "b"), "set_b")
        .selectExpr("*", "size(array_intersect(items_a, items_b)) AS n_shared")
        .selectExpr("*", "size(items_a) + size(items_b) - n_shared AS n_union")
        .where(f"n_shared >= {_ceil_fraction_sql('n_union', threshold)}")
        .drop("items_a", "items_b")
    )
    owner_to_set = materialize(
        lookup_join(owner_sets, distinct_sets, ["items"]).drop("items")
    )
    pairs = salted_join(
        materialize(verified_pairs), add_suffix(owner_to_set, "a"), ["set_a"]
    )
    pairs = salted_join(pairs, add_suffix(owner_to_set, "b"), ["set_b"])
    return pairs.where("set_a != set_b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "n_shared",
        "n_union",
    )


def _encode_items_by_frequency(memberships: DataFrame) -> DataFrame:
    """Encode each owner's `items` as a sorted array of IDs, with lower IDs for rarer items."""
    distinct_df = materialize(memberships.select("owner", "item").distinct())
    item_ids = with_row_number(
        distinct_df.groupBy("item").count(), "number", ["count", "item"]
    )
    return (
        distinct_df.join(broadcast_if_small(item_ids), "item")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("number")).alias("items"))
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a superset of the set pairs that meet the threshold, including self-pairs.

    If a set has at most `slack` items outside the intersection, the first k shared items fall in
    its prefix of length `slack + k`. The prefixes of two similar sets therefore share a k-item
    subset. The smaller set of a pair has less slack, and its size determines k.
    """
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    when_clauses = " ".join(
        f"WHEN {{0}} <= {_get_max_set_size(width, threshold)} THEN {width}"
        for width in range(MAX_KEY_ITEMS, 1, -1)
    )
    width_sql = f"least(CASE {when_clauses} ELSE 1 END, {_ceil_fraction_sql('{0}', min_overlap_ratio)})".format
    sets_with_size = sets.selectExpr("*", "size(items) AS n")
    min_match_size = _ceil_fraction_sql("n", threshold)
    smaller_side = sets_with_size.selectExpr(
        "*",
        f"n - {_ceil_fraction_sql('n', min_overlap_ratio)} AS slack",
        f"{width_sql('n')} AS width",
    )
    match_widths = f"transform(sequence({min_match_size}, n), m -> {width_sql('m')})"
    larger_side = sets_with_size.selectExpr(
        "*", f"explode(array_distinct({match_widths})) AS width"
    ).selectExpr("*", f"n - greatest({min_match_size}, width) AS slack")
    return (
        salted_join(
            _explode_prefix_keys(larger_side).toDF("key", "n_b", "set_b"),
            _explode_prefix_keys(smaller_side).toDF("key", "n_a", "set_a"),
            ["key"],
        )
        .where("n_a < n_b OR n_a = n_b AND set_a <= set_b")
        .where(f"n_a >= {_ceil_fraction_sql('n_b', threshold)}")
        .select("set_a", "set_b")
        .distinct()
    )


def _explode_prefix_keys(sets: DataFrame) -> DataFrame:
    """Emit a hash key for each `width`-item combination of a set's first `slack + width` items."""
    keys_df = sets.selectExpr("*", "0 AS place", "CAST(width AS BIGINT) AS key")
    for depth in range(1, MAX_KEY_ITEMS + 1):
        positions_sql = (
            f"IF({depth} <= width, sequence(place + 1, slack + {depth}), array(place))"
        )
        keys_df = keys_df.withColumn("place", F.expr(f"explode({positions_sql})"))
        keys_df = keys_df.withColumn("key", F.expr("xxhash64(key, items[place - 1])"))
    return keys_df.select("key", "n", "set")


def _get_max_set_size(width: int, threshold: Fraction) -> int:
    """Return the largest set size whose possible matches stay within `KEYS_PER_SET` at `width`."""

    def is_within_key_limit(size: int) -> bool:
        slack = math.floor(size / threshold) - size
        return size <= KEYS_PER_SET and math.comb(slack + width, width) <= KEYS_PER_SET

    return max(takewhile(is_within_key_limit, count(1)), default=0)


def _ceil_fraction_sql(size_sql: str, fraction: Fraction) -> str:
    """Build SQL for `ceil(size_sql * fraction)`, using integers to avoid floating-point error."""
    numerator = fraction.numerator
    denominator = fraction.denominator
    return f"CAST(({size_sql} * {numerator}L + {denominator - 1}) DIV {denominator} AS INT)"
