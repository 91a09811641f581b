"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import get_parallelism
from furrow.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
TILE_ROWS = 256
# Cap on salt buckets (bands). More would replicate the other side without adding parallelism.
MAX_BANDS = 4096
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 32


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark's size estimate is based on compressed file sizes and can be far too high or too low.
    Size is measured here by casting rows to strings, which accounts for strings and arrays.
    """
    df = materialize(df)
    size_sql = "zeroifnull(sum(octet_length(string(struct(*)))))"
    n_rows, n_bytes = df.selectExpr("count(*)", size_sql).first()
    return (
        F.broadcast(df)
        if n_rows <= max_rows and n_bytes <= max_bytes
        else df.hint("merge")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, leaving skew to adaptive query execution (AQE).

    AQE only splits skewed partitions if both sides are shuffled for the join. The `inline`
    generator forces that shuffle by hiding that an aggregated `lookup_df` is already partitioned
    by the join keys.
    """
    return df.join(lookup_df.selectExpr("inline(array(struct(*)))"), list(keys), how)


def sample_for_skew(df: DataFrame, min_rows: int = TILE_ROWS) -> DataFrame:
    """Sample enough rows to detect a key with `min_rows` rows. Can be applied before cleaning."""
    return df.sample(1 / _get_sample_stride(min_rows), seed=0)


def _get_sample_stride(min_rows: int) -> int:
    return max(1, min_rows // _SAMPLED_ROWS)


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the keys whose estimated row count, `_rows`, exceeds `min_rows`.

    Counting on a sample avoids shuffling every key. The estimate only affects how rows are
    distributed across tasks and never changes a result.
    """
    return (
        sample_for_skew(df.select(*keys), min_rows)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) * {_get_sample_stride(min_rows)} AS _rows"))
        .where(f"_rows > {min_rows}")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    samples: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting keys that are hot on either or both sides.

    AQE splits partitions by input size, so it misses a key whose few thousand rows per side
    produce millions of output rows. This join splits each side of a hot key into salt buckets
    (bands) and distributes the left/right bucket pairs (tiles) across the cluster. All other rows
    use a regular join, and the inputs are not materialized if there are no hot keys. The result is
    identical to an unsalted join.

    Hot keys are detected by running `sample_for_skew` on each side. Pass `samples` if they can be
    obtained more cheaply than by evaluating both inputs.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    keys = list(keys)
    samples = samples or [
        sample_for_skew(df.select(keys), tile_rows) for df in (left, right)
    ]
    salt_grid = _build_salt_grid(*samples, keys, tile_rows)
    if salt_grid.isEmpty():
        return left.join(right.hint("merge"), keys, how)

    salt_grid = broadcast_if_small(salt_grid)
    cold_left, cold_right = (
        df.join(salt_grid, keys, "left_anti") for df in (left, right)
    )
    left = _salt_and_replicate(left, salt_grid, keys, "_left", "_right")
    right = _salt_and_replicate(right, salt_grid, keys, "_right", "_left").withColumn(
        "_matched", F.lit(True)
    )
    return (
        left.join(right.hint("merge"), [*keys, "_left_band", "_right_band"], how)
        # A key that is hot on the right always matches, so drop unmatched rows from empty buckets.
        .where("_matched OR _right_bands = 1")
        .drop("_left_band", "_right_band", "_left_bands", "_right_bands", "_matched")
        .unionByName(cold_left.join(cold_right.hint("merge"), keys, how))
    )


def _build_salt_grid(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Estimate each side's salt bucket count from samples, keeping keys that need more than one."""
    scale = _get_sample_stride(tile_rows) / tile_rows
    bucket_counts = [
        F.expr(
            f"int(least(greatest(ceil(count_if({predicate}) * {scale}), 1), {MAX_BANDS})) AS {name}"
        )
        for name, predicate in [
            ("_left_bands", "_is_left"),
            ("_right_bands", "NOT _is_left"),
        ]
    ]
    samples = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    return (
        samples.dropna()
        .groupBy(keys)
        .agg(*bucket_counts)
        .where("_left_bands > 1 OR _right_bands > 1")
    )


def _salt_and_replicate(
    df: DataFrame, salt_grid: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Salt one side's hot-key rows and replicate them across the other side's salt buckets.

    The salt is derived from a materialized row ID, so duplicate rows are spread across buckets
    too, and the assignment is deterministic on task retries.
    """
    return (
        materialize(
            df.join(salt_grid, keys).withColumn(
                "_place", F.monotonically_increasing_id()
            )
        ).selectExpr(
            *df.columns,
            f"{other_side}_bands",
            f"pmod(hash(_place), {side}_bands) AS {side}_band",
            f"explode(sequence(0, {other_side}_bands - 1)) AS {other_side}_band",
        )
        # An explicit count stops AQE from coalescing small partitions that have large join outputs.
        .repartition(
            get_parallelism(df.sparkSession), *keys, "_left_band", "_right_band"
        )
    )
