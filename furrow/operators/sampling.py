"""Top-N selection per group and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `position`.

    Spark applies the limit in each task before the shuffle, so no task receives a large group in
    full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", row_number).where(F.col("position") <= n)


def stratified_sample(
    df: DataFrame, keys: Sequence[str], id_column: str, n: int, seed: int = 0
) -> DataFrame:
    """Sample up to `n` rows per group uniformly, with a `weight` that sums to the group size.

    Rows are ranked by a seeded hash of `keys` and `id_column`, so the sample is deterministic.
    """
    row_hash = F.xxhash64(F.lit(seed), *keys, id_column)
    weights = df.groupBy(*keys).agg(
        F.expr(f"count(*) / least(count(*), {n}) AS weight")
    )
    sampled_df = get_top_n_per_group(df, keys, [row_hash, id_column], n).drop(
        "position"
    )
    return sampled_df.join(weights, list(keys))
