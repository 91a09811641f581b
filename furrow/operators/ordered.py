"""Running sums, lag/lead and exact medians over groups too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.operators.columns import with_computed_columns
from furrow.operators.joins import broadcast_if_small, find_hot_keys
from furrow.session import get_parallelism
from furrow.workspace import materialize

MAX_GROUP_ROWS = 50_000
_UNSPLIT_BUCKET = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-resistant window functions that distribute large groups across tasks.

    Large groups are range-partitioned into contiguous slices. Each window function is evaluated
    per slice, then adjusted using a summary with one row per slice. Small groups are not split
    and cost no more than a regular window. Keys must be non-null, and `order` must be unique
    within a group.
    """

    frame: DataFrame
    keys: list[str]
    order: list[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows: int = MAX_GROUP_ROWS,
    ) -> "OrderedGroups":
        """Build from `df`, range-partitioning groups with more than about `max_rows` rows."""
        small_df, large_df = split_by_group_size(materialize(df), keys, max_rows)
        result = small_df.withColumn("_slice", F.lit(_UNSPLIT_BUCKET))
        if large_df is not None:
            # Range boundaries are sampled, so slice IDs are only stable once materialized.
            partitioned = large_df.repartitionByRange(
                get_parallelism(df.sparkSession), *keys, *order
            )
            slices = materialize(
                partitioned.withColumn("_slice", F.spark_partition_id())
            )
            result = result.unionByName(slices)
        return cls(result, list(keys), list(order), sliced=large_df is not None)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal slice ID."""
        return self.frame.drop("_slice")

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows that subsequent window functions operate on."""
        return replace(self, frame=self.frame.where(condition))

    def running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of `value` within each group, including the current row."""
        running_window = self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        df = self.frame.withColumn(name, F.sum(value).over(running_window))
        if self.sliced:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carry(
                df, F.sum(value), F.sum("_summary").over(preceding_slices)
            )
            df = df.withColumn(name, F.col(name) + F.zeroifnull("_carry")).drop(
                "_carry"
            )
        return replace(self, frame=df)

    def row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group, as a long."""
        return self.running_sum(name, F.lit(1))

    def lag(self, name: str, column: str) -> "OrderedGroups":
        """Add the previous row's value of `column`, which must not contain nulls."""
        return self._neighbour(name, column, 1, F.max_by(column, F.struct(*self.order)))

    def lead(self, name: str, column: str) -> "OrderedGroups":
        """Add the next row's value of `column`, which must not contain nulls."""
        return self._neighbour(
            name, column, -1, F.min_by(column, F.struct(*self.order))
        )

    def _neighbour(
        self, name: str, column: str, offset: int, boundary: Column
    ) -> "OrderedGroups":
        df = self.frame.withColumn(name, F.lag(column, offset).over(self._in_slice()))
        if self.sliced:
            adjacent_boundary = F.lag("_summary", offset).over(self._across_slices())
            df = self._with_carry(df, boundary, adjacent_boundary)
            df = df.withColumn(name, F.coalesce(name, "_carry")).drop("_carry")
        return replace(self, frame=df)

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Aggregate `summary` per slice, evaluate `carry` across slices and join it as `_carry`."""
        slice_key = [*self.keys, "_slice"]
        carry_df = (
            self.frame.where(F.col("_slice") != _UNSPLIT_BUCKET)
            .groupBy(*slice_key)
            .agg(summary.alias("_summary"))
            .select(*slice_key, carry.alias("_carry"))
        )
        return df.join(broadcast_if_small(carry_df), slice_key, "left")

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def with_row_number(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number by a unique `order`, avoiding a single-partition window."""
    ordered = OrderedGroups.of(df.withColumn("_all", F.lit(0)), ["_all"], order)
    return ordered.row_number(name).rows().drop("_all")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into small-group rows and large-group rows (None if no group is large)."""
    keys, hot_keys = list(keys), find_hot_keys(df, keys, max_rows)
    if hot_keys.count() == 0:
        return df, None
    hot_keys = broadcast_if_small(hot_keys)
    return df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi")


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], column: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each group's count `n`, exact `median` and exact median absolute deviation `mad`.

    Groups of up to about `max_rows` values are sorted as arrays; larger ones use distributed
    ranking. Nulls are ignored. `df` is scanned several times, so it should be cheap to read.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(column).alias("value")).where("value IS NOT NULL")
    small_df, large_df = split_by_group_size(values, keys, max_rows)

    arrays = small_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("value")).alias("sorted")
    )
    arrays = with_computed_columns(arrays, median=_sorted_array_median("sorted"))
    sorted_deviations = F.expr(
        "sort_array(transform(sorted, value -> abs(value - median)))"
    )
    arrays = with_computed_columns(arrays, gaps=sorted_deviations)
    result = arrays.select(
        *keys,
        F.size("sorted").cast("long").alias("n"),
        "median",
        _sorted_array_median("gaps").alias("mad"),
    )
    if large_df is None:
        return result

    medians = broadcast_if_small(_compute_median_by_rank(large_df, keys, max_rows))
    deviations = large_df.join(medians, keys).selectExpr(
        *keys, "abs(value - median) AS value"
    )
    mads = _compute_median_by_rank(deviations, keys, max_rows).selectExpr(
        *keys, "median AS mad"
    )
    return result.unionByName(mads.join(medians, keys))


def _sorted_array_median(array: str) -> Column:
    return F.expr(
        f"({array}[(size({array}) - 1) DIV 2] + {array}[size({array}) DIV 2]) / 2"
    )


def _compute_median_by_rank(
    values: DataFrame, keys: list[str], max_rows: int
) -> DataFrame:
    return (
        rank_values(values, keys, "value", max_rows=max_rows)
        .where("2 * (through - ties) <= n AND n <= 2 * through")
        .groupBy(*keys, "n")
        .agg(F.avg("value").alias("median"))
    )


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggs: Column,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group and distinct value, with rank counts and any `extra_aggs`.

    `ties` is the number of rows with that value, `through` is the cumulative count up to and
    including it, and `n` is the group's row count.
    """
    counts = df.groupBy(*keys, column).agg(F.count("*").alias("ties"), *extra_aggs)
    ordered = OrderedGroups.of(counts, keys, [column], max_rows)
    totals = broadcast_if_small(
        ordered.rows().groupBy(*keys).agg(F.sum("ties").alias("n"))
    )
    return ordered.running_sum("through", F.col("ties")).rows().join(totals, list(keys))
