"""Exact least squares with two-way (unit and period) fixed effects on unbalanced panels.

There may be billions of units but only a few periods. Demeaning by unit removes the unit effects
and leaves one equation per period. Spark sums these equations in a single aggregation, so the
driver solves only a periods-by-periods system per group, with no iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs, create_literal_df
from furrow.workspace import materialize

MAX_EQUATIONS = 50_000


@dataclass(frozen=True)
class TwoWayModel:
    """Models each of `columns` as a `unit` fixed effect plus a `period` fixed effect.

    Assumes at most one row per unit, period and group, and no nulls in `columns`.
    """

    unit: str
    period: str
    periods: range
    columns: Sequence[str]

    def fit(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Add `<column>_fit` for each column, fitted separately in every group."""
        return self.predict(self.summarize(df, group_cols), group_cols)

    def summarize(
        self, df: DataFrame, group_cols: Sequence[str], train_filter: str = "true"
    ) -> DataFrame:
        """Add each unit's observed periods and means, computed over rows matching `train_filter`."""
        unit_window = f"OVER (PARTITION BY {', '.join([*group_cols, self.unit])})"
        indexed_df = df.selectExpr("*", f"{self.period} - {self.periods.start} AS _at")
        return materialize(
            indexed_df.selectExpr(
                "*",
                f"collect_list(IF({train_filter}, _at, NULL)) {unit_window} AS _seen",
                *[
                    f"avg(IF({train_filter}, {c}, NULL)) {unit_window} AS _{c}_mean"
                    for c in self.columns
                ],
            )
        )

    def predict(self, summarized_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Add `<column>_fit` to the output of `summarize`, for both training and held-out rows.

        The prediction is null if the training rows do not connect the row's unit to its period.
        """
        is_connected = "_component[_at] = _component[get(_seen, 0)]"
        fit_exprs = [
            f"IF({is_connected}, _{c}_mean + _{c}_effect[_at] - "
            f"aggregate(_seen, 0D, (total, at) -> total + _{c}_effect[at]) / size(_seen), NULL) "
            f"AS {c}_fit"
            for c in self.columns
        ]
        effects = F.broadcast(self._period_effects(summarized_df, list(group_cols)))
        input_cols = [
            column for column in summarized_df.columns if not column.startswith("_")
        ]
        return summarized_df.join(effects, list(group_cols), "left").selectExpr(
            *input_cols, *fit_exprs
        )

    def _period_effects(
        self, summarized_df: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        """Return one row per group, with per-period arrays of connected components and effects."""
        adjacency_sums = ", ".join(
            f"sum(IF(array_contains(_seen, {period_idx}), _weight, 0D))"
            for period_idx in range(len(self.periods))
        )
        demeaned_sums = ", ".join(
            f"sum({column} - _{column}_mean)" for column in self.columns
        )
        equations = (
            summarized_df.where("array_contains(_seen, _at)")
            .selectExpr("*", "1 / size(_seen) AS _weight")
            .groupBy(*group_cols, "_at")
            .agg(
                *agg_exprs(
                    links=f"array({adjacency_sums})", excess=f"array({demeaned_sums})"
                )
            )
            .orderBy(*group_cols)
            .take(MAX_EQUATIONS + 1)
        )
        if len(equations) > MAX_EQUATIONS:
            raise ValueError(f"groups times periods must not exceed {MAX_EQUATIONS}")
        solutions = [
            (*group_key, *self._solve(list(rows)))
            for group_key, rows in groupby(
                equations, key=lambda row: row[: len(group_cols)]
            )
        ]
        dtypes = dict(summarized_df.dtypes)
        fields = [f"{column} {dtypes[column]}" for column in group_cols] + [
            "_component ARRAY<INT>"
        ]
        fields += [f"_{column}_effect ARRAY<DOUBLE>" for column in self.columns]
        return create_literal_df(
            summarized_df.sparkSession, solutions, ", ".join(fields)
        )

    def _solve(self, equations: list[Row]) -> list[list]:
        size = len(self.periods)
        adjacency = np.zeros((size, size))
        rhs = np.zeros((size, len(self.columns)))
        for equation in equations:
            adjacency[equation["_at"]], rhs[equation["_at"]] = (
                equation.links,
                equation.excess,
            )

        # Periods that share units form a connected component, where only differences are identified.
        # Fixing each component's first period effect at zero makes the system non-singular.
        reachable = np.linalg.matrix_power(
            (adjacency > 0) | np.eye(size, dtype=bool), size
        )
        component = reachable.argmax(axis=1)
        is_free = component != np.arange(size)
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
        effects = np.zeros_like(rhs)
        effects[is_free] = np.linalg.solve(
            laplacian[np.ix_(is_free, is_free)], rhs[is_free]
        )
        return [component.tolist(), *effects.T.tolist()]
