"""Apply and retract deliveries on a stored collapsed panel without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.columns import agg_exprs
from furrow.operators.keys import union_by_name
from furrow.plans import build, cleaning, panel
from furrow.session import run_concurrently
from furrow.sources import stages
from furrow.sources.deliveries import AppendTable, KeyedTable, UpsertTable
from furrow.sources.layouts import (
    ADOPTION_RELEASE,
    EROSION_EXPORT,
    PESTICIDE_EXPORT,
    SURVEYS,
    Exports,
)
from furrow.sources.stages import (
    ADOPTION_STAGE,
    COLLAPSED_PANEL,
    EROSION_STAGE,
    PESTICIDE_STAGE,
)
from furrow.study import (
    DEFAULT_SCOPE,
    EROSION,
    KEY_COLUMNS,
    KEY_SCHEMA,
    MEASURES,
    TRAITS,
    Scope,
)
from furrow.workspace import materialize

ESTIMATES_SCHEMA = f"{KEY_SCHEMA}, metric STRING, estimate DOUBLE"
_SUMS_SCHEMA = ", ".join(
    [KEY_SCHEMA, *[f"{name} {dtype}" for name, dtype in panel.SUM_COLUMN_TYPES.items()]]
)
# Stages shared by all keys, mapped to their source exports.
_SHARED_STAGES = {ADOPTION_STAGE: ADOPTION_RELEASE, EROSION_STAGE: EROSION_EXPORT}
_SHARED_RATES = [*[f"{trait}_pct" for trait in TRAITS], EROSION]


class IncrementalPanel:
    """Maintains the collapsed panel, the pesticide totals and their source rows under `path`.

    Each delivery is stored as cleaned rows and per-key partial sums. A panel row is derived from
    its key's sums across all deliveries, so an update reads only the sums of the affected keys. An
    unmatched survey estimate can still be matched by a later delivery. Every step is idempotent
    and can be retried after an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, scope: Scope = DEFAULT_SCOPE
    ) -> None:
        self.spark = spark
        self.path = path
        self.scope = scope
        # Each delivery to these tables is a full snapshot of the stage; only the latest is used.
        self.shared = {
            stage: AppendTable(spark, f"{path}/{stage}", stages.SCHEMAS[stage])
            for stage in _SHARED_STAGES
        }
        self.figures = AppendTable(spark, f"{path}/survey_figures", ESTIMATES_SCHEMA)
        self.pesticides = AppendTable(
            spark, f"{path}/{PESTICIDE_STAGE}", stages.SCHEMAS[PESTICIDE_STAGE]
        )
        self.sums = KeyedTable(spark, f"{path}/key_sums", _SUMS_SCHEMA)
        measure_types = dict.fromkeys(MEASURES, "DOUBLE")
        self.panel = self._latest_per_key(
            COLLAPSED_PANEL, {**measure_types, "change": "STRING"}
        )
        self.totals = self._latest_per_key("pesticide_totals", {"stored_kg": "DOUBLE"})

    def apply(self, delivery: str, exports: Exports) -> None:
        """Add a delivery's survey and pesticide rows, and recompute only the affected keys.

        The first delivery must also include the adoption release and the erosion export. A later
        delivery may repeat them, but is rejected if they differ, since that could affect any key.
        Use `revise` to change them.
        """
        if delivery not in self.panel.deliveries():
            self._store_shared(delivery, exports)
            self._store_rows(delivery, exports)
            self._recompute(delivery, delivery, adding=True)

    def retract(self, delivery: str) -> None:
        """Retract a delivery and recompute only its keys. Corrections need a new delivery name."""
        applied_steps = self.panel.deliveries()
        step = f"retraction of {delivery}"
        if delivery not in applied_steps:
            raise ValueError(f"the panel in {self.path} has no delivery {delivery!r}")
        if step not in applied_steps:
            tables = self.figures, self.pesticides, self.sums
            run_concurrently(
                self.spark, *[partial(table.retract, delivery) for table in tables]
            )
            self._recompute(step, delivery, adding=False)

    def revise(self, revision: str, exports: Exports) -> None:
        """Replace the adoption release, the erosion export or both, whichever `exports` contains.

        Scans the panel once without reading its source rows. Only keys whose rates change are
        upserted. To undo a revision, apply another with the previous exports.
        """
        applied_steps = self.panel.deliveries()
        step = f"revision {revision}"
        revised_stages = [
            stage for stage, export in _SHARED_STAGES.items() if export in exports
        ]
        if not applied_steps:
            raise FileNotFoundError(f"there is no panel to revise in {self.path}")
        if not revised_stages:
            raise FileNotFoundError(
                "a revision needs an adoption release or an erosion export"
            )
        if step in applied_steps:
            return
        for stage in revised_stages:
            self.shared[stage].append(
                step, build.build_stage(stage, exports, self.scope)
            )

        rates = F.array(*[F.round(rate, 9) for rate in _SHARED_RATES])
        estimate_columns = [f"{trait}_hectares_est" for trait in TRAITS]
        base = (
            self.read()
            .withColumn("before", rates)
            .drop(*_SHARED_RATES, *estimate_columns)
        )
        revised = panel.with_shared_measures(
            base, *map(self._current, _SHARED_STAGES), self.scope
        )
        changed = revised.where(F.col("before") != rates).withColumn(
            "change", F.lit("updated")
        )
        self._store_step(step, self.read_totals().limit(0), changed)

    def read(self) -> DataFrame:
        """Return the current panel, with each row's `change_type` from the latest step."""
        return self._changes().where("change_type != 'deleted'")

    def read_totals(self) -> DataFrame:
        """Return `stored_kg` for every key with pesticide rows, including keys not in the panel."""
        return self.totals.read().where("stored_kg IS NOT NULL").drop("version")

    def last_change(self) -> DataFrame:
        """Return the current state of all panel and totals keys, plus those the last step deleted.

        `change_type` is 'inserted', 'updated', 'deleted', 'kept' or 'totals_only'.
        """
        latest_version = len(self.totals.deliveries())
        totals = self.totals.read().where(
            f"stored_kg IS NOT NULL OR version = {latest_version}"
        )
        change_type = "coalesce(change_type, 'totals_only') AS change_type"
        joined = self._changes().join(totals, KEY_COLUMNS, "full")
        return joined.selectExpr(*KEY_COLUMNS, *MEASURES, "stored_kg", change_type)

    def _changes(self) -> DataFrame:
        latest_version = len(self.panel.deliveries())
        df = self.panel.read().where(
            f"change != 'deleted' OR version = {latest_version}"
        )
        return df.selectExpr(
            *KEY_COLUMNS,
            *MEASURES,
            f"IF(version = {latest_version}, change, 'kept') AS change_type",
        )

    def _latest_per_key(self, name: str, column_types: dict[str, str]) -> UpsertTable:
        fields = [
            KEY_SCHEMA,
            *[f"{column} {dtype}" for column, dtype in column_types.items()],
            "version INT",
        ]
        merge_exprs = {
            column: f"max_by({column}, version)"
            for column in [*column_types, "version"]
        }
        return UpsertTable(
            self.spark,
            f"{self.path}/{name}",
            ", ".join(fields),
            KEY_COLUMNS,
            merge_exprs,
        )

    def _current(self, stage: str) -> DataFrame:
        return self.shared[stage].read_delivery(self.shared[stage].deliveries()[-1])

    def _store_shared(self, delivery: str, exports: Exports) -> None:
        def store_or_validate(stage: str, export: str) -> None:
            if not self.shared[stage].deliveries():
                if export not in exports:
                    raise FileNotFoundError(
                        f"the first delivery must hold the {export}"
                    )
                self.shared[stage].append(
                    delivery, build.build_stage(stage, exports, self.scope)
                )
            elif export in exports:
                if _tables_differ(
                    self._current(stage), build.build_stage(stage, exports, self.scope)
                ):
                    raise ValueError(
                        f"the {export} has changed; take it in as a revision first"
                    )

        run_concurrently(
            self.spark,
            *[partial(store_or_validate, *pair) for pair in _SHARED_STAGES.items()],
        )

    def _store_rows(self, delivery: str, exports: Exports) -> None:
        writes = []
        if PESTICIDE_EXPORT in exports:
            cleaned = cleaning.clean_pesticides(exports[PESTICIDE_EXPORT], self.scope)
            writes.append(partial(self.pesticides.append, delivery, cleaned))
        if SURVEYS.keys() & exports.keys():
            cleaned = cleaning.survey_figures(exports, self.scope)
            writes.append(partial(self.figures.append, delivery, cleaned))
        run_concurrently(self.spark, *writes)
        stored = [
            table.read_delivery(delivery) for table in (self.figures, self.pesticides)
        ]
        self.sums.append(delivery, panel.key_sums(*stored))

    def _recompute(self, step: str, delivery: str, adding: bool) -> None:
        """Upsert a new version of a delivery's keys, including its sums only if `adding`.

        Deleted keys get a tombstone: a version with null values.
        """
        delivery_sums = self.sums.read_delivery(delivery).withColumn(
            "other", F.lit(False)
        )
        other_sums = self.sums.read_matching(delivery).withColumn("other", F.lit(True))
        before_filter, after_filter = ("other", "true") if adding else ("true", "other")
        sum_exprs = {
            column: f"sum({column}) FILTER (WHERE {after_filter})"
            for column in panel.SUM_COLUMN_TYPES
        }
        presence_exprs = {
            "was_in": panel.has_panel_row_sql(before_filter),
            "is_in": panel.has_panel_row_sql(after_filter),
            "reported": "bool_or(NOT other AND n_reports > 0)",
        }
        sums = materialize(
            union_by_name([delivery_sums, other_sums])
            .groupBy(*KEY_COLUMNS)
            .agg(*agg_exprs(**sum_exprs, **presence_exprs))
        )

        shared_stages = map(self._current, _SHARED_STAGES)
        upserts = panel.with_shared_measures(
            panel.collapse_sums(sums), *shared_stages, self.scope
        )
        tombstones = sums.where("was_in AND NOT is_in").select(
            *KEY_COLUMNS, *presence_exprs
        )
        change_expr = (
            "IF(is_in, IF(was_in, 'updated', 'inserted'), 'deleted') AS change"
        )
        totals = sums.where("reported").selectExpr(*KEY_COLUMNS, "kg AS stored_kg")
        self._store_step(
            step,
            totals,
            union_by_name([upserts, tombstones]).selectExpr("*", change_expr),
        )

    def _store_step(
        self, step: str, totals: DataFrame, panel_changes: DataFrame
    ) -> None:
        """Upsert the totals and then the panel, so any step recorded in the panel is complete."""
        for table, df in [(self.totals, totals), (self.panel, panel_changes)]:
            table.merge(
                step, df.withColumn("version", F.lit(len(table.deliveries()) + 1))
            )


def _tables_differ(stored: DataFrame, incoming: DataFrame) -> bool:
    """Return whether two tables have different rows after rounding doubles to 9 decimal places."""
    rounded_exprs = [
        f"round({c}, 9) AS {c}" if dtype == "double" else c
        for c, dtype in stored.dtypes
    ]
    signed_dfs = [
        df.selectExpr(*rounded_exprs, f"{sign} AS sign")
        for df, sign in [(stored, 1), (incoming, -1)]
    ]
    count_diffs = (
        union_by_name(signed_dfs)
        .groupBy(*stored.columns)
        .agg(F.sum("sign").alias("surplus"))
    )
    return not count_diffs.where("surplus != 0").isEmpty()
