"""Incremental join of area and yield estimates that arrive on separate streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import salted_join
from furrow.plans import cleaning
from furrow.plans.incremental import ESTIMATES_SCHEMA
from furrow.sources.deliveries import AppendTable, KeyedTable
from furrow.sources.layouts import Exports
from furrow.sources.stages import ACREAGE_YIELD_STAGE, SCHEMAS
from furrow.streaming.runner import StreamJob
from furrow.study import DEFAULT_SCOPE, KEY_COLUMNS, Scope

SURVEY_SCHEMA = "year_raw STRING, state_raw STRING, value_raw STRING"


def pairing_job(
    surveys: Exports, folder: str, scope: Scope = DEFAULT_SCOPE
) -> StreamJob:
    """Build a job that appends each area-yield pair exactly once, when both sides have arrived.

    A match can arrive years late, so a stream-stream join would keep every estimate in executor
    state indefinitely and process each hot key in one task. Instead, estimates are stored in a
    table, and each batch is joined to the partitions containing its keys, salted to handle skew.
    """
    estimates_df = cleaning.survey_figures(surveys, scope)
    estimates_table = KeyedTable(
        estimates_df.sparkSession, f"{folder}/figures", ESTIMATES_SCHEMA
    )
    pairs_table = AppendTable(
        estimates_df.sparkSession, f"{folder}/table", SCHEMAS[ACREAGE_YIELD_STAGE]
    )

    def write_batch(batch_name: str, batch_df: DataFrame) -> bool:
        was_written = estimates_table.append(batch_name, batch_df)
        new_pairs_df = _join_new_pairs(
            estimates_table.read_matching(batch_name),
            estimates_table.read_delivery(batch_name),
        )
        pairs_table.append(batch_name, new_pairs_df)
        return was_written

    return StreamJob(
        folder,
        estimates_df.select(*KEY_COLUMNS, "metric", "estimate"),
        write_batch,
        pairs_table.read,
    )


def _join_new_pairs(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Join new areas to all yields, and existing areas to new yields, in a single join.

    `new_area` is added to the join key, and each new yield is replicated for both of its values.
    """

    def build_join_side(
        metric: str, existing_flags: list[bool], incoming_flags: list[bool]
    ) -> DataFrame:
        old_df, new_df = (
            cleaning.to_panel_units(df, metric).withColumn(
                "new_area", F.explode(F.lit(flags))
            )
            for df, flags in [
                (existing_df, existing_flags),
                (incoming_df, incoming_flags),
            ]
        )
        return old_df.unionByName(new_df)

    areas_df = build_join_side("area", [False], [True])
    yields_df = build_join_side("yield", [True], [True, False])
    return salted_join(areas_df, yields_df, [*KEY_COLUMNS, "new_area"]).drop("new_area")
