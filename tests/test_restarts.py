"""Tests for failure recovery, idempotency and out-of-order input in builds, merges and streams."""

import dataclasses
import gzip
import os
import shutil
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from furrow.jobs import revisions as revision_jobs
from furrow.jobs import streams, trends
from furrow.plans import cleaning, revisions
from furrow.plans.build import STAGE_MEASURES, build_panels
from furrow.plans.incremental import IncrementalPanel
from furrow.sources.exports import read_exports, read_table
from furrow.sources.layouts import (
    ADOPTION_EXPORT,
    EROSION_EXPORT,
    PANEL_INPUTS,
    PESTICIDE_EXPORT,
    SURVEYS,
)
from furrow.sources.stages import StageFolder
from furrow.streaming import files, pesticides, surveys
from furrow.streaming.runner import watch_folder
from furrow.study import EROSION
from tests.awkward_tables import write_tables
from tests.plain_files import compute_expected_results
from tests.support import assert_same_rows, run_reference_sql


def list_files_recursively(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_stages_are_reused_only_when_all_are_complete(spark, awkward_data, tmp_path):
    all_exports = read_exports(spark, awkward_data, *PANEL_INPUTS)
    corn_only = all_exports | {"soy_area": all_exports["soy_area"].where("false")}

    def build(exports, **options):
        build_result = build_panels(spark, lambda: exports, str(tmp_path), **options)
        return (
            build_result.stages_rebuilt,
            build_result.collapsed.select("crop").distinct().count(),
        )

    def list_stage_files():
        return [
            list_files_recursively(tmp_path / "processed" / stage)
            for stage in STAGE_MEASURES
        ]

    assert build(corn_only) == (4, 1)
    stage_files = list_stage_files()
    panel_files = list_files_recursively(tmp_path / "analysis")
    assert build(all_exports) == (0, 1)
    assert (
        list_stage_files() == stage_files
        and list_files_recursively(tmp_path / "analysis") != panel_files
    )

    (tmp_path / "processed/erosion/_SUCCESS").unlink()
    assert build(all_exports) == (4, 2)
    assert all(new != old for new, old in zip(list_stage_files(), stage_files))
    assert build(corn_only, refresh=True) == (4, 1)


def test_gzip_build_matches_plain_csv_at_under_half_the_size(
    spark, small_data, tmp_path
):
    exports = read_exports(spark, small_data, *PANEL_INPUTS)
    csv_build = build_panels(
        spark, lambda: exports, f"{tmp_path}/plain", file_format="csv"
    )
    gzip_build = build_panels(spark, lambda: exports, f"{tmp_path}/packed")
    csv_bytes, gzip_bytes = (
        sum(path.stat().st_size for path in tmp_path.glob(f"{name}/*/*/part-*"))
        for name in ("plain", "packed")
    )
    assert gzip_bytes < csv_bytes / 2
    assert_same_rows(gzip_build.panel, csv_build.panel)
    assert_same_rows(gzip_build.collapsed, csv_build.collapsed)

    part_files = tmp_path.glob("packed/processed/panel/*.csv.gz")
    headers = {
        gzip.decompress(path.read_bytes()).decode().split("\n")[0]
        for path in part_files
    }
    assert headers == {",".join(gzip_build.panel.columns)}

    resumed_build = build_panels(spark, lambda: exports, f"{tmp_path}/plain")
    assert resumed_build.stages_rebuilt == 0
    assert_same_rows(resumed_build.panel, gzip_build.panel)


def test_failed_refresh_forces_rebuild_of_all_stages(spark, awkward_data, tmp_path):
    all_exports = read_exports(spark, awkward_data, *PANEL_INPUTS)
    initial_exports = all_exports | {"soy_area": all_exports["soy_area"].where("false")}
    failing_exports = all_exports | {
        "soy_area": all_exports["soy_area"].where("raise_error('stopped') IS NULL")
    }
    build_panels(spark, lambda: initial_exports, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        build_panels(spark, lambda: failing_exports, str(tmp_path), refresh=True)
    assert len(list(tmp_path.glob("processed/*/_SUCCESS"))) == 5

    build_result = build_panels(spark, lambda: all_exports, str(tmp_path))
    assert build_result.stages_rebuilt == 4
    assert_same_rows(
        build_result.collapsed, run_reference_sql(awkward_data, "collapse_panel")
    )


def test_incremental_panel_applies_single_source_deliveries(
    spark, awkward_data, tmp_path
):
    exports = read_exports(spark, awkward_data, *PANEL_INPUTS)
    late_exports = {
        name: exports.pop(name) for name in ["corn_yield", PESTICIDE_EXPORT]
    }
    panel = IncrementalPanel(spark, str(tmp_path))
    panel.apply("first", exports)
    panel.apply("yields", {"corn_yield": late_exports["corn_yield"]})
    changes_df = panel.read().select("crop", "change_type").distinct()
    assert_same_rows(changes_df, [("corn", "inserted"), ("soybeans", "kept")])

    panel.apply("pesticides", {PESTICIDE_EXPORT: late_exports[PESTICIDE_EXPORT]})
    files_before = list_files_recursively(tmp_path)
    IncrementalPanel(spark, str(tmp_path)).apply("pesticides", late_exports)
    assert list_files_recursively(tmp_path) == files_before
    assert_same_rows(
        panel.read().drop("change_type"),
        run_reference_sql(awkward_data, "collapse_panel"),
    )
    trends_df = trends.trend_by_year_crop(spark, str(tmp_path))
    assert_same_rows(trends_df, run_reference_sql(awkward_data, "trend_by_year_crop"))
    with pytest.raises(ValueError, match="erosion_export has changed"):
        panel.apply("revised", {EROSION_EXPORT: exports[EROSION_EXPORT].limit(1)})


def test_retraction_is_idempotent_and_preserves_later_deliveries(
    spark, awkward_data, tmp_path
):
    exports = read_exports(spark, awkward_data, *PANEL_INPUTS)
    late_exports = {PESTICIDE_EXPORT: exports.pop(PESTICIDE_EXPORT)}
    bad_estimates_df = spark.sql(
        "VALUES ('2007', 'Iowa', '1e15'), ('2007', 'Nowhere', '1') AS t(Year, State, Value)"
    )
    panel = IncrementalPanel(spark, str(tmp_path))
    panel.apply("first", exports)
    panel.apply(
        "wrong", {"corn_area": bad_estimates_df, "corn_yield": bad_estimates_df}
    )
    panel.apply("later", late_exports)
    history_files = panel.sums.read_matching("wrong").inputFiles()
    assert history_files and all("part=2007_" in path for path in history_files)

    report_df = revision_jobs.retract_delivery(spark, str(tmp_path), delivery="wrong")
    changes_df = report_df.where("change_type IN ('updated', 'deleted')").select(
        "state", "change_type"
    )
    assert_same_rows(changes_df, [("Iowa", "updated"), ("Nowhere", "deleted")])
    files_before = list_files_recursively(tmp_path)
    panel.retract("wrong")
    assert list_files_recursively(tmp_path) == files_before
    assert_same_rows(
        panel.read().drop("change_type"),
        run_reference_sql(awkward_data, "collapse_panel"),
    )
    assert_same_rows(
        panel.read_totals(), run_reference_sql(awkward_data, "sum_pesticide")
    )
    with pytest.raises(ValueError, match="no delivery 'unknown'"):
        panel.retract("unknown")


def test_erosion_revision_updates_only_affected_keys(spark, awkward_data, tmp_path):
    exports = read_exports(spark, awkward_data, *PANEL_INPUTS)
    late_exports = {PESTICIDE_EXPORT: exports.pop(PESTICIDE_EXPORT)}
    panel = IncrementalPanel(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no panel to revise"):
        panel.revise("survey", exports)
    panel.apply("first", exports | {EROSION_EXPORT: exports[EROSION_EXPORT].limit(0)})

    report_df = revision_jobs.revise_shared_inputs(
        spark, awkward_data, str(tmp_path), "survey"
    )
    changes_df = report_df.select("change_type", F.col(EROSION).isNotNull()).distinct()
    assert_same_rows(changes_df, [("updated", True), ("kept", False)])
    files_before = list_files_recursively(tmp_path)
    panel.revise("survey", exports)
    assert list_files_recursively(tmp_path) == files_before

    panel.apply("later", late_exports | {EROSION_EXPORT: exports[EROSION_EXPORT]})
    assert_same_rows(
        panel.read().drop("change_type"),
        run_reference_sql(awkward_data, "collapse_panel"),
    )


def test_panel_as_of_uses_latest_estimates_before_cutoff(spark, tmp_path):
    def make_survey_rows(*versions):
        return [
            (None, "2005", None, "Iowa", value, datetime(year, 6, 1))
            for value, year in versions
        ]

    pesticide_row = (None, "Iowa", "A", "2005", "kg", "8", *[None] * 9)
    data_dir = write_tables(
        tmp_path,
        corn_area=make_survey_rows(("10", 2005), ("20", 2006), ("30", 2009)),
        corn_yield=make_survey_rows(("150", 2005)),
        soy_area=make_survey_rows(("5", 2005)),
        soy_yield=make_survey_rows(("40", 2009)),
        pesticide_export=[
            (*pesticide_row, datetime(year, 6, 1)) for year in (2005, 2006, 2009)
        ],
    )
    snapshot_df = revision_jobs.panel_as_of(spark, data_dir, "2008-01-01")
    columns = ["crop", "acres_harvested", "yield_bu_per_acre", "pesticide_kg_total"]
    assert_same_rows(snapshot_df.select(columns), [("corn", 20, 150, 16)])
    history_df = revision_jobs.estimate_history(spark, data_dir, data_dir)
    assert_same_rows(
        StageFolder(spark, data_dir, "parquet").read(revision_jobs.HISTORY), history_df
    )


@pytest.mark.parametrize(
    "job, result",
    [
        (revision_jobs.refresh_panel_incrementally, "collapse_panel"),
        (revision_jobs.upsert_latest_estimates, "upsert_latest_estimates"),
    ],
)
def test_folders_are_merged_as_named_deliveries(
    spark, awkward_data, tmp_path, job, result
):
    for batch_index in [0, 1, 2, 1]:
        folder = tmp_path / f"part{batch_index}"
        folder.mkdir(exist_ok=True)
        for name in [PESTICIDE_EXPORT, *SURVEYS]:
            write_input_batch(
                awkward_data, name, folder / f"{name}.parquet", batch_index
            )
        if batch_index == 0:
            for name in ADOPTION_EXPORT, EROSION_EXPORT:
                shutil.copy(f"{awkward_data}/{name}.parquet", folder)
        merged_df = job(spark, str(folder), f"{tmp_path}/table", delivery=folder.name)
    assert_same_rows(
        merged_df.drop("change_type"), run_reference_sql(awkward_data, result)
    )


def test_latest_estimates_upsert_is_idempotent_and_order_independent(
    spark, awkward_data, tmp_path
):
    estimates_df = cleaning.survey_figures(
        read_exports(spark, awkward_data, *SURVEYS), scope=None
    )
    table = revisions.open_latest_estimates_table(spark, str(tmp_path))
    is_old = "load_time < '2010-01-01'"
    for index, predicate in enumerate(
        [f"NOT {is_old}", is_old, "load_time IS NULL", is_old]
    ):
        table.merge(f"delivery {index}", estimates_df.where(predicate))
    assert_same_rows(
        table.read(), run_reference_sql(awkward_data, "upsert_latest_estimates")
    )


def test_out_of_order_merge_keeps_latest_release(spark, awkward_data, tmp_path):
    export_df = read_table(spark, awkward_data, ADOPTION_EXPORT)
    table = revisions.open_adoption_table(spark, str(tmp_path))
    for release in reversed(revisions.list_release_names(export_df)):
        table.merge(
            release,
            revisions.average_release_values(
                export_df.where(F.col("file_name") == release)
            ),
        )
    files_before = list_files_recursively(tmp_path)
    rerun_df = revision_jobs.merge_adoption_releases(spark, awkward_data, str(tmp_path))
    assert list_files_recursively(tmp_path) == files_before
    assert_same_rows(
        rerun_df, run_reference_sql(awkward_data, "merge_adoption_releases")
    )


def adapt_single_stream_job(make_job):
    return lambda inputs, folder: make_job(*inputs.values(), folder)


REPORT_SCHEMAS = {PESTICIDE_EXPORT: pesticides.FULL_REPORT_SCHEMA}
STREAMING_JOBS = {
    "stream_ingest_pesticides": (
        REPORT_SCHEMAS,
        adapt_single_stream_job(pesticides.ingest_job),
    ),
    "stream_pesticide_totals": (
        REPORT_SCHEMAS,
        adapt_single_stream_job(pesticides.totals_job),
    ),
    "stream_load_monitor": (
        REPORT_SCHEMAS,
        adapt_single_stream_job(pesticides.monitor_job),
    ),
    "ingest_acreage_yield": (
        dict.fromkeys(SURVEYS, surveys.SURVEY_SCHEMA),
        surveys.pairing_job,
    ),
    "stream_file_intake": (
        {"export_files": files.FILE_SCHEMA},
        adapt_single_stream_job(files.intake_job),
    ),
}


def write_input_batch(
    data_dir: str, table_name: str, folder: Path, batch_index: int
) -> None:
    """Write every third row of a table, starting at `batch_index`, to a Parquet file."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    folder.mkdir(exist_ok=True)
    pq.write_table(
        table.take(list(range(batch_index, len(table), 3))),
        folder / f"{batch_index}.parquet",
    )


@pytest.mark.parametrize("result", STREAMING_JOBS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward_data, tmp_path, result
):
    schemas, make_job = STREAMING_JOBS[result]

    def make_job_with_batches(*batch_indices):
        inputs = {}
        for name, schema in schemas.items():
            for batch_index in batch_indices:
                write_input_batch(awkward_data, name, tmp_path / name, batch_index)
            inputs[name] = watch_folder(spark, f"{tmp_path}/{name}", schema, 1)
        return make_job(inputs, f"{tmp_path}/job")

    initial_job = make_job_with_batches(0, 1)

    def write_then_fail(batch_name, batch_df):
        initial_job.store(batch_name, batch_df)
        if batch_name == "batch1":
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        dataclasses.replace(initial_job, store=write_then_fail).catch_up()

    expected = compute_expected_results(awkward_data).get(result) or run_reference_sql(
        awkward_data, result
    )
    assert_same_rows(make_job_with_batches(2).catch_up(), expected)
    assert_same_rows(make_job_with_batches().catch_up(), expected)


def test_multi_file_table_is_streamed_incrementally_in_place(
    spark, awkward_data, tmp_path
):
    for batch_index in range(3):
        write_input_batch(
            awkward_data, "export_files", tmp_path / "export_files.parquet", batch_index
        )
        # Backdate each file by another year to simulate an archive copied with mtimes preserved.
        mtime = time.time() - batch_index * 365 * 24 * 3600
        os.utime(
            tmp_path / f"export_files.parquet/{batch_index}.parquet", (mtime, mtime)
        )
        intake_df = streams.stream_file_intake(spark, str(tmp_path), f"{tmp_path}/job")
    assert_same_rows(
        intake_df, compute_expected_results(awkward_data)["stream_file_intake"]
    )
    assert not (tmp_path / "job/landing").exists()
    assert spark.read.parquet(f"{tmp_path}/job/rejected/*").count() == 3


def test_running_stream_ingests_files_with_old_mtime(spark, awkward_data, tmp_path):
    write_input_batch(awkward_data, "export_files", tmp_path / "in", 0)
    job = files.intake_job(
        watch_folder(spark, f"{tmp_path}/in", files.FILE_SCHEMA, 9), tmp_path
    )
    query = job.start()
    try:
        for batch_index in 1, 2:
            query.processAllAvailable()
            write_input_batch(awkward_data, "export_files", tmp_path, batch_index)
            os.utime(tmp_path / f"{batch_index}.parquet", (1e9, 1e9))
            os.link(
                tmp_path / f"{batch_index}.parquet",
                tmp_path / f"in/{batch_index}.parquet",
            )
        # The first call may return after a file listing that began before the last file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(), compute_expected_results(awkward_data)["stream_file_intake"]
    )


def test_single_file_stream_rerun_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        totals_df = streams.stream_pesticide_totals(spark, awkward_data, str(tmp_path))
    assert_same_rows(
        totals_df, run_reference_sql(awkward_data, "stream_pesticide_totals")
    )
    assert len(list(tmp_path.glob("table/*"))) == streams.BATCHES


@pytest.mark.parametrize("result", STREAMING_JOBS)
def test_single_file_stream_ingests_appended_rows_and_rejects_truncation(
    spark, awkward_data, tmp_path, result
):
    job = getattr(streams, result, streams.stream_area_yield_join)

    def run_on_fraction(fraction):
        for name in STREAMING_JOBS[result][0]:
            table = pq.read_table(f"{awkward_data}/{name}.parquet")
            pq.write_table(
                table.slice(0, int(len(table) * fraction)), tmp_path / f"{name}.parquet"
            )
        return job(spark, str(tmp_path), f"{tmp_path}/job", batches=1)

    run_on_fraction(0.5)
    expected = compute_expected_results(awkward_data).get(result) or run_reference_sql(
        awkward_data, result
    )
    assert_same_rows(run_on_fraction(1), expected)
    with pytest.raises(ValueError, match="lost or changed rows"):
        run_on_fraction(0.7)


def test_large_backlog_is_processed_in_size_limited_batches(
    spark, awkward_data, tmp_path, monkeypatch
):
    for batch_index in range(3):
        write_input_batch(
            awkward_data,
            PESTICIDE_EXPORT,
            tmp_path / f"{PESTICIDE_EXPORT}.parquet",
            batch_index,
        )
    monkeypatch.setattr("furrow.streaming.runner.MAX_BATCH_BYTES", 100)
    streams.stream_load_monitor(spark, str(tmp_path), f"{tmp_path}/job", batches=1)
    assert len(list(tmp_path.glob("job/table/*"))) == 3
