"""Streaming jobs that process all currently available rows.

Rerunning with the same `out_dir` resumes where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.session import map_concurrently
from furrow.sources.layouts import PESTICIDE_EXPORT, SURVEYS
from furrow.sources.parquet import get_table_path
from furrow.sources.small_files import FILE_TABLE
from furrow.streaming import files, pesticides, surveys
from furrow.streaming.runner import backfill
from furrow.workspace import new_run_folder

BATCHES = 3


def _create_backfill_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    out_dir: str,
    batches: int,
) -> DataFrame:
    return backfill(
        spark,
        get_table_path(data_dir, name),
        schema,
        f"{out_dir}/landing/{name}",
        batches,
    )


def stream_ingest_pesticides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean and deduplicate a stream of pesticide reports."""
    out_dir = out_dir or new_run_folder(spark, "stream")
    schema = pesticides.FULL_REPORT_SCHEMA
    reports_df = _create_backfill_stream(
        spark, data_dir, PESTICIDE_EXPORT, schema, out_dir, batches
    )
    return pesticides.ingest_job(reports_df, out_dir).catch_up()


def stream_pesticide_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Keep the panel's pesticide totals up to date from a stream of reports."""
    out_dir = out_dir or new_run_folder(spark, "stream")
    schema = pesticides.REPORT_SCHEMA
    reports_df = _create_backfill_stream(
        spark, data_dir, PESTICIDE_EXPORT, schema, out_dir, batches
    )
    return pesticides.totals_job(reports_df, out_dir).catch_up()


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the monthly volume, lateness and quality of incoming pesticide reports."""
    out_dir = out_dir or new_run_folder(spark, "stream")
    schema = pesticides.REPORT_SCHEMA
    reports_df = _create_backfill_stream(
        spark, data_dir, PESTICIDE_EXPORT, schema, out_dir, batches
    )
    return pesticides.monitor_job(reports_df, out_dir).catch_up()


def stream_area_yield_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join area and yield estimates as they arrive on four separate streams."""
    out_dir, schema = out_dir or new_run_folder(spark, "stream"), surveys.SURVEY_SCHEMA
    streams = map_concurrently(
        spark,
        lambda name: _create_backfill_stream(
            spark, data_dir, name, schema, out_dir, batches
        ),
        SURVEYS,
    )
    return surveys.pairing_job(dict(zip(SURVEYS, streams)), out_dir).catch_up()


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Validate and register each incoming file exactly once."""
    out_dir = out_dir or new_run_folder(spark, "stream")
    files_df = _create_backfill_stream(
        spark, data_dir, FILE_TABLE, files.FILE_SCHEMA, out_dir, batches
    )
    return files.intake_job(files_df, out_dir).catch_up()
