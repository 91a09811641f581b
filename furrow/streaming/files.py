"""Validate and register source files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.plans import intake
from furrow.sources.deliveries import AppendTable
from furrow.sources.small_files import count_data_records
from furrow.streaming.runner import StreamJob

_FILE_ID_SCHEMA = "file_id BIGINT, folder STRING, file_name STRING"
_VALIDATION_SCHEMA = f"{_FILE_ID_SCHEMA}, kind STRING, status STRING, missing STRING"

FILE_SCHEMA = f"{_FILE_ID_SCHEMA}, file_bytes BINARY"


def intake_job(files: DataFrame, folder: str) -> StreamJob:
    """Build a job that logs each file once in an audit table, and invalid files also in `rejected`."""
    spark = files.sparkSession
    audit_table = AppendTable(
        spark, f"{folder}/table", f"{_VALIDATION_SCHEMA}, n_records BIGINT"
    )
    rejected_table = AppendTable(spark, f"{folder}/rejected", _VALIDATION_SCHEMA)
    n_records = F.when(F.col("status") == "ok", count_data_records()).alias("n_records")
    validation_df = intake.validate_files(files).select(
        *intake.VALIDATION_COLUMNS, n_records
    )

    def write_batch(batch_name: str, batch_df: DataFrame) -> bool:
        was_written = audit_table.append(batch_name, batch_df)
        rejected_table.append(
            batch_name, intake.get_rejected_files(audit_table.read_delivery(batch_name))
        )
        return was_written

    return StreamJob(
        folder, validation_df, write_batch, lambda: audit_table.read().drop("missing")
    )
