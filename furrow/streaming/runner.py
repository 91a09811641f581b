"""Helpers for writing a stream to a table and backfilling a stream from an existing table."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from furrow import filesystem
from furrow.operators.columns import require_columns
from furrow.session import get_parallelism

# Maximum input size per micro-batch, which also bounds the data reprocessed after a failure.
MAX_BATCH_BYTES = 32 * 2**30
_MIN_PART_ROWS = 10_000
_MAX_PART_ROWS = 1_000_000
# RocksDB lets state exceed memory, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) with callbacks to `store` a named batch and `read` the output.

    `store` returns False if it skipped an already written batch. The checkpoint and the tables in
    `folder` must be kept together, because batch IDs are specific to one checkpoint.
    """

    folder: str
    rows: DataFrame
    store: Callable[[str, DataFrame], bool]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a trigger such as `processingTime="5 minutes"`."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
        )
        with _stream_start_lock, _apply_state_store_settings(self.rows.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(f"batch{batch_id}", batch_df):
            # Force evaluation of the skipped batch, since Spark only commits state once it has run.
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset state store configs. A query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using an explicit schema.

    Each micro-batch reads at most `max_batch_bytes`, or a single file if it exceeds that limit.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(filesystem.escape_glob(folder), recursiveFileLookup=True)
    )


def backfill(
    spark: SparkSession, path: str, schema: str, landing_dir: str, num_batches: int
) -> DataFrame:
    """Stream a Parquet table in about `num_batches` micro-batches, or more to fit the size limit.

    A directory of part files is streamed in place, including files added later. The file source
    cannot split a single-file table, so it is first rewritten as part files in `landing_dir`.
    Rows added to that file since the last run are appended there. Raises ValueError if any of its
    rows were deleted or updated, because a stream cannot retract them.
    """
    source_df = spark.read.parquet(filesystem.escape_glob(path))
    columns = StructType.fromDDL(schema).names
    require_columns(source_df, columns, path)
    if filesystem.is_file(spark, path):
        path = _land_new_rows(
            source_df.select(*columns), path, landing_dir, num_batches
        )
    batch_bytes = math.ceil(filesystem.size(spark, path) / num_batches)
    return watch_folder(spark, path, schema, min(max(batch_bytes, 1), MAX_BATCH_BYTES))


def _land_new_rows(
    df: DataFrame, source_path: str, landing_dir: str, num_batches: int
) -> str:
    """Write new rows to one subfolder per source version and return the folder to stream from."""
    spark = df.sparkSession
    ready_dir = f"{landing_dir}/ready"
    version_dir = f"{ready_dir}/{filesystem.version(spark, source_path)}"
    if filesystem.exists(spark, version_dir):
        return ready_dir
    if filesystem.glob(spark, ready_dir, "*"):
        landed_df = spark.read.parquet(
            filesystem.escape_glob(ready_dir), recursiveFileLookup=True
        )
        if not landed_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{source_path} has lost or changed rows that were already streamed"
            )
        df = df.exceptAll(landed_df)

    # Write enough part files for each micro-batch to run several tasks.
    rows_per_batch = math.ceil(df.count() / num_batches)
    num_tasks = min(max(1, rows_per_batch // _MIN_PART_ROWS), get_parallelism(spark))
    rows_per_file = min(math.ceil(rows_per_batch / num_tasks), _MAX_PART_ROWS)
    staging_dir = f"{landing_dir}/pending/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    filesystem.publish_directory(spark, staging_dir, version_dir)
    return ready_dir
