"""Helpers for persisting intermediate results to storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from furrow import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Track DataFrames returned by `materialize` so downstream operators do not checkpoint them again.
_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="furrow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/furrow/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = new_run_folder(spark, purpose)
    fs, path = filesystem.resolve(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so it is computed once and survives executor loss."""
    if df not in _checkpoints:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def store(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet for compression and column pruning.

    Upstream shuffle files are not needed after the write, so they are cleaned up immediately.
    The table is deleted when the application exits. Set `partition_by` to enable partition
    pruning on that column.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        output_df.write.parquet(folder, partitionBy=partition_by)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    fs, path = filesystem.resolve(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(folder))
