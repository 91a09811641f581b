"""SparkSession setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from furrow import filesystem

MAX_CONCURRENT_JOBS = 8
# A job shuffles up to about four times the size of its compressed input.
INPUT_BYTES_PER_SHUFFLE_TASK = 128 * 2**20
MAX_SHUFFLE_TASKS = 100_000

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even when the next aggregation would have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites makes building a plan about four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also run on a caller-provided session."""
    builder = SparkSession.builder.appName("furrow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the input size and cores, unless already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        partitions_by_size = (
            filesystem.size(spark, data_dir) // INPUT_BYTES_PER_SHUFFLE_TASK
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            min(partitions_by_size, MAX_SHUFFLE_TASKS),
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is unrelated to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
