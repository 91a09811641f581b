"""Locate and read Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from furrow import filesystem


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read `<name>.parquet`, or return None if it does not exist."""
    path = get_table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        return None
    return spark.read.parquet(filesystem.escape_glob(path))
