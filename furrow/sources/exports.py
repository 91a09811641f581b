"""Read raw exports from a data folder of Parquet tables or published source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import filesystem
from furrow.operators.keys import union_by_name
from furrow.session import map_concurrently
from furrow.sources import layouts
from furrow.sources.large_files import read_delimited
from furrow.sources.layouts import (
    ADOPTION_EXPORT,
    ADOPTION_RELEASE,
    FILE_NAMES,
    PREFERRED_RELEASE,
)
from furrow.sources.parquet import find_table

AREA_REGISTER = "reporting_areas"
STATE_REGISTER = "us_states"


def read_exports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables concurrently, since each triggers a small schema inference job."""
    dfs = map_concurrently(spark, lambda name: read_table(spark, data_dir, name), names)
    return dict(zip(names, dfs))


def has_export(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a panel input exists in `data_dir` as a Parquet table or a source file."""
    table_name = ADOPTION_EXPORT if name == ADOPTION_RELEASE else name
    patterns = f"{table_name}.parquet", FILE_NAMES[table_name]
    return any(filesystem.glob(spark, data_dir, pattern) for pattern in patterns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, falling back to the export's published source files."""
    table_name = ADOPTION_EXPORT if name == ADOPTION_RELEASE else name
    df = find_table(spark, data_dir, table_name)
    if df is not None:
        return filter_preferred_release(df) if name == ADOPTION_RELEASE else df

    if table_name not in FILE_NAMES:
        raise FileNotFoundError(f"{data_dir} has no {table_name}.parquet")
    paths = filesystem.glob(spark, data_dir, FILE_NAMES[table_name])
    if not paths:
        raise FileNotFoundError(
            f"{data_dir} has neither {table_name}.parquet nor {FILE_NAMES[table_name]}"
        )
    paths_by_name = {path.rpartition("/")[2]: path for path in paths}
    if name == ADOPTION_EXPORT:
        return union_by_name(
            layouts.ADOPTION_LAYOUT.bind(read_delimited(spark, path)).withColumn(
                "file_name", F.lit(file_name)
            )
            for file_name, path in paths_by_name.items()
        )
    return read_delimited(spark, paths_by_name.get(PREFERRED_RELEASE, max(paths)))


def filter_preferred_release(
    releases_df: DataFrame, preferred: str = PREFERRED_RELEASE
) -> DataFrame:
    """Filter to the preferred adoption release, falling back to the latest one."""
    df = layouts.RELEASES_LAYOUT.bind(releases_df)
    preferred_df = df.where(F.col("file_name") == preferred)
    if not preferred_df.isEmpty():
        return preferred_df
    latest_release = df.agg(layouts.best_release(preferred)).first()[0]
    if latest_release is None:
        raise FileNotFoundError(
            f"there is no release named {FILE_NAMES[ADOPTION_EXPORT]}"
        )
    return df.where(F.col("file_name") == latest_release)
