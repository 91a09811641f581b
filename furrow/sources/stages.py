"""Staging tables: cleaned data that is fully overwritten on write and reloaded with its schema."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow import filesystem
from furrow.sources.plain import load_table
from furrow.study import EROSION, KEY_SCHEMA, MEASURES
from furrow.workspace import new_run_folder

log = logging.getLogger(__name__)

ADOPTION_STAGE = "gmo_adoption"
PESTICIDE_STAGE = "pesticides_le"
ACREAGE_YIELD_STAGE = "acreage_yield"
EROSION_STAGE = "erosion"
PANEL = "panel"
COLLAPSED_PANEL = "panel_collapsed"


def _build_keyed_schema(measures: list[str]) -> str:
    return ", ".join([KEY_SCHEMA, *[f"{m} DOUBLE" for m in measures]])


SCHEMAS = {
    ADOPTION_STAGE: "year INT, crop STRING, ht_pct DOUBLE, ir_pct DOUBLE",
    PESTICIDE_STAGE: (
        "year INT, state STRING, compound STRING, units STRING, pesticide_kg DOUBLE, crop STRING"
    ),
    ACREAGE_YIELD_STAGE: _build_keyed_schema(MEASURES[:4]),
    EROSION_STAGE: f"year INT, state STRING, {EROSION} DOUBLE",
    PANEL: _build_keyed_schema(MEASURES),
    COLLAPSED_PANEL: _build_keyed_schema(MEASURES),
}

# The only strings in these tables are canonical names without newlines, so their files are splittable.
_SINGLE_LINE_TABLES = {ADOPTION_STAGE, ACREAGE_YIELD_STAGE, PANEL, COLLAPSED_PANEL}
# Limits task size, since a compressed or multiline file must be read by a single task.
_MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COMPRESSED_CSV = "csv.gz"
_FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS,
    COMPRESSED_CSV: _CSV_OPTIONS
    | {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    "parquet": {},
}

# Marker file that records whether the last multi-table overwrite completed.
_SET_STATUS_FILE = "_SET_STATUS"
_STARTED, _FINISHED = "started", "finished"


@dataclass(frozen=True)
class StageFolder:
    """A staging folder with one subfolder per table, stored as CSV, gzipped CSV or Parquet.

    Both CSV formats include a header and differ only on write: either setting can read both.
    """

    spark: SparkSession
    path: str
    file_format: str = "csv"

    def __post_init__(self) -> None:
        if self.file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"stages are stored as 'csv.gz', 'csv' or 'parquet', not {self.file_format!r}"
            )

    @property
    def _source(self) -> str:
        return self.file_format.removesuffix(".gz")

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, file_format: str = "csv"
    ) -> "StageFolder":
        """Open the folder at `path`, defaulting to a new run folder in the shared workspace."""
        return cls(spark, path or new_run_folder(spark, "stages"), file_format)

    @classmethod
    def holding(cls, spark: SparkSession, path: str, name: str) -> "StageFolder | None":
        """Open `path` in the detected format of table `name`, or return None if it is not complete."""
        if not cls(spark, path).is_complete(name):
            return None
        is_parquet = filesystem.glob(spark, f"{path}/{name}", "part-00000-*.parquet")
        return cls(spark, path, "parquet" if is_parquet else "csv")

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the table's last write completed. A partial write counts as missing."""
        return filesystem.is_complete(self.spark, self.location(name))

    def has_set(self, names: Iterable[str]) -> bool:
        """Return whether all named tables are complete and no `replacing_set` is unfinished."""
        status = filesystem.read_text_file(self.spark, self.location(_SET_STATUS_FILE))
        return status in (None, _FINISHED) and all(map(self.is_complete, names))

    @contextmanager
    def replacing_set(self) -> Iterator[None]:
        """Track a multi-table overwrite so that `has_set` rejects a mix of old and new tables."""
        filesystem.write_text_file(
            self.spark, self.location(_SET_STATUS_FILE), _STARTED
        )
        yield
        filesystem.write_text_file(
            self.spark, self.location(_SET_STATUS_FILE), _FINISHED
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return it as read back from storage."""
        (
            df.write.format(self._source)
            .options(
                **_FORMAT_OPTIONS[self.file_format],
                maxRecordsPerFile=_MAX_ROWS_PER_FILE,
            )
            .mode("overwrite")
            .save(self.location(name))
        )
        log.info("Stored %s", self.location(name))
        return self._scan(name, df.schema)

    def read(self, name: str) -> DataFrame:
        """Read a fully written table, inferring the schema of CSV tables not listed in `SCHEMAS`."""
        if not self.is_complete(name):
            raise FileNotFoundError(
                f"{self.location(name)} is absent or only partly written"
            )
        if name in SCHEMAS:
            return self._scan(name, SCHEMAS[name])
        if self._source == "csv":
            return load_table(self.spark, self.location(name))
        return self.spark.read.parquet(filesystem.escape_glob(self.location(name)))

    def _scan(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.format(self._source).schema(schema)
        if self._source == "csv":
            is_multiline = name not in _SINGLE_LINE_TABLES
            reader = reader.options(
                **_CSV_OPTIONS, multiLine=is_multiline, mode="FAILFAST"
            )
        return reader.load(filesystem.escape_glob(self.location(name)))
