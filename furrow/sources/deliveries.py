"""Parquet tables that are updated incrementally, one named delivery (batch) at a time.

Each delivery is written to a new numbered folder and is committed only once Spark has marked that
folder complete. Nothing is modified in place, so an interrupted write leaves the table unchanged.
Writes are idempotent by delivery name. Concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow import filesystem
from furrow.operators.columns import agg_exprs, create_literal_df
from furrow.operators.joins import broadcast_if_small
from furrow.study import KEY_COLUMNS

log = logging.getLogger(__name__)

_FOLDER_NAME_PATTERN = re.compile(
    r"/(?P<number>\d+)-(?P<kind>delta|snapshot|retraction)-(?P<name>[^/]*)$"
)


class _DeliveryFolder(NamedTuple):
    path: str
    number: int
    kind: str
    delivery: str


class _DeliveryTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def deliveries(self) -> list[str]:
        """Return the names of the active deliveries, oldest first."""
        return [folder.delivery for folder in self._standing()]

    def _started(self) -> list[_DeliveryFolder]:
        """List all delivery folders in order, including uncommitted ones."""
        matches = map(
            _FOLDER_NAME_PATTERN.search, filesystem.glob(self.spark, self.path, "*")
        )
        return [
            _DeliveryFolder(
                match.string,
                int(match["number"]),
                match["kind"],
                unquote_plus(match["name"]),
            )
            for match in matches
            if match
        ]

    def _complete(
        self, folders: Iterable[_DeliveryFolder]
    ) -> Iterator[_DeliveryFolder]:
        """Yield committed folders lazily: streams create thousands, and each check requires I/O."""
        return (
            folder
            for folder in folders
            if filesystem.is_complete(self.spark, folder.path)
        )

    def _standing(self) -> list[_DeliveryFolder]:
        """List the committed folders, excluding retracted deliveries."""
        folders = list(self._complete(self._started()))
        retracted = {
            folder.delivery for folder in folders if folder.kind == "retraction"
        }
        return [folder for folder in folders if folder.delivery not in retracted]

    def _folders_of(self, delivery: str) -> list[_DeliveryFolder]:
        return list(
            self._complete(f for f in self._started() if f.delivery == delivery)
        )

    def _scan(self, folders: Iterable[_DeliveryFolder]) -> DataFrame:
        return self._read([folder.path for folder in folders])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        escaped_paths = map(filesystem.escape_glob, paths)
        return self.spark.read.schema(self.schema).parquet(
            *escaped_paths, recursiveFileLookup=True
        )

    def _write(self, delivery: str, kind: str, df: DataFrame) -> None:
        # Uncommitted folders keep their sequence numbers, so a retry never writes into one.
        next_number = max((folder.number for folder in self._started()), default=0) + 1
        folder = f"{self.path}/{next_number:010d}-{kind}-{quote_plus(delivery)}"
        self._save(df.to(StructType.fromDDL(self.schema)), folder)
        log.info("Stored %s", folder)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class AppendTable(_DeliveryTable):
    """A table that appends each delivery exactly once."""

    def append(self, delivery: str, df: DataFrame) -> bool:
        """Append `df`. Return False without writing if the delivery is already committed."""
        if self._folders_of(delivery):
            return False
        self._write(delivery, "delta", df)
        return True

    def retract(self, delivery: str) -> None:
        """Soft-delete a delivery, if present. Its name stays reserved, so a replay is skipped."""
        if delivery in self.deliveries():
            self._write(delivery, "retraction", self._read([]))

    def read(self) -> DataFrame:
        """Read the rows of all active deliveries."""
        return self._scan(self._standing())

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read one delivery, even if retracted. An unknown delivery returns an empty DataFrame."""
        return self._scan(self._folders_of(delivery))


class KeyedTable(AppendTable):
    """An append table optimised for lookups by panel key.

    Each delivery is partitioned by year and state hash bucket, and sorted by state within partitions.
    """

    _PART = "concat(year, '_', pmod(hash(state), 4)) AS part"

    def read_matching(self, delivery: str) -> DataFrame:
        """Read the rows of other active deliveries that share a key with `delivery`.

        The scan is pruned to this delivery's partitions, and predicate pushdown skips row groups
        outside its range of states.
        """
        partitions = {
            part
            for folder in self._folders_of(delivery)
            for part in self._parts(folder)
        }
        others = [folder for folder in self._standing() if folder.delivery != delivery]
        paths = [
            f"{folder.path}/{part}"
            for folder in others
            for part in partitions & self._parts(folder)
        ]
        if not paths:
            return self._read([])
        keys_df = broadcast_if_small(
            self.read_delivery(delivery).select(*KEY_COLUMNS).distinct()
        )
        min_state, max_state = keys_df.selectExpr("min(state)", "max(state)").first()
        return (
            self._read(paths)
            .where(F.col("state").between(min_state, max_state))
            .join(keys_df, KEY_COLUMNS, "semi")
        )

    def _parts(self, folder: _DeliveryFolder) -> set[str]:
        partition_paths = filesystem.glob(self.spark, folder.path, "part=*")
        return {path.rpartition("/")[2] for path in partition_paths}

    def _save(self, df: DataFrame, folder: str) -> None:
        partitioned_df = df.selectExpr("*", self._PART).hint("rebalance", "part")
        partitioned_df.sortWithinPartitions("part", "state").write.partitionBy(
            "part"
        ).parquet(folder)


class UpsertTable(_DeliveryTable):
    """A merge-on-read table with one row per key that upserts each delivery exactly once.

    `merge_exprs` maps each non-key column to the SQL aggregate that merges rows with the same key;
    it must be associative. A merge normally writes a delta with only the affected keys, and reads
    apply these deltas to the latest snapshot. Once `max_deltas` have accumulated, the next merge
    compacts the table into a new snapshot; with 0, every merge does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str],
        max_deltas: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys
        self.combine = merge_exprs
        self.max_deltas = max_deltas

    def merge(self, delivery: str, df: DataFrame) -> bool:
        """Upsert `df`, which may contain duplicate keys.

        Return False without writing if the delivery is already committed.
        """
        if self._folders_of(delivery):
            return False
        live_folders = self._live()
        if 0 < len(live_folders) <= self.max_deltas:
            self._write(delivery, "delta", self._combined(df))
        else:
            existing_df = self._scan(live_folders)
            union_df = existing_df.unionByName(df.select(*existing_df.columns))
            self._write(delivery, "snapshot", self._combined(union_df))
        return True

    def read(self) -> DataFrame:
        """Read the current state of the table, with one row per key."""
        live_folders = self._live()
        return (
            self._combined(self._scan(live_folders))
            if len(live_folders) > 1
            else self._scan(live_folders)
        )

    def superseded(self) -> list[str]:
        """List folders that new reads no longer need, so a retention policy can delete their data.

        Their completion markers must be kept: they record which deliveries are committed.
        """
        min_live_number = min((folder.number for folder in self._live()), default=0)
        return [
            f.path
            for f in self._complete(self._started())
            if f.number < min_live_number
        ]

    def _live(self) -> list[_DeliveryFolder]:
        """List the latest snapshot and all subsequent deltas."""
        live_folders = []
        for folder in self._complete(reversed(self._started())):
            live_folders.insert(0, folder)
            if folder.kind == "snapshot":
                break
        return live_folders

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*agg_exprs(**self.combine))
