"""Versioned Parquet tables that support atomic, idempotent updates without a table format.

Each update is written to a new ``version=<n>`` folder and becomes visible only once its commit marker exists. An
interrupted update can be retried, and retrying a committed one is a no-op. Concurrent writers are not supported.
Superseded versions remain on disk, as this module never deletes them.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmill.operators.joins import semi_join
from eventmill.sources import files
from eventmill.sources.tables import write_table

_MARKER = "_committed"


class AppendTable:
    """An append-only table in which each version adds rows."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        markers = files.glob(self.spark, f"{self.path}/version=*/{_MARKER}")
        return sorted(
            int(files.partition_value(marker, "version")) for marker in markers
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as ``version``. Does nothing if that version is already committed."""
        if version not in self.versions():
            write_table(df, self.folder(version), self.partition_by)
            files.publish_text(
                self.spark, f"{self.folder(version)}/{_MARKER}", df.schema.json()
            )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._scan([self.folder(version) for version in self.versions()]).drop(
            "version"
        )

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._scan([self.folder(version)]).drop("version")

    def folder(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self.path}/version={version}"

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read ``folders`` with a ``version`` column. The schema comes from the marker, as a version may be empty."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        latest_folder = self.folder(versions[-1])
        with files.open_lines(self.spark, f"{latest_folder}/{_MARKER}") as lines:
            schema = StructType.fromJson(json.loads(next(lines))).add("version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(folders or [latest_folder])).select(*schema.names)


class PartitionedTable(AppendTable):
    """A table in which each version overwrites only the partitions it contains. Reads are plain scans."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path, [partition_column])
        self.column = partition_column

    def read(self) -> DataFrame:
        latest_partitions = {
            files.partition_value(folder, self.column): folder
            for version in self.versions()
            for folder in files.glob(
                self.spark, f"{self.folder(version)}/{self.column}=*"
            )
        }
        return self._scan(list(latest_partitions.values())).drop("version")


class KeyedTable(AppendTable):
    """A merge-on-read table in which each version upserts or deletes rows by key.

    A merge writes only the changed rows, and a read returns the latest row per key. Every ``snapshot_every``-th
    version is a full snapshot, so a read never scans more than that many versions. Rows are hash-partitioned into
    buckets by the first key. The bucket count is part of the storage layout and cannot be changed later.
    """

    snapshot_every = 16

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], num_buckets: int = 1
    ):
        super().__init__(spark, path, [f"bucket_of_{num_buckets}"])
        self.keys, self.buckets = keys, num_buckets

    def merge(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes`` (at most one row per key), deleting keys whose optional ``deleted`` column is true."""
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        if version % self.snapshot_every == 0 and self.versions():
            changes = self._newest(
                self._recent_changes().unionByName(
                    changes.withColumn("version", F.lit(version))
                )
            )
        bucketed = changes.withColumn(*self.partition_by, self._bucket())
        self.commit(bucketed.hint("rebalance", *self.partition_by), version)

    def read(self) -> DataFrame:
        return self._newest(self._recent_changes()).drop("deleted")

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Read rows matching ``wanted``, whose columns must be a prefix of the keys. Other buckets are pruned."""
        return self._newest(
            semi_join(self._recent_changes(self._buckets_of(wanted)), wanted)
        ).drop("deleted")

    def _buckets_of(self, wanted: DataFrame) -> list[int]:
        return [row[0] for row in wanted.select(self._bucket()).distinct().collect()]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))

    def _recent_changes(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        versions = self.versions()
        snapshot_version = max(
            (version for version in versions if version % self.snapshot_every == 0),
            default=0,
        )
        changes = self._scan(
            [
                self.folder(version)
                for version in versions
                if version >= snapshot_version
            ]
        )
        if bucket_ids is not None:
            changes = changes.filter(F.col(*self.partition_by).isin(bucket_ids))
        return changes.drop(*self.partition_by)

    def _newest(self, changes: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            changes.withColumn("_age", rank)
            .filter((F.col("_age") == 1) & ~F.col("deleted"))
            .drop("_age", "version")
        )


class ReducedTable(KeyedTable):
    """A keyed table that aggregates rows per key instead of replacing them, so merges need no existing-row lookup.

    A merge may contain any number of rows per key and never deletes. ``reduce_fn`` aggregates each key's rows into
    one, on read and when writing a snapshot. It must be commutative and associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        num_buckets: int = 1,
    ):
        super().__init__(spark, path, keys, num_buckets)
        self.reduce = reduce_fn

    def read_buckets(self, wanted: DataFrame) -> DataFrame:
        """Read all unaggregated rows in the buckets for the first-key values in ``wanted``, as a plain scan."""
        return self._recent_changes(self._buckets_of(wanted)).drop("deleted", "version")

    def _newest(self, changes: DataFrame) -> DataFrame:
        return self.reduce(changes.drop("deleted", "version")).withColumn(
            "deleted", F.lit(False)
        )
