"""Incremental document counts per line hash, stored as LSM-style levels of sorted runs.

A run is a bucketed Parquet table sorted by ``line_hash``. All runs use the same bucketing, so Spark can sort-merge
join a batch against them without shuffling any run.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.documents import get_shuffle_partitions
from eventmill.sources import files

_RUN_SCHEMA = "line_hash binary, n_docs long"
_RUN_PATH_PATTERN = re.compile(
    r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+/_SUCCESS$"
)


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    folder: str


class LineCountStore:
    """A store of sorted runs under ``folder``, used to find lines that occur in at least ``min_docs`` documents.

    When a level reaches ``fanout`` runs, they are compacted into one run at the next level. A run is committed once
    its write succeeds, so an interrupted job can be safely restarted. Superseded runs are ignored, not deleted.
    A folder must always be opened with the same ``min_docs``, and by one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.min_docs = min_docs
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Each batch belongs to exactly one."""
        committed_runs = [
            Run(
                *map(int, _RUN_PATH_PATTERN.search(marker_path).groups()),
                marker_path.removesuffix("/_SUCCESS"),
            )
            for marker_path in files.glob(self.spark, f"{self.folder}/level*/_SUCCESS")
        ]
        active_runs = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add one batch's ``n_docs`` per ``line_hash``. Batch ids must increase; a replayed batch is skipped.

        The batch is first anti-joined against lines that are already frequent in an existing run. Their counts no
        longer matter, and skipping them avoids rewriting boilerplate with every batch.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            buckets = runs[0].buckets if runs else get_shuffle_partitions(self.spark)
            new_counts = counts.select("line_hash", "n_docs").repartition(
                buckets, "line_hash"
            )
            for run in runs:
                frequent_lines = self._read(run).filter(
                    F.col("n_docs") >= self.min_docs
                )
                new_counts = new_counts.join(
                    frequent_lines.hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_counts, 0, batch_id, batch_id, buckets)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every line that occurs in at least ``min_docs`` documents across all batches."""
        totals = (
            self._union(self.runs())
            .groupBy("line_hash")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        return totals.filter(F.col("n_docs") >= self.min_docs).select("line_hash")

    def _compact(self) -> None:
        while (
            len(runs_to_merge := self.runs()[-self.fanout :]) == self.fanout
            and runs_to_merge[0].level == runs_to_merge[-1].level
        ):
            level, first_batch, _, buckets, _ = runs_to_merge[0]
            grouped = (
                self._union(runs_to_merge)
                .repartition(buckets, "line_hash")
                .groupBy("line_hash")
            )
            totals = grouped.agg(F.sum("n_docs").alias("n_docs"))
            self._write(
                totals, level + 1, first_batch, runs_to_merge[-1].last_batch, buckets
            )

    def _union(self, runs: list[Run]) -> DataFrame:
        empty_df = self.spark.sql("SELECT X'' AS line_hash, 0L AS n_docs WHERE false")
        return reduce(DataFrame.unionByName, map(self._read, runs), empty_df)

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        buckets: int,
    ) -> None:
        folder = f"{self.folder}/level{level}-batches{first_batch}to{last_batch}-buckets{buckets}-{uuid.uuid4().hex}"
        with self._table_name() as name:
            counts.write.bucketBy(buckets, "line_hash").sortBy("line_hash").saveAsTable(
                name, "parquet", path=folder
            )

    def _read(self, run: Run) -> DataFrame:
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
                f"INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog, so runs are temporarily registered as external tables.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
