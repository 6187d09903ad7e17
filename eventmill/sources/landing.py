"""Landing zone for raw downloaded lines, partitioned as ``export_day=<day>/run_id=<run>``.

A rerun downloads the full day again, so the run with the highest id supersedes all earlier runs for that day.
"""

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from eventmill.errors import JobError
from eventmill.sources import files
from eventmill.sources.tables import create_small_dataframe

LINE_SCHEMA = "line_text string, export_day date, run_id bigint"

BYTES_PER_BATCH = 256 << 30

_LINES_PER_FILE = 250_000
_ENCODED_PREFIX = "\x1eencoded:"
_MAX_FILE_AGE = "36500d"


class MalformedExtract(JobError):
    """Raised when a job in strict mode encounters a line that is not a valid event."""


class Run(NamedTuple):
    """A single download of one export day."""

    export_day: date
    run_id: int

    def folder(self, landing: str) -> str:
        return f"{landing}/export_day={self.export_day}/run_id={self.run_id}"


def line_writer(lines: DataFrame, compressed: bool = False) -> DataFrameWriter:
    """Return an overwrite-mode text writer that stores ``line_text`` losslessly.

    A line feed would split a line and readers strip a leading byte-order mark, so such lines are percent-encoded
    and tagged with a prefix. ``compressed`` output uses gzip, which is not splittable, so files are kept small
    enough for a single task.
    """
    text = F.col("line_text")
    needs_encoding = (
        text.contains("\n")
        | text.startswith("\ufeff")
        | text.startswith(_ENCODED_PREFIX)
    )
    stored_text = F.when(
        needs_encoding, F.concat(F.lit(_ENCODED_PREFIX), F.url_encode(text))
    ).otherwise(text)
    writer = lines.withColumn("line_text", stored_text).write.format("text")
    writer = writer.option("compression", "gzip" if compressed else "none")
    return writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=_LINES_PER_FILE
    ).mode("overwrite")


def _decode_lines(stored: DataFrame) -> DataFrame:
    text = F.col("line_text")
    decoded = F.when(
        text.startswith(_ENCODED_PREFIX),
        F.try_url_decode(F.substr(text, F.lit(len(_ENCODED_PREFIX) + 1))),
    )
    return stored.withColumn("line_text", F.coalesce(decoded, text))


def downloaded_bytes(stored: bytes) -> bytes:
    """Decode a stored line to its original bytes, for callers that read landing files directly."""
    encoded = stored.removeprefix(_ENCODED_PREFIX.encode())
    return (
        stored if encoded == stored else unquote_to_bytes(encoded.replace(b"+", b" "))
    )


def stage_lines(lines: DataFrame, landing: str, compressed: bool = False) -> None:
    """Write lines partitioned by day and run, without a shuffle. Only runs present in ``lines`` are overwritten."""
    writer = line_writer(lines.select("line_text", "export_day", "run_id"), compressed)
    writer.partitionBy("export_day", "run_id").save(landing)


def has_compressed_runs(spark: SparkSession, landing: str) -> bool:
    """Return whether any landing file is compressed. Readers support a mix of compressed and plain files."""
    return any(files.glob(spark, f"{landing}/export_day=*/run_id=*/*.gz"))


def list_landed_runs(spark: SparkSession, landing: str) -> list[Run]:
    """List all runs in the landing zone in sorted order, using only the partition paths."""
    return sorted(
        Run(
            date.fromisoformat(files.partition_value(folder, "export_day")),
            int(files.partition_value(folder, "run_id")),
        )
        for folder in files.glob(spark, f"{landing}/export_day=*/run_id=*")
    )


def latest_runs(spark: SparkSession, landing: str) -> dict[date, Run]:
    """Return the latest run for each day in the landing zone."""
    return {run.export_day: run for run in list_landed_runs(spark, landing)}


def read_runs(spark: SparkSession, landing: str, runs: Iterable[Run]) -> DataFrame:
    """Read the lines of the given runs without listing or scanning any other partition."""
    folders = [run.folder(landing) for run in runs]
    if not folders:
        return create_small_dataframe(spark, [], LINE_SCHEMA)
    return _decode_lines(
        spark.read.schema(LINE_SCHEMA)
        .option("basePath", landing)
        .text(folders, lineSep="\n")
    )


def read_all_runs(spark: SparkSession, landing: str) -> DataFrame:
    """Read all lines in the landing zone."""
    return read_runs(spark, landing, list_landed_runs(spark, landing))


def read_latest_runs(
    spark: SparkSession,
    landing: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Read the lines of each day's latest run, optionally within an inclusive date range."""
    runs = [
        run
        for day, run in latest_runs(spark, landing).items()
        if first_day <= day <= last_day
    ]
    return read_runs(spark, landing, runs)


def stream_lines(
    spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from the landing zone, regardless of file age. A backlog is split across micro-batches."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    )
    return _decode_lines(reader.text(landing, lineSep="\n"))


def stream_arrivals(
    spark: SparkSession, landing: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the export day and run id of each landing file without reading its contents."""
    schema = "path string, modificationTime timestamp, length long, content binary, export_day date, run_id long"
    reader = spark.readStream.format("binaryFile").schema(schema)
    file_stream = reader.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    ).load(landing)
    return file_stream.select("export_day", "run_id")


def first_and_latest_runs(lines: DataFrame) -> tuple[set[Run], set[Run]]:
    """Return the first and latest runs of each day in ``lines``. Collects one row per day to the driver."""
    run_bounds = (
        lines.groupBy("export_day").agg(F.min("run_id"), F.max("run_id")).collect()
    )
    return {Run(day, min_id) for day, min_id, _ in run_bounds}, {
        Run(day, max_id) for day, _, max_id in run_bounds
    }


def in_runs(runs: Collection[Run]) -> Column:
    """Return a predicate matching the given runs. The ``run_id`` filter enables Parquet predicate pushdown."""
    run_keys = sorted(f"{run.export_day}/{run.run_id}" for run in runs)
    run_ids = sorted(run.run_id for run in runs)
    return F.col("run_id").isin(run_ids) & F.concat_ws(
        "/", "export_day", "run_id"
    ).isin(run_keys)


def filter_latest_runs(lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to the latest run of each day."""
    return lines.filter(in_runs(first_and_latest_runs(lines)[1]))


def require_valid(parsed: DataFrame) -> None:
    """Raise ``MalformedExtract`` if any line is invalid."""
    if (
        invalid_row := parsed.filter(~F.col("valid"))
        .select("export_day", "run_id")
        .first()
    ):
        raise MalformedExtract(
            f"Run {invalid_row.run_id} of {invalid_row.export_day} has a line that is not an event."
        )


def quarantine_invalid(parsed: DataFrame, quarantine: str) -> None:
    """Write invalid lines to ``quarantine``, partitioned by day and run like the landing zone."""
    stage_lines(parsed.filter(~F.col("valid")), quarantine)
