"""Read and write feature exports as CSV with a header row. Daily exports are partitioned as ``day=<day>``."""

import csv
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from eventmill.functions.encoders import PATH_PREFIX, STANDARD_PATHS
from eventmill.functions.names import quoted
from eventmill.parallel import run_concurrently
from eventmill.sources import files

# Export column names and types. The path indicators go between the leading and trailing columns.
LEADING_COLUMNS = {
    "distinct_id": StringType(),
    "conversationid": StringType(),
    "app_versionconsta": StringType(),
    "conversationindexconsta": LongType(),
    "conversationstartedatconsta": TimestampNTZType(),
    "valueabonbvoi": StringType(),
    "datelocaltimecomfirsta": TimestampNTZType(),
    "frequencysubcon": StringType(),
}
TRAILING_COLUMNS = {
    "hours_since_start": LongType(),
    "num_convo": LongType(),
    "hours_since_last": LongType(),
}

_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain line breaks, which makes files unsplittable, so keep each file small enough for one task.
_WRITE_FORMAT = {**_FORMAT, "maxRecordsPerFile": 1_000_000}
# Use a null sentinel that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
_READ_FORMAT = {**_FORMAT, "multiLine": True, "nullValue": "\0null\0"}

Header = tuple[str, ...]


def export_columns(paths: Iterable[str] = STANDARD_PATHS) -> Header:
    """Return the export column names, with the indicators in ``paths`` deduplicated and sorted."""
    return (*LEADING_COLUMNS, *sorted(set(paths)), *TRAILING_COLUMNS)


def get_path_columns(columns: Iterable[str]) -> list[str]:
    """Return the path indicator columns in ``columns``."""
    return [name for name in columns if name.startswith(PATH_PREFIX)]


def export_schema(header: Sequence[str]) -> StructType:
    """Build an explicit schema for ``header``, so that types are never inferred from a day's data."""
    column_types = {
        **LEADING_COLUMNS,
        **dict.fromkeys(get_path_columns(header), IntegerType()),
        **TRAILING_COLUMNS,
    }
    schema = StructType()
    for name in header:
        schema.add(name, column_types.get(name, StringType()))
    return schema


def write_export(rows: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder``. An empty DataFrame produces a header-only file."""
    with files.replacing(rows.sparkSession, folder) as staging_path:
        csv_writer(rows).csv(staging_path)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export in ``folder``, using the columns in its header."""
    return _reader(spark, export_schema(_read_header(spark, folder))).csv(folder)


def write_daily_exports(
    rows: DataFrame, folder: str, empty_days: Iterable[date] = ()
) -> None:
    """Overwrite the ``day`` partitions in ``rows``, and ``empty_days`` with header-only files. Other days are unchanged."""
    files.require_safe_to_overwrite(rows.sparkSession, folder)
    files.mark_as_output(rows.sparkSession, folder)
    writer = (
        csv_writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy("day")
    )
    empty_df = rows.drop("day").filter(F.lit(False))
    empty_day_writes = [
        partial(csv_writer(empty_df).csv, f"{folder}/day={day}") for day in empty_days
    ]
    writer.csv(folder)
    run_concurrently(rows.sparkSession, empty_day_writes)


def read_daily_headers(
    spark: SparkSession, folder: str, days: Collection[date] | None = None
) -> dict[date, Header]:
    """Read the header of each daily export, optionally restricted to ``days``."""
    partition_paths = {
        date.fromisoformat(files.partition_value(path, "day")): path
        for path in files.glob(spark, f"{folder}/day=*")
    }
    return {
        day: _read_header(spark, path)
        for day, path in partition_paths.items()
        if days is None or day in days
    }


def group_days_by_header(headers: Mapping[date, Header]) -> dict[Header, list[date]]:
    """Group days with identical headers, so that each group can be read or written in one job."""
    days_by_header = defaultdict(list)
    for day, header in headers.items():
        days_by_header[header].append(day)
    return dict(days_by_header)


def read_days(
    spark: SparkSession, folder: str, header: Header, days: Iterable[date]
) -> DataFrame:
    """Read daily exports that share ``header``, including the ``day`` partition column."""
    reader = _reader(spark, export_schema(header).add("day", DateType())).option(
        "basePath", folder
    )
    return reader.csv([f"{folder}/day={day}" for day in days])


def read_daily_exports(
    spark: SparkSession, folder: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Union all daily exports by column name, filling missing indicator columns with 0.

    ``paths`` selects the indicators to include and defaults to all those found in any day's export.
    """
    days_by_header = group_days_by_header(read_daily_headers(spark, folder))
    if paths is None:
        paths = (
            [path for header in days_by_header for path in get_path_columns(header)]
            if days_by_header
            else STANDARD_PATHS
        )
    columns = export_columns(paths)
    if not days_by_header:
        return spark.createDataFrame([], export_schema(columns).add("day", DateType()))
    aligned_dfs = [
        read_days(spark, folder, header, days).select(
            *(
                quoted(name) if name in header else F.lit(0).alias(name)
                for name in columns
            ),
            "day",
        )
        for header, days in days_by_header.items()
    ]
    return reduce(DataFrame.union, aligned_dfs)


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer configured for the export format."""
    return rows.write.format("csv").options(**_WRITE_FORMAT).mode("overwrite")


def _reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**_READ_FORMAT, maxColumns=len(schema) + 1)


def is_header_only(spark: SparkSession, folder: str) -> bool:
    """Check whether a daily export is empty. Non-empty days have no header-only files, so one file is enough to check."""
    with files.open_lines(spark, next(files.glob(spark, f"{folder}/*.csv"))) as lines:
        next(csv.reader(lines))
        return next(lines, None) is None


def _read_header(spark: SparkSession, folder: str) -> Header:
    first_file = next(files.glob(spark, f"{folder}/*.csv"), None)
    if first_file is None:
        raise FileNotFoundError(f"No export in {folder}")
    with files.open_lines(spark, first_file) as lines:
        return tuple(next(csv.reader(lines)))
