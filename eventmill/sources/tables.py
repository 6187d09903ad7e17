"""Helpers for reading query inputs and writing job outputs as plain Parquet tables."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmill.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history: one row per delivered event, with the declared properties as columns."""
    return read_table(spark, data_dir, "app_events")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw downloaded JSON lines: ``line_id``, ``run_id``, ``export_day`` and ``line_text``."""
    return read_table(spark, data_dir, "export_lines")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode Parquet writer. Zstandard compresses IDs and JSON far better than the default codec."""
    writer = (
        rows.write.format("parquet").option("compression", "zstd").mode("overwrite")
    )
    # Shredding a VARIANT into typed columns would more than double the write cost.
    return writer.option("spark.sql.variant.inferShreddingSchema", "false")


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table in a package-managed ``folder`` and return a DataFrame that reads it."""
    parquet_writer(rows).option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).save(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Run ``write_table`` for a caller-supplied folder, which must be new or hold a table written by this function.

    The existing table is preserved if the write fails or ``check`` raises on the staged data.
    """
    with files.replacing(rows.sparkSession, folder) as staging_dir:
        staged_df = write_table(rows, staging_dir, partition_by)
        if check:
            check(staged_df)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow gives Spark accurate size stats and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
