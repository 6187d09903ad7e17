"""Combine daily exports into one table, handling the schema drift caused by new path labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.functions.names import quoted
from eventmill.plans.exports.build import export_days
from eventmill.plans.features.conversations import (
    conversation_features_sql,
    feature_events_sql,
)
from eventmill.plans.ingest.staging import land_latest_lines
from eventmill.scratch import create_scratch_folder
from eventmill.sources import files
from eventmill.sources.exports import (
    read_daily_headers,
    get_path_columns,
    read_daily_exports,
)
from eventmill.sources.landing import latest_runs
from eventmill.sources.ndjson import LATEST_VALID_LINES_SQL
from eventmill.sources.tables import replace_table, create_small_dataframe


def combine_exports(
    spark: SparkSession, exports_dir: str, table_path: str
) -> DataFrame:
    """Overwrite the Parquet table at ``table_path`` with all daily exports, aligned by column name, and return it."""
    files.require_disjoint_paths(spark, exports_dir, table_path)
    return replace_table(
        read_daily_exports(spark, exports_dir), table_path, partition_by=["day"]
    )


def indicator_report(combined: DataFrame, exports_dir: str) -> DataFrame:
    """Report, per day and indicator column, how many rows equal 1 and whether that day's export has the column."""
    headers = read_daily_headers(combined.sparkSession, exports_dir)
    path_rows = [
        (day, path, True)
        for day, header in headers.items()
        for path in get_path_columns(header)
    ]
    exported_paths = create_small_dataframe(
        combined.sparkSession, path_rows, "day date, path string, written boolean"
    )
    paths = get_path_columns(combined.columns)
    return (
        combined.select("day", F.posexplode(F.array(*map(quoted, paths))))
        .groupBy("day", "pos")
        .agg(F.count("*").alias("row_count"), F.sum("col").alias("ones"))
        .withColumn("path", F.lit(paths)[F.col("pos")])
        .join(exported_paths, ["day", "path"], "left")
        .select(
            "day",
            "path",
            F.col("written").isNotNull().alias("in_export"),
            "row_count",
            "ones",
        )
    )


def combine_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day with its own path columns, combine the exports and return the indicator report."""
    settings = land_latest_lines(spark, data_dir)
    export_days(
        spark, settings, latest_runs(spark, settings.landing).values(), own_paths=True
    )
    combined = combine_exports(
        spark, settings.exports, f"{create_scratch_folder(spark, 'combined')}/table"
    )
    return indicator_report(combined, settings.exports)


COMBINE_DAILY_EXPORTS_SQL = f"""
WITH exported AS ({conversation_features_sql(feature_events_sql(LATEST_VALID_LINES_SQL), ["day"], with_paths=True)})
SELECT day, path, path IN {STANDARD_PATHS} OR bool_or(list_contains(paths, path)) AS in_export,
       count(*) AS row_count, count(*) FILTER (list_contains(paths, path)) AS ones
FROM (SELECT day, paths,
             unnest((SELECT list_distinct(flatten(list(paths)) || {list(STANDARD_PATHS)}) FROM exported)) AS path
      FROM exported)
GROUP BY day, path
"""
