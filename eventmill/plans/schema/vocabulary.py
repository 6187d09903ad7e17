"""Path vocabulary that defines the indicator columns. It is open-ended because the app adds exercises over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, is_event_type, when_event_type
from eventmill.functions.encoders import (
    STANDARD_PATHS,
    or_no_path,
    path_indicators,
    path_indicators_sql,
    path_set,
    path_set_sql,
)
from eventmill.operators.windows import with_row_number
from eventmill.scratch import create_scratch_folder
from eventmill.sources.tables import (
    read_app_events,
    read_table,
    replace_table,
    create_small_dataframe,
)
from eventmill.sources.template import (
    STANDARD_PATHS_SQL,
    read_standard_paths,
    write_template,
)


def collect_paths(paths_df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of the ``path`` column, for use as indicator column names."""
    return sorted(row.path for row in paths_df.select("path").distinct().collect())


def completed_paths() -> Column:
    """Return a completion's distinct paths, defaulting to ``path_n`` if the list is null."""
    return or_no_path(path_set("paths_completed"))


COMPLETIONS_SQL = f"""
SELECT *, coalesce({path_set_sql("paths_completed")}, ['path_n']) AS paths
FROM app_events WHERE event_name = '{COMPLETION}'
"""


def restore_template(spark: SparkSession, data_dir: str) -> str:
    """Write the ``template_lines`` table to a scratch file and return its path."""
    template_path = f"{create_scratch_folder(spark, 'template')}/export"
    write_template(read_table(spark, data_dir, "template_lines"), template_path)
    return template_path


def build_vocabulary(events: DataFrame, standard_paths: Sequence[str]) -> DataFrame:
    """Return all standard and observed paths with their export column position and usage statistics."""
    observed_df = events.filter(is_event_type(COMPLETION)).select(
        F.explode(completed_paths()).alias("path"), "export_day"
    )
    standard_df = create_small_dataframe(
        events.sparkSession,
        [(path, True) for path in standard_paths],
        "path string, standard boolean",
    )
    path_stats_df = (
        observed_df.unionByName(standard_df, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            (F.count("standard") > 0).alias("is_standard"),
            F.count("export_day").alias("completions"),
            F.min("export_day").alias("first_day"),
        )
    )
    return with_row_number(path_stats_df, keys=[], order=["path"]).select(
        "path", F.col("position").cast("int"), "is_standard", "completions", "first_day"
    )


def load_vocabulary(spark: SparkSession, table_path: str) -> list[str]:
    """Load a stored vocabulary in column order, so that later runs produce the same columns."""
    return collect_paths(spark.read.parquet(table_path))


def align_path_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a vocabulary of the template's standard paths plus every new label in the event history."""
    standard_paths = read_standard_paths(spark, restore_template(spark, data_dir))
    vocabulary_df = build_vocabulary(read_app_events(spark, data_dir), standard_paths)
    return replace_table(
        vocabulary_df, f"{create_scratch_folder(spark, 'vocabulary')}/paths"
    )


ALIGN_PATH_SCHEMA_SQL = f"""
SELECT path, (row_number() OVER (ORDER BY path))::INT AS position, coalesce(standard, false) AS is_standard,
       coalesce(completions, 0) AS completions, first_day
FROM (SELECT path, count(*) AS completions, min(export_day) AS first_day
      FROM (SELECT unnest(paths) AS path, export_day FROM ({COMPLETIONS_SQL})) GROUP BY path)
FULL JOIN (SELECT path, true AS standard FROM ({STANDARD_PATHS_SQL})) USING (path)
"""


def find_missing_paths(events: DataFrame, standard_paths: Sequence[str]) -> DataFrame:
    """For each day with events, return the standard paths that appear in none of its completions."""
    expected_paths = F.lit(list(standard_paths)).cast("array<string>")
    observed_paths = when_event_type(
        COMPLETION, F.array_intersect(expected_paths, completed_paths())
    )
    return (
        events.select("export_day", F.explode_outer(observed_paths).alias("path"))
        .distinct()
        .groupBy("export_day")
        .agg(F.array_except(expected_paths, F.collect_list("path")).alias("absent"))
        .select("export_day", F.explode("absent").alias("path"))
    )


def missing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard indicators that are missing from each day's data and zero-filled in its export."""
    standard_paths = read_standard_paths(spark, restore_template(spark, data_dir))
    return find_missing_paths(read_app_events(spark, data_dir), standard_paths)


MISSING_PATHS_SQL = f"""
SELECT export_day, unnest((SELECT list(path) FROM ({STANDARD_PATHS_SQL}))) AS path
FROM (SELECT DISTINCT export_day FROM app_events)
EXCEPT
SELECT export_day, unnest(paths) FROM ({COMPLETIONS_SQL})
"""


def encode_completions(
    events: DataFrame, vocabulary: Sequence[str] = STANDARD_PATHS
) -> DataFrame:
    """Multi-hot encode each completion's paths, listing out-of-vocabulary paths in ``other_paths``."""
    other_paths = F.array_except("paths", F.lit(list(vocabulary)).cast("array<string>"))
    return (
        events.filter(is_event_type(COMPLETION))
        .withColumn("paths", completed_paths())
        .select(
            "insert_id",
            "distinct_id",
            "conversation_id",
            *path_indicators("paths", vocabulary),
            F.array_join(other_paths, "|").alias("other_paths"),
            F.array_size("paths").alias("path_count"),
        )
    )


def multi_hot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode completions against the standard paths, listing out-of-vocabulary labels separately."""
    return encode_completions(read_app_events(spark, data_dir))


MULTI_HOT_PATHS_SQL = f"""
SELECT insert_id, distinct_id, conversation_id, {path_indicators_sql("paths")},
       coalesce(array_to_string([path FOR path IN paths IF path NOT IN {STANDARD_PATHS}], '|'), '') AS other_paths,
       len(paths)::INT AS path_count
FROM ({COMPLETIONS_SQL})
"""
