"""Feature health reports: summary statistics and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, has, is_event_type
from eventmill.functions.clock import monday_of
from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.operators.quantiles import cumulative_histogram, quantile, quantile_sql
from eventmill.plans.features.deduplicated import (
    DEDUPLICATED_FEATURES_SQL,
    build_feature_table,
)
from eventmill.plans.schema.vocabulary import COMPLETIONS_SQL, completed_paths
from eventmill.scratch import materialize
from eventmill.sources.exports import TRAILING_COLUMNS
from eventmill.sources.tables import read_app_events, create_small_dataframe

NUMERIC_FEATURES = ("conversationindexconsta", *STANDARD_PATHS, *TRAILING_COLUMNS)


def profile_columns(
    features: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Profile integer columns: non-null and null counts, range, mean, stddev, exact median and target correlation."""
    values = features.withColumn("target", F.col(target)).unpivot(
        "target", list(columns), "feature", "value"
    )
    target_stddev = F.stddev_samp(F.when(has("value"), F.col("target")))
    stats = values.groupBy("feature").agg(
        F.count("value").alias("filled"),
        F.count_if(~has("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
        # ``corr`` would fail on a constant column in ANSI mode.
        F.try_divide(
            F.covar_samp("value", "target"), F.stddev_samp("value") * target_stddev
        ).alias("target_corr"),
    )
    medians = (
        cumulative_histogram(values, ["feature"])
        .groupBy("feature")
        .agg(quantile(50).alias("median_value"))
    )
    feature_names = create_small_dataframe(
        features.sparkSession, [(column,) for column in columns], "feature string"
    )
    return (
        feature_names.join(stats.join(medians, "feature"), "feature", "left")
        .fillna(0, ["filled", "null_count"])
        .select(*stats.columns[:-1], "median_value", "target_corr")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the feature table for review before modelling."""
    features = materialize(
        build_feature_table(read_app_events(spark, data_dir)).select(*NUMERIC_FEATURES)
    )
    return profile_columns(features, NUMERIC_FEATURES, "num_convo")


FEATURE_PROFILE_SQL = (
    f"WITH features AS MATERIALIZED ({DEDUPLICATED_FEATURES_SQL}) "
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count({name}) AS filled, count(*) - count({name}) AS null_count,
           min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, {quantile_sql(name, 50)}::BIGINT AS median_value,
           nullif(corr({name}, num_convo), 'NaN'::DOUBLE) AS target_corr
    FROM features
    """ for name in NUMERIC_FEATURES)
)


def weekly_path_drift(events: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) of each week's path distribution against the previous week.

    Add-one smoothing is applied to both weeks so the index stays finite when a path appears or disappears.
    """
    weekly_counts = (
        events.filter(is_event_type(COMPLETION))
        .select(
            monday_of("export_day").alias("week"),
            F.explode(completed_paths()).alias("path"),
        )
        .groupBy("week", "path")
        .count()
    )
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    stacked_weeks = F.stack(
        F.lit(2), F.col("week"), count, zero, F.date_add("week", 7), zero, count
    )
    paired_counts = (
        weekly_counts.select("path", stacked_weeks.alias("week", "now", "before"))
        .groupBy("week", "path")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    by_week = Window.partitionBy("week")
    shares = paired_counts.withColumns(
        {
            f"share_{name}": (F.col(name) + 1) / F.sum(F.col(name) + 1).over(by_week)
            for name in ("now", "before")
        }
    )
    current_share = F.col("share_now")
    previous_share = F.col("share_before")
    return (
        shares.groupBy("week")
        .agg(
            F.sum("now").alias("uses"),
            F.count_if(F.col("before") == 0).alias("new_paths"),
            F.count_if(F.col("now") == 0).alias("gone_paths"),
            F.sum(
                (current_share - previous_share) * F.ln(current_share / previous_share)
            ).alias("psi"),
            F.sum("before").alias("uses_before"),
        )
        .filter((F.col("uses") > 0) & (F.col("uses_before") > 0))
        .drop("uses_before")
    )


def path_usage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week drift in the distribution of completed paths, which can affect downstream models."""
    return weekly_path_drift(read_app_events(spark, data_dir))


PATH_USAGE_DRIFT_SQL = f"""
WITH uses AS (
    SELECT week, path, count(*) AS n
    FROM (SELECT date_trunc('week', export_day)::DATE AS week, unnest(paths) AS path FROM ({COMPLETIONS_SQL}))
    GROUP BY ALL
), paired AS (
    SELECT week, coalesce(this.n, 0) AS a, coalesce(earlier.n, 0) AS b
    FROM uses this FULL JOIN (SELECT week + 7 AS week, path, n FROM uses) earlier USING (week, path)
)
SELECT week, sum(a)::BIGINT AS uses, count(*) FILTER (b = 0) AS new_paths, count(*) FILTER (a = 0) AS gone_paths,
       sum((p - q) * ln(p / q)) AS psi
FROM (SELECT *, (a + 1) / sum(a + 1) OVER w AS p, (b + 1) / sum(b + 1) OVER w AS q
      FROM paired WINDOW w AS (PARTITION BY week))
GROUP BY week HAVING sum(a) > 0 AND sum(b) > 0
"""
