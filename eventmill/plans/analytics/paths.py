"""Path analytics: frequent itemsets of completed paths and mood change by path."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, CONVERSATION_KEY, has, is_event_type
from eventmill.functions.encoders import path_set, path_set_sql
from eventmill.plans.schema.vocabulary import COMPLETIONS_SQL, completed_paths
from eventmill.scratch import materialize
from eventmill.sources.tables import read_app_events


def path_baskets(events: DataFrame) -> DataFrame:
    """Collect distinct ``paths`` across each conversation's completions. Basket size is bounded by the vocabulary."""
    return (
        events.filter(is_event_type(COMPLETION) & has(*CONVERSATION_KEY))
        .select(
            *CONVERSATION_KEY,
            F.explode_outer(path_set("paths_completed")).alias("path"),
        )
        .groupBy(*CONVERSATION_KEY)
        .agg(F.collect_set("path").alias("paths"))
    )


def find_frequent_path_sets(events: DataFrame, min_support_pct: int = 1) -> DataFrame:
    """Return path sets of any size with at least ``min_support_pct``% support, along with their lift."""
    baskets = materialize(path_baskets(events).select("paths"))
    num_baskets = baskets.count()
    # Set FPGrowth's floating-point threshold slightly low, then apply the exact threshold with integer arithmetic.
    model = FPGrowth(itemsCol="paths", minSupport=0.999 * min_support_pct / 100).fit(
        baskets
    )
    frequent_itemsets = materialize(
        model.freqItemsets.filter(F.col("freq") * 100 >= num_baskets * min_support_pct)
    )
    support = F.col("freq") / max(num_baskets, 1)
    path_supports = frequent_itemsets.filter(F.array_size("items") == 1).select(
        F.col("items")[0].alias("path"), support.alias("path_support")
    )
    return (
        frequent_itemsets.withColumn("path", F.explode("items"))
        .join(path_supports, "path")
        .groupBy("items", "freq")
        .agg(F.product("path_support").alias("expected"))
        .select(
            F.array_join(F.sort_array("items"), "|").alias("path_set"),
            F.array_size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            support.alias("support"),
            (support / F.col("expected")).alias("lift"),
        )
    )


def frequent_path_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of paths that are frequently completed in the same conversation."""
    return find_frequent_path_sets(read_app_events(spark, data_dir))


FREQUENT_PATH_SETS_SQL = f"""
WITH RECURSIVE baskets AS (
    SELECT paths, count(*) AS n, sum(count(*)) OVER () AS total
    FROM (SELECT {path_set_sql("flatten(list(paths_completed))")} AS paths FROM app_events
          WHERE event_name = '{COMPLETION}' AND distinct_id IS NOT NULL AND conversation_id IS NOT NULL
          GROUP BY distinct_id, conversation_id)
    GROUP BY paths
), subsets(items, paths, n, total) AS (
    SELECT [unnest(paths)], paths, n, total FROM baskets
    UNION ALL
    SELECT list_append(items, path), paths, n, total
    FROM (SELECT *, unnest(paths) AS path FROM subsets) WHERE path > items[-1]
), frequent AS (
    SELECT items, sum(n)::BIGINT AS baskets, sum(n) / total AS support
    FROM subsets GROUP BY items, total HAVING sum(n) * 100 >= total
)
SELECT array_to_string(f.items, '|') AS path_set, len(f.items)::INT AS set_size, f.baskets, f.support,
       f.support / product(single.support) AS lift
FROM frequent f JOIN frequent single ON len(single.items) = 1 AND list_contains(f.items, single.items[1])
GROUP BY f.items, f.baskets, f.support
"""


def mood_change_by_path(events: DataFrame) -> DataFrame:
    """Compute the mean mood change for completions with and without each path."""
    change = F.col("change")
    completions = F.col("completions")
    rated = events.filter(
        is_event_type(COMPLETION) & has("emotion_before_scaled", "emotion_after_scaled")
    ).select(
        "paths_completed",
        (
            F.col("emotion_after_scaled").cast("double")
            - F.col("emotion_before_scaled")
        ).alias("change"),
    )
    total_completions = rated.select(F.count("*")).scalar()
    total_change = rated.select(F.sum(change)).scalar()
    return (
        rated.select(F.explode(completed_paths()).alias("path"), change)
        .groupBy("path")
        .agg(
            F.count("*").alias("completions"),
            F.sum(change).alias("change"),
            F.count_if(change > 0).alias("better"),
        )
        .select(
            "path",
            completions,
            (change / completions).alias("mean_change"),
            (F.col("better") / completions).alias("improved_share"),
            F.try_divide(total_change - change, total_completions - completions).alias(
                "mean_change_without"
            ),
        )
    )


def emotion_change_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mood change in conversations with and without each path."""
    return mood_change_by_path(read_app_events(spark, data_dir))


EMOTION_CHANGE_BY_PATH_SQL = f"""
WITH rated AS (
    SELECT paths, emotion_after_scaled - emotion_before_scaled AS change FROM ({COMPLETIONS_SQL})
    WHERE change IS NOT NULL
)
SELECT path, count(*) AS completions, avg(change) AS mean_change, avg((change > 0)::INT) AS improved_share,
       (SELECT avg(change) FROM rated WHERE NOT list_contains(paths, path)) AS mean_change_without
FROM (SELECT unnest(paths) AS path, change FROM rated)
GROUP BY path
"""
