"""Tests for query plan properties that matter at scale: scans, repeated parsing and hot key distribution."""

import re

import pytest
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, FIRST_START, START
from eventmill.operators import joins
from eventmill.operators.copies import expand_duplicates
from eventmill.operators.windows import with_lag, with_running_aggregates
from eventmill.plans.audits.extracts import require_columns
from eventmill.plans.features import (
    conversations,
    deduplicated,
    merge,
    point_in_time,
    timing,
    users,
    wide_merge,
)
from eventmill.plans.ingest.history import select_day_events
from eventmill.scratch import materialize
from eventmill.sources.tables import (
    read_app_events,
    read_export_lines,
    create_small_dataframe,
)
from tests.support import assert_matches_sql, get_final_plan


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate cluster-scale data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )


def generate_skewed_events(spark, conversation="string(id)", minute="int(id)"):
    """Generate synthetic events, half of which belong to a single user."""
    time_expr = (
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, {minute})"
    )
    return spark.range(120_000).selectExpr(
        "if(id % 2 = 0, 'shared', string(id % 2000)) AS distinct_id",
        f"{conversation} AS conversation_id",
        f"""CASE WHEN id = 0 OR id < 2000 AND id % 2 = 1 THEN '{FIRST_START}'
                 WHEN id % 7 = 0 THEN '{COMPLETION}' ELSE '{START}' END AS event_name""",
        f"{time_expr} AS event_time",
        "replace(string(event_time), ' ', 'T') AS local_time",
        "local_time AS conversation_started_at",
        "id AS conversation_index",
        "array('Goals') AS paths_completed",
        *(f"'x' AS {column}" for column in ("app_version", "ab_value", "frequency")),
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "build",
    [
        conversations.conversation_features,
        deduplicated.build_feature_table,
        point_in_time.features_before_conversations,
        timing.time_since_first_start,
    ],
)
def test_hot_user_is_distributed_across_partitions(spark, like_a_cluster, build):
    assert get_max_partition_share(build(generate_skewed_events(spark))) < 0.2


def test_events_with_same_timestamp_are_distributed_across_partitions(
    spark, like_a_cluster
):
    events_df = generate_skewed_events(spark, minute="0")
    partition_keys = ["distinct_id"]
    order_by = ["event_time", "conversation_id"]
    assert (
        get_max_partition_share(
            with_running_aggregates(
                events_df, partition_keys, order_by, sums=["conversation_index"]
            )
        )
        < 0.1
    )
    assert (
        get_max_partition_share(
            with_lag(events_df, partition_keys, order_by, "conversation_index")
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("size", "name", "conversation"),
    [
        (6_000, f"if(id <= 6000, '{FIRST_START}', '{START}')", "string(id)"),
        (
            3_000,
            f"if(id = 0, '{FIRST_START}', if(id <= 3000, '{COMPLETION}', '{START}'))",
            "NULL",
        ),
    ],
    ids=["user", "conversation"],
)
def test_join_key_skewed_on_two_sides_is_distributed_across_partitions(
    spark, configure, size, name, conversation
):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    string_columns = (
        "local_time",
        "conversation_started_at",
        "app_version",
        "ab_value",
        "frequency",
    )
    events_df = spark.range(2 * size + 1).selectExpr(
        "'shared' AS distinct_id",
        f"string({conversation}) AS conversation_id",
        f"{name} AS event_name",
        "id AS conversation_index",
        "array(string(id)) AS paths_completed",
        *(f"string(id) AS {column}" for column in string_columns),
    )
    partition_sizes = [
        size
        for _, size in merge.merge_events(events_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) >= size**2 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_feature_merge_scans_events_once_and_limits_shuffles(
    spark, sample_dir, stored_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    materialize(conversations.conversation_features(read_app_events(spark, sample_dir)))
    plans = "".join(stored_plans)
    assert (
        plans.count("app_events.parquet") == 1
        and plans.count("Exchange hashpartitioning") <= 9
    )
    assert "SortMergeJoin" not in plans


def test_wide_merge_casts_events_in_one_scan_and_counts_rows_once(
    spark, sample_dir, stored_plans
):
    wide_merge.merge_event_tables(spark, sample_dir)
    *_, cast_plan, count_plan, merge_plan = stored_plans
    assert cast_plan.count("FileScan") == 1
    assert (
        "partial_count(start" in count_plan and "partial_count(start" not in merge_plan
    )


def test_aqe_splits_join_skewed_by_constant_timestamp(spark, like_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    assert "skew=true" in get_final_plan(
        deduplicated.build_feature_table(generate_skewed_events(spark, minute="0"))
    )


@pytest.mark.parametrize("busy_above", [1, 8])
def test_features_are_independent_of_salting_threshold(
    spark, odd_dir, monkeypatch, busy_above
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", busy_above)
    features_df = deduplicated.build_feature_table(read_app_events(spark, odd_dir))
    assert_matches_sql(features_df, odd_dir, deduplicated.DEDUPLICATED_FEATURES_SQL)


def test_large_duplicate_count_is_expanded_across_partitions(spark, like_a_cluster):
    assert (
        get_max_partition_share(
            expand_duplicates(
                create_small_dataframe(spark, [(1, 3_000_000)], "id int, copies long")
            )
        )
        < 0.2
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(users.count_user_conversations(spark, sample_dir))
    assert f"EqualTo(event_name,{START})" in plan
    assert "struct<distinct_id:string,event_name:string,conversation_id:string>" in plan
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(run_id",
        get_final_plan(require_columns(spark, sample_dir)),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2023-12-29",
        get_final_plan(select_day_events(spark, sample_dir)),
    )


def test_json_is_parsed_once_regardless_of_filters(spark, sample_dir):
    events_df = conversations.parse_feature_events(read_export_lines(spark, sample_dir))
    plan = (
        events_df.where("valid AND distinct_id > ''")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json") == 1
