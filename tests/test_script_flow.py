"""Tests for counting transitions between script units. All users and routes are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from eventmill.events import COMPLETION, START
from eventmill.plans.analytics import script_flow
from tests.support import assert_same_rows, event, create_events_df


def test_routes_are_shuffled_by_user_before_exploding_into_transitions(
    spark, stored_plans
):
    script_flow.transition_counts(
        create_events_df(spark, [event(COMPLETION, units_shown=["a", "b"])])
    )
    transitions_plan, routes_plan = stored_plans[-1].split("Generate inline")
    assert "Exchange hashpartitioning(distinct_id" in routes_plan
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*distinct_id", transitions_plan
    )


@pytest.mark.parametrize("moves_per_salt", [1, 4, script_flow.MOVES_PER_SALT])
def test_user_counts_once_per_transition_regardless_of_salting(
    spark, monkeypatch, moves_per_salt
):
    monkeypatch.setattr(script_flow, "MOVES_PER_SALT", moves_per_salt)
    routes_by_user = {
        "busy": [
            ["a", "b"],
            ["a", "b"],
            ["a", None, "b", "a", "b"],
            ["a", "a", "b"],
            ["", "a", "b"],
        ],
        "": [["a", "b"]],
        None: [["a", "b"], ["c"], ["c"]],
        "idle": [None, [], [None]],
    }
    events = [
        event(COMPLETION, user, units_shown=route)
        for user, routes in routes_by_user.items()
        for route in routes
    ]
    counts_df = script_flow.transition_counts(
        create_events_df(spark, [*events, event(START, units_shown=["a", "c"])])
    )
    from_a = [("a", "a", 1, 1, 1 / 9), ("a", "b", 8, 2, 8 / 9)]
    from_b = [("b", "a", 1, 1, 1 / 8)]
    assert_same_rows(
        counts_df,
        [
            ("", "a", 1, 1, 1.0),
            *from_a,
            *from_b,
            ("b", None, 7, 2, 7 / 8),
            ("c", None, 2, 0, 1.0),
        ],
    )


def test_no_transitions_without_completions(spark):
    assert script_flow.transition_counts(
        create_events_df(spark, [event(START)])
    ).isEmpty()


def test_partitioning_scales_with_transition_count_and_splits_hot_user(
    spark, monkeypatch
):
    monkeypatch.setattr(script_flow, "MOVES_PER_TASK", 2_000)
    monkeypatch.setattr(script_flow, "MOVES_PER_SALT", 400)
    events_df = spark.range(20_000).selectExpr(
        f"'{COMPLETION}' AS event_name",
        "if(id % 2 = 0, 'shared', string(id)) AS distinct_id",
        "array('a', string(id)) AS units_shown",
    )
    partition_sizes = (
        script_flow._partition_routes_by_user(events_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) >= 20 and max(size for _, size in partition_sizes) < 3_000
    )
