"""Validate approximate and iterative queries against exact brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from eventmill.events import COMPLETION, EXPERIMENT, START, SUBSCRIPTION
from eventmill.plans.analytics import audiences, experiment, journeys, script_flow
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    get_path_columns,
    read_events,
    collect_sorted_rows,
)


def get_week_start(day):
    return day - timedelta(days=day.weekday())


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_events(data_dir, known=["distinct_id"]):
        week = get_week_start(row.export_day)
        country = row.country_code
        for group in [
            ("week_country", week, country),
            ("week", week, None),
            ("country", None, country),
        ]:
            groups[group].append(row.distinct_id)
        groups["all", None, None].append(row.distinct_id)
    estimates = collect_sorted_rows(audiences.approx_active_users(spark, data_dir))
    assert len(estimates) == len(groups)
    for *group, event_count, approx_users in estimates:
        users = groups[tuple(group)]
        assert event_count == len(users)
        assert approx_users == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_audience_overlap_error_is_within_five_percent_of_union(spark, data_dir):
    users_by_path = defaultdict(set)
    for row in read_events(data_dir, COMPLETION, known=["distinct_id"]):
        for path in get_path_columns(row):
            users_by_path[path].add(row.distinct_id)
    estimates = collect_sorted_rows(
        audiences.approx_path_audience_overlap(spark, data_dir)
    )
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(users_by_path), 2)
    )
    for a, b, union_size, intersection_size in estimates:
        exact = len(users_by_path[a] | users_by_path[b]), len(
            users_by_path[a] & users_by_path[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    events = spark.range(300_000).selectExpr(
        "string(id) AS distinct_id",
        f"'{COMPLETION}' AS event_name",
        "array(if(id < 200000, 'a', NULL), if(id >= 150000, 'b', NULL)) AS paths_completed",
        "DATE '2024-03-04' + int(id % 7) AS export_day",
        "'US' AS country_code",
    )
    ((union_size, intersection_size),) = collect_sorted_rows(
        audiences.estimate_audience_overlaps(events), "approx_either", "approx_both"
    )
    assert (union_size, intersection_size) == pytest.approx(
        (300_000, 50_000), abs=15_000
    )
    totals = collect_sorted_rows(
        audiences.roll_up_sketches(audiences.daily_user_sketches(events)),
        "approx_users",
    )
    assert [user_count for (user_count,) in totals] == pytest.approx(
        [300_000] * 4, rel=0.05
    )


def test_gap_quantile_rank_error_is_within_one_percent(spark, data_dir):
    start_times = defaultdict(dict)
    for row in sorted(
        read_events(data_dir, START, ["distinct_id", "conversation_id"]),
        key=lambda r: r.event_time,
    ):
        start_times[row.distinct_id].setdefault(row.conversation_id, row.event_time)
    gaps = defaultdict(list)
    for times in start_times.values():
        for earlier, later in pairwise(times.values()):
            gaps[get_week_start(later.date())].append(
                (later - earlier) // timedelta(seconds=1)
            )
    estimates = collect_sorted_rows(journeys.approx_gap_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(gaps)
    for week, percentile, count, gap in estimates:
        exact = sorted(gaps[week])
        assert count == len(exact) and gap in exact
        tolerance = count / 100 + 1
        assert (
            bisect_left(exact, gap) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(exact, gap) + tolerance
        )


def test_bootstrap_intervals_match_normal_approximation(spark, large_dir):
    conversation_ids = defaultdict(lambda: defaultdict(set))
    for row in read_events(large_dir, known=["distinct_id"]):
        conversation_ids[row.distinct_id][row.event_name].add(row.conversation_id)
    arms = {}
    assignments = read_events(large_dir, EXPERIMENT, ["distinct_id", "ab_value"])
    for row in sorted(assignments, key=lambda r: (r.event_time, r.ab_value)):
        arms.setdefault(row.distinct_id, row.ab_value)
    metrics = {
        "completed": lambda user: bool(conversation_ids[user][COMPLETION]),
        "returned": lambda user: len(conversation_ids[user][START] - {None}) >= 2,
        "subscribed": lambda user: bool(conversation_ids[user][SUBSCRIPTION]),
    }
    intervals = collect_sorted_rows(
        experiment.experiment_bootstrap_interval(spark, large_dir)
    )
    assert intervals == collect_sorted_rows(
        experiment.experiment_bootstrap_interval(spark, large_dir)
    )
    assert [row[0] for row in intervals] == list(metrics)
    for metric, *sizes, effect, low, high in intervals:
        a, b = (
            np.array([metrics[metric](u) for u in arms if arms[u] == arm])
            for arm in ("With Voice", "No Voice")
        )
        std_error = math.sqrt(a.var() / len(a) + b.var() / len(b))
        assert sizes == [len(a), len(b)] and effect == pytest.approx(
            a.mean() - b.mean()
        )
        assert (low, high) == pytest.approx(
            (effect - 1.96 * std_error, effect + 1.96 * std_error), abs=std_error / 4
        )


def test_effect_estimate_is_null_for_empty_arm(spark):
    effects = experiment.bootstrap_effects(
        create_events_df(spark, [event(EXPERIMENT, ab_value="With Voice")])
    )
    assert {row[1:] for row in collect_sorted_rows(effects)} == {
        (1, 0, None, None, None)
    }


def read_conversation_routes(data_dir):
    """Return each non-empty route with a flag for whether its conversation has a subscription."""
    keys = ["distinct_id", "conversation_id"]
    subscribed_keys = {
        (row.distinct_id, row.conversation_id)
        for row in read_events(data_dir, SUBSCRIPTION, keys)
    }
    routes = [
        (
            [unit for unit in row.units_shown or [] if unit is not None],
            (row.distinct_id, row.conversation_id) in subscribed_keys,
        )
        for row in read_events(data_dir, COMPLETION)
    ]
    return [(route, subscribed) for route, subscribed in routes if route]


def count_transitions(routes):
    units = sorted({unit for route, _ in routes for unit in route})
    unit_index = {unit: i for i, unit in enumerate(units)}
    counts = np.zeros((len(units), len(units)))
    for (src, dst), count in Counter(
        transition for route, _ in routes for transition in pairwise(route)
    ).items():
        counts[unit_index[src], unit_index[dst]] = count
    return units, counts


def test_unit_importance_matches_stationary_distribution(spark, data_dir):
    units, counts = count_transitions(read_conversation_routes(data_dir))
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(units)) - 0.85 * transition_matrix.T,
        np.full(len(units), 0.15 / len(units)),
    )
    assert_same_rows(
        script_flow.unit_importance(spark, data_dir), zip(units, exact, strict=True)
    )


def test_subscription_probability_is_limited_to_twenty_transitions(spark, data_dir):
    routes = read_conversation_routes(data_dir)
    units, counts = count_transitions(routes)
    visits_by_unit = Counter(unit for route, _ in routes for unit in route)
    conversions_by_unit = Counter(
        route[-1] for route, subscribed in routes if subscribed
    )
    visits, conversions = (
        np.array([counter[unit] for unit in units])
        for counter in (visits_by_unit, conversions_by_unit)
    )
    probabilities = np.zeros(len(units))
    for _ in range(20):
        probabilities = (conversions + counts @ probabilities) / visits
    expected = zip(units, visits, probabilities, strict=True)
    assert_same_rows(
        script_flow.unit_subscription_probability(spark, data_dir), expected
    )


def test_subscription_probability_is_zero_beyond_transition_limit(spark):
    route = [f"step {n:02}" for n in range(21)]
    events = create_events_df(
        spark,
        [event(COMPLETION, "u", "c", units_shown=route), event(SUBSCRIPTION, "u", "c")],
    )
    assert collect_sorted_rows(script_flow.subscription_probabilities(events))[:2] == [
        ("step 00", 1, 0.0),
        ("step 01", 1, 1.0),
    ]
