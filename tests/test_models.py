"""Evaluate models on held-out users and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    FIRST_START,
    START,
    SUBSCRIPTION,
    is_event_type,
    when_event_type,
)
from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.plans.features.deduplicated import DEDUPLICATED_FEATURES_SQL
from eventmill.plans.models import coefficients, first_day, recommendations, segments
from eventmill.plans.models.holdout import HELD_OUT_ENDINGS, is_held_out
from eventmill.sources.tables import read_app_events
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    event,
    create_events_df,
    get_path_columns,
    read_events,
    collect_sorted_rows,
    run_sql,
)

LABELS_SQL = f"""
SELECT distinct_id, right(distinct_id, 1) IN {HELD_OUT_ENDINGS} AS held_out,
       count(DISTINCT conversation_id) FILTER (event_name = '{START}') AS num_convo,
       bool_or(event_name = '{SUBSCRIPTION}') AS subscribed
FROM app_events WHERE distinct_id IS NOT NULL GROUP BY distinct_id HAVING bool_or(event_name = '{FIRST_START}')
"""


def write_data_without_held_out_rows(spark, data_dir, output_dir, drop_condition):
    """Copy the events to ``output_dir``, omitting held-out users' rows that match ``drop_condition``; return its path."""
    events = read_app_events(spark, data_dir).withColumn(
        "hidden", (is_held_out() & drop_condition).eqNullSafe(True)
    )
    events.where("NOT hidden").drop("hidden").write.parquet(
        f"{output_dir}/app_events.parquet"
    )
    return str(output_dir)


def get_first_event_time(event_name):
    return F.min(when_event_type(event_name, "event_time")).over(
        Window.partitionBy("distinct_id")
    )


def test_conversation_count_model_beats_mean_baseline(spark, large_dir):
    scored = first_day.predict_num_convo(spark, large_dir)
    assert_matches_sql(
        scored.drop("predicted"),
        large_dir,
        f"SELECT * EXCLUDE subscribed FROM ({LABELS_SQL})",
    )
    users = scored.toPandas()
    actual = np.log1p(users["num_convo"])
    predicted = np.log1p(users["predicted"])
    held_out = users["held_out"]
    rmsle = [
        np.sqrt(((estimate - actual)[held_out] ** 2).mean())
        for estimate in (predicted, actual[~held_out].mean())
    ]
    assert (users["predicted"] >= 0).all() and rmsle[0] <= 0.75 * rmsle[1]


def test_subscription_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    scored = first_day.predict_subscription(spark, large_dir)
    assert_matches_sql(
        scored.drop("probability"),
        large_dir,
        f"SELECT * EXCLUDE num_convo FROM ({LABELS_SQL})",
    )
    users = scored.where("held_out").toPandas()
    subscribed = users["subscribed"]
    n_pos = users["subscribed"].sum()
    auc = (users["probability"].rank()[subscribed].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(users) - n_pos)
    )
    assert auc >= 0.7
    assert users["probability"].mean() == pytest.approx(subscribed.mean(), abs=0.03)


@pytest.mark.parametrize(
    "query", [first_day.predict_num_convo, first_day.predict_subscription]
)
def test_future_events_of_held_out_users_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query
):
    is_after_first_day = F.col("event_time") >= get_first_event_time(
        FIRST_START
    ) + F.expr("INTERVAL 24 HOURS")
    filtered_dir = write_data_without_held_out_rows(
        spark, data_dir, tmp_path, is_after_first_day | is_event_type(SUBSCRIPTION)
    )
    full_scores, filtered_scores = (
        {row[0]: row[-1] for row in collect_sorted_rows(query(spark, input_dir))}
        for input_dir in (data_dir, filtered_dir)
    )
    assert np.isfinite(
        list(full_scores.values())
    ).all() and full_scores == pytest.approx(filtered_scores, abs=2e-6)


def test_coefficients_match_ridge_regression_solution(spark, data_dir):
    rows = run_sql(
        data_dir,
        f"FROM ({DEDUPLICATED_FEATURES_SQL}) WHERE conversationindexconsta = 0",
    ).df()
    terms = rows[list(STANDARD_PATHS)].assign(
        intercept=1,
        with_voice=rows["valueabonbvoi"] == "1",
        slow_start=rows["hours_since_start"].fillna(0) >= 1,
    )
    design_matrix = np.vstack([terms.to_numpy(float), np.eye(14)])
    solution = np.linalg.lstsq(
        design_matrix, np.concatenate([np.log(rows["num_convo"]), np.zeros(14)])
    )[0]
    expected = [
        (term, value, terms[term].sum(), len(rows))
        for term, value in zip(terms, solution, strict=True)
    ]
    assert_same_rows(coefficients.fit_target_coefficients(spark, data_dir), expected)


def test_segments_are_compact_and_deterministic(spark, data_dir):
    rows = read_events(data_dir, COMPLETION, ["distinct_id"])
    flags = [
        [path in get_path_columns(row) for path in segments.PROFILE_PATHS]
        for row in rows
    ]
    by_user = pd.DataFrame(flags, [row.distinct_id for row in rows]).groupby(level=0)
    profiles = by_user.mean()
    result = segments.segment_users(spark, data_dir)
    users = result.toPandas().set_index("distinct_id").sort_index()

    centroids = profiles.groupby(users["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and users["completions"].to_dict() == by_user.size().to_dict()
    )
    assert users["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(users)), users["segment"]]
    )
    assert (distances.argmin(axis=1) == users["segment"]).mean() >= 0.95
    assert (users["distance"] ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(
        segments.segment_users(spark, data_dir), collect_sorted_rows(result)
    )


def split_visible_and_hidden_paths(data_dir):
    visible = defaultdict(set)
    hidden = defaultdict(set)
    first_completion_times = {}
    for row in sorted(
        read_events(data_dir, COMPLETION, ["distinct_id"]),
        key=lambda row: row.event_time,
    ):
        user = row.distinct_id
        is_later = row.event_time > first_completion_times.setdefault(
            user, row.event_time
        )
        (hidden if is_later and user.endswith(HELD_OUT_ENDINGS) else visible)[
            user
        ] |= get_path_columns(row)
    return visible, hidden


def test_recommendations_exclude_seen_paths_and_ignore_held_out_rows(
    spark, data_dir, tmp_path
):
    visible, _ = split_visible_and_hidden_paths(data_dir)
    known_paths = set().union(*visible.values())
    rows = collect_sorted_rows(recommendations.recommend_paths(spark, data_dir))
    recommended = defaultdict(dict)
    for user, rank, path in rows:
        recommended[user][rank] = path
    for user, seen_paths in visible.items():
        assert list(recommended[user]) == [1, 2, 3][: len(known_paths - seen_paths)]
        assert len(set(recommended[user].values()) & (known_paths - seen_paths)) == len(
            recommended[user]
        )
    filtered_dir = write_data_without_held_out_rows(
        spark,
        data_dir,
        tmp_path,
        F.col("event_time") > get_first_event_time(COMPLETION),
    )
    assert (
        collect_sorted_rows(recommendations.recommend_paths(spark, filtered_dir))
        == rows
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    visible, hidden = split_visible_and_hidden_paths(large_dir)
    user_counts = Counter(path for paths in visible.values() for path in paths)
    popular_paths = sorted(user_counts, key=lambda path: (-user_counts[path], path))
    baseline_hits = sum(
        len(
            set([p for p in popular_paths if p not in visible[user]][:3]) & hidden[user]
        )
        for user in visible
    )
    hits = sum(
        path in hidden[user]
        for user, _, path in collect_sorted_rows(
            recommendations.recommend_paths(spark, large_dir)
        )
    )
    assert hits > 1.1 * baseline_hits


def get_new_user_suggestions(spark, new_user_paths, histories):
    """Return recommendations for a new user, trained on synthetic (initial paths, later paths) histories."""
    events = [event(COMPLETION, "new", paths_completed=new_user_paths)]
    for i, (initial_paths, later_paths) in enumerate(histories):
        events.append(event(COMPLETION, f"{i}-z", paths_completed=initial_paths))
        events.append(
            event(
                COMPLETION,
                f"{i}-z",
                at=NOON.replace(hour=13),
                paths_completed=later_paths,
            )
        )
    suggestions = recommendations.suggest_paths(create_events_df(spark, events))
    return [path for user, _, path in collect_sorted_rows(suggestions) if user == "new"]


def test_summed_moderate_lifts_outrank_hundreds_of_larger_single_lifts(spark):
    histories = [(["other"], [])] * 20
    for initial_path in "ab":
        exclusive_paths = [f"{initial_path}{i}" for i in range(210)]
        histories += [
            ([initial_path], exclusive_paths),
            *[([initial_path], [*exclusive_paths, "shared"])] * 2,
        ]
    assert get_new_user_suggestions(spark, ["a", "b"], histories)[0] == "path_shared"


def test_unaffected_path_outranks_popular_paths_with_negative_lift(spark):
    popular_paths = ["p", "q", "r", "s"]
    histories = (
        [(["other"], [*popular_paths, "steady"])] * 10
        + [(["a"], [])] * 10
        + [(["a"], popular_paths)]
    )
    assert get_new_user_suggestions(spark, ["a"], histories) == [
        "path_steady",
        "path_p",
        "path_q",
    ]
