"""Test thresholds, ties and rule precedence against hand-written expected results. All events are synthetic."""

from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F

from eventmill.events import (
    COMPLETION,
    EVENT_TYPES,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
)
from eventmill.functions.names import property_column_name, export_name
from eventmill.operators.components import connected_components
from eventmill.plans.analytics import audiences, identities, journeys, paths, purchases
from eventmill.plans.audits.merge_losses import start_attrition
from eventmill.plans.features.attributes import attribute_periods
from eventmill.plans.features.point_in_time import features_before_conversations
from eventmill.plans.models.recommendations import suggest_paths
from eventmill.plans.steps.encoding import with_indicators
from eventmill.plans.steps.splitting import namespace_columns
from eventmill.sources.tables import create_small_dataframe
from tests.support import DAY, NOON, event, create_events_df, collect_sorted_rows

WEEK_S = 168 * 3600


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def test_funnel_includes_tied_timestamps_and_one_week_boundary(spark):
    stages = (FIRST_START, START, COMPLETION, SUBSCRIPTION)
    offsets_by_user = {
        "just": (0, 0, 0, WEEK_S),
        "late": (0, 1, WEEK_S, WEEK_S + 1),
        "disordered": (0, 2, 1, 3),
    }
    events = [
        event(stage, user_id, at=after(offsets[i]))
        for user_id, offsets in offsets_by_user.items()
        for i, stage in enumerate(stages)
    ]
    assert collect_sorted_rows(
        journeys.first_week_funnel(create_events_df(spark, events))
    ) == [(DAY, 3, 3, 2, 1, 1 / 3)]


def test_attribution_lookback_window_is_exactly_one_week(spark):
    events = [
        event(COMPLETION, "u", conversation_id) for conversation_id in ("b", "a", None)
    ]
    events += [
        event(SUBSCRIPTION, "u", at=after(offset_s))
        for offset_s in (-1, 0, WEEK_S, WEEK_S + 1)
    ]
    attributed_df = purchases.attribute_subscriptions(create_events_df(spark, events))
    attributions = [
        row[1:]
        for row in collect_sorted_rows(
            attributed_df, "subscribed_at", "source_conversation_id", "wait_s"
        )
    ]
    assert attributions == [(None, None), ("a", 0), ("a", WEEK_S), (None, None)]


def test_point_in_time_features_exclude_events_at_same_timestamp(spark):
    start_offsets = {"a": 0, "b": 0, "c": 24 * 3600, "d": 24 * 3600 + 1}
    events = [
        event(START, "u", conversation_id, after(offset_s))
        for conversation_id, offset_s in start_offsets.items()
    ]
    events += [
        event(COMPLETION, "u", "a"),
        *(event(SUBSCRIPTION, "u", frequency=plan) for plan in ("y", "m", None)),
    ]
    features_df = features_before_conversations(create_events_df(spark, events)).drop(
        "distinct_id", "began_at"
    )
    assert collect_sorted_rows(features_df) == [
        ("a", 0, 0, 0, 0, None),
        ("b", 0, 0, 0, 0, None),
        ("c", 2, 2, 2, 1, "m"),
        ("d", 3, 1, 3, 1, "m"),
    ]


def test_itemset_with_exactly_one_percent_support_is_frequent(spark):
    baskets = [["A"], ["a", "b"], *[[]] * 198]
    events = [
        event(COMPLETION, "u", str(i), paths_completed=labels)
        for i, labels in enumerate(baskets)
    ]
    assert collect_sorted_rows(
        paths.find_frequent_path_sets(create_events_df(spark, events))
    ) == [("path_a", 1, 2, 0.01, 1.0)]


def test_start_attrition_reports_first_matching_rule(spark):
    started_at_by_user = {
        "stranger": None,
        "untimed": None,
        "monthly": "",
        "both plans": "unparsable",
    }
    events = [
        event(START, user_id, "c", conversation_started_at=started_at)
        for user_id, started_at in started_at_by_user.items()
    ]
    events += [
        event(FIRST_START, user_id, local_time="")
        for user_id in list(started_at_by_user)[1:]
    ]
    events += [
        event(SUBSCRIPTION, user_id, "c", frequency="monthly")
        for user_id in started_at_by_user
    ]
    events.append(event(SUBSCRIPTION, "both plans", "c", frequency="yearly"))
    outcomes = collect_sorted_rows(
        start_attrition(create_events_df(spark, events)), "outcome", "start_rows"
    )
    assert outcomes == [
        ("exported", 1),
        ("missing_time", 1),
        ("monthly", 1),
        ("no_first_start", 1),
    ]


def test_attributes_are_forward_filled_and_reverted_value_starts_new_period(spark):
    observations = [
        (0, None, None),
        (1, "1.9", None),
        (1, "1.10", ""),
        (2, None, ""),
        (3, "2", None),
        (4, "1.9", None),
    ]
    events = [
        event(START, at=after(offset_s), app_version=version, country_code=country)
        for offset_s, version, country in observations
    ]
    assert collect_sorted_rows(
        attribute_periods(create_events_df(spark, events * 2)).drop(
            "distinct_id", "device_id"
        )
    ) == [
        (1, after(0), after(1), None, None),
        (2, after(1), after(3), "1.9", ""),
        (3, after(3), after(4), "2", ""),
        (4, after(4), None, "1.9", ""),
    ]


def test_identity_components_are_unchanged_when_edges_are_split_across_tasks(
    spark, sample_dir, monkeypatch
):
    expected = collect_sorted_rows(identities.identity_components(spark, sample_dir))
    monkeypatch.setattr(
        identities,
        "connected_components",
        partial(connected_components, links_per_task=200),
    )
    assert (
        collect_sorted_rows(identities.identity_components(spark, sample_dir))
        == expected
    )


def test_unseen_label_adds_indicator_column_to_features(spark):
    events = [
        event(FIRST_START, local_time="then"),
        event(START, "u1", "c", conversation_started_at="now", app_version="3.10"),
        event(COMPLETION, "u1", "c", paths_completed=["Bird Song", "Goals"]),
    ]
    features_df = with_indicators(create_events_df(spark, events))
    assert collect_sorted_rows(
        features_df, "app_versionconsta", "path_bird_song", "path_goals", "path_n"
    ) == [("3.10", 1, 1, 0)]
    assert len(features_df.columns) == 8 + 12


def test_namespace_columns_applies_export_names_for_requested_event_type(
    spark, tmp_path
):
    events = [event(EXPERIMENT, "u", "c", ab_value="No Voice"), event(START, "u", "c")]
    create_events_df(spark, events).write.parquet(f"{tmp_path}/app_events.parquet")
    namespaced_df = namespace_columns(spark, str(tmp_path), EXPERIMENT)
    assert collect_sorted_rows(
        namespaced_df, "distinct_id", "conversationid", "valueabonbvoi"
    ) == [("u", "c", "No Voice")]


def test_export_name_matches_property_column_name(spark):
    pairs = [
        (event_name, key)
        for event_name in (*EVENT_TYPES, " x_y  *Zed")
        for key in ("$A-b: c*(s)", "Conversation ID")
    ]
    pairs_df = create_small_dataframe(spark, pairs, "event string, key string")
    actual = collect_sorted_rows(
        pairs_df, "event", "key", property_column_name(F.col("event"), F.col("key"))
    )
    assert actual == sorted((*pair, export_name(*pair)) for pair in pairs)


def test_audience_overlaps_and_recommendations_handle_thousands_of_paths(spark):
    labels = [f"label {i:04}" for i in range(2_500)]
    labels_by_user = {"all": labels, "few": labels[:2]}
    events_df = create_events_df(
        spark,
        [
            event(COMPLETION, user_id, "c", paths_completed=user_labels)
            for user_id, user_labels in labels_by_user.items()
        ],
    )
    assert audiences.estimate_audience_overlaps(events_df).count() == 2_500 * 2_499 // 2
    assert collect_sorted_rows(suggest_paths(events_df)) == [
        ("few", rank, f"path_label_000{rank + 1}") for rank in (1, 2, 3)
    ]
