"""Check that each query with a reference SQL statement matches it on the sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventmill.plans.analytics import (
    engagement,
    experiment,
    identities,
    journeys,
    paths,
    purchases,
    script_flow,
    versions,
)
from eventmill.plans.audits import extracts, feature_health, keys, merge_losses, volumes
from eventmill.plans.exports import combine, expiry, jobs
from eventmill.plans.features import (
    attributes,
    deduplicated,
    merge,
    point_in_time,
    timing,
    users,
)
from eventmill.plans.ingest import (
    download,
    event_store,
    history,
    run_days,
    staging,
    subscriptions,
)
from eventmill.plans.schema import event_tables, properties, vocabulary
from eventmill.plans.steps import encoding, merging, splitting
from eventmill.sources.tables import parquet_writer
from eventmill.streaming import counts, exports, features, ingest, outcomes, sessions
from tests.support import assert_matches_sql

CASES = [
    (jobs.daily_features, jobs.DAILY_FEATURES_SQL),
    (jobs.rerun_day_export, jobs.RERUN_DAY_EXPORT_SQL),
    (jobs.backfill_features, jobs.BACKFILL_FEATURES_SQL),
    (jobs.history_features, jobs.HISTORY_FEATURES_SQL),
    (combine.combine_daily_exports, combine.COMBINE_DAILY_EXPORTS_SQL),
    (jobs.write_daily_csv, jobs.WRITE_DAILY_CSV_SQL),
    (download.export_api_source, download.EXPORT_API_SOURCE_SQL),
    (staging.stage_raw_events, staging.STAGE_RAW_EVENTS_SQL),
    (staging.retention_filter, staging.RETENTION_FILTER_SQL),
    (staging.scan_events_ndjson, staging.SCAN_EVENTS_NDJSON_SQL),
    (history.select_day_events, history.SELECT_DAY_EVENTS_SQL),
    (run_days.resolve_run_days, run_days.RESOLVE_RUN_DAYS_SQL),
    (subscriptions.default_missing_event, subscriptions.DEFAULT_MISSING_EVENT_SQL),
    (event_store.upsert_event_table, event_store.UPSERT_EVENT_TABLE_SQL),
    (event_store.rerun_changes, event_store.RERUN_CHANGES_SQL),
    (history.deduplicate_events, history.DEDUPLICATE_EVENTS_SQL),
    (event_tables.split_event_tables, event_tables.SPLIT_EVENT_TABLES_SQL),
    (properties.flatten_properties, properties.FLATTEN_PROPERTIES_SQL),
    (properties.normalize_property_names, properties.NORMALIZE_PROPERTY_NAMES_SQL),
    (properties.property_schema_drift, properties.PROPERTY_SCHEMA_DRIFT_SQL),
    (vocabulary.align_path_schema, vocabulary.ALIGN_PATH_SCHEMA_SQL),
    (vocabulary.missing_paths, vocabulary.MISSING_PATHS_SQL),
    (vocabulary.multi_hot_paths, vocabulary.MULTI_HOT_PATHS_SQL),
    (deduplicated.deduplicated_features, deduplicated.DEDUPLICATED_FEATURES_SQL),
    (timing.parse_timestamps, timing.PARSE_TIMESTAMPS_SQL),
    (timing.shift_timestamps, timing.SHIFT_TIMESTAMPS_SQL),
    (merge.join_conversation_events, merge.JOIN_CONVERSATION_EVENTS_SQL),
    (users.count_user_conversations, users.COUNT_USER_CONVERSATIONS_SQL),
    (timing.hours_since_last, timing.HOURS_SINCE_LAST_SQL),
    (timing.sort_user_timeline, timing.SORT_USER_TIMELINE_SQL),
    (users.user_feature_table, users.USER_FEATURE_TABLE_SQL),
    (point_in_time.point_in_time_features, point_in_time.POINT_IN_TIME_FEATURES_SQL),
    (extracts.require_rows, extracts.REQUIRE_ROWS_SQL),
    (volumes.count_events_by_type, volumes.COUNT_EVENTS_BY_TYPE_SQL),
    (extracts.require_columns, extracts.REQUIRE_COLUMNS_SQL),
    (merge_losses.feature_row_attrition, merge_losses.FEATURE_ROW_ATTRITION_SQL),
    (merge_losses.daily_history_divergence, merge_losses.DAILY_HISTORY_DIVERGENCE_SQL),
    (merge_losses.join_fanout_audit, merge_losses.JOIN_FANOUT_AUDIT_SQL),
    (merge_losses.orphan_events, merge_losses.ORPHAN_EVENTS_SQL),
    (keys.conversation_index_audit, keys.CONVERSATION_INDEX_AUDIT_SQL),
    (feature_health.feature_profile, feature_health.FEATURE_PROFILE_SQL),
    (feature_health.path_usage_drift, feature_health.PATH_USAGE_DRIFT_SQL),
    (volumes.delivery_lateness, volumes.DELIVERY_LATENESS_SQL),
    (volumes.daily_volume_anomalies, volumes.DAILY_VOLUME_ANOMALIES_SQL),
    (keys.approx_hot_keys, keys.HOT_KEYS_SQL),
    (experiment.voice_experiment_outcomes, experiment.VOICE_EXPERIMENT_OUTCOMES_SQL),
    (journeys.onboarding_funnel, journeys.ONBOARDING_FUNNEL_SQL),
    (engagement.cohort_retention, engagement.COHORT_RETENTION_SQL),
    (engagement.active_users, engagement.ACTIVE_USERS_SQL),
    (journeys.time_to_second_conversation, journeys.TIME_TO_SECOND_CONVERSATION_SQL),
    (engagement.activity_streaks, engagement.ACTIVITY_STREAKS_SQL),
    (paths.frequent_path_sets, paths.FREQUENT_PATH_SETS_SQL),
    (script_flow.unit_transitions, script_flow.UNIT_TRANSITIONS_SQL),
    (script_flow.top_unit_sequences, script_flow.TOP_UNIT_SEQUENCES_SQL),
    (paths.emotion_change_by_path, paths.EMOTION_CHANGE_BY_PATH_SQL),
    (purchases.subscription_revenue, purchases.SUBSCRIPTION_REVENUE_SQL),
    (purchases.subscription_attribution, purchases.SUBSCRIPTION_ATTRIBUTION_SQL),
    (versions.app_version_health, versions.APP_VERSION_HEALTH_SQL),
    (identities.identity_components, identities.IDENTITY_COMPONENTS_SQL),
    (exports.incremental_daily_features, jobs.BACKFILL_FEATURES_SQL),
    (ingest.stream_ingest_events, ingest.DISTINCT_EVENTS_SQL),
    (features.stream_history_features, deduplicated.DEDUPLICATED_FEATURES_SQL),
    (counts.stream_hourly_event_counts, counts.HOURLY_EVENT_COUNTS_SQL),
    (outcomes.stream_conversation_outcomes, outcomes.CONVERSATION_OUTCOMES_SQL),
    (counts.stream_user_targets, counts.USER_TARGETS_SQL),
    (sessions.stream_user_sessions, sessions.USER_SESSIONS_SQL),
    (merging.join_user_conversations, merging.JOIN_USER_CONVERSATIONS_SQL),
    (splitting.filter_event_type, splitting.FILTER_EVENT_TYPE_SQL),
    (merging.join_completions, merging.JOIN_COMPLETIONS_SQL),
    (splitting.event_suffix, splitting.EVENT_SUFFIX_SQL),
    (encoding.label_encode, encoding.LABEL_ENCODE_SQL),
    (merging.join_experiment, merging.JOIN_EXPERIMENT_SQL),
    (merging.join_subscriptions, merging.JOIN_SUBSCRIPTIONS_SQL),
    (splitting.tag_event, splitting.TAG_EVENT_SQL),
    (encoding.path_column_names, encoding.PATH_COLUMN_NAMES_SQL),
    (merging.join_user_target, merging.JOIN_USER_TARGET_SQL),
    (encoding.paths_to_set, encoding.PATHS_TO_SET_SQL),
    (merging.join_conversation_gaps, merging.JOIN_CONVERSATION_GAPS_SQL),
    (splitting.namespace_columns, splitting.NAMESPACE_COLUMNS_SQL),
    (encoding.fill_missing_paths, encoding.FILL_MISSING_PATHS_SQL),
    (merging.drop_missing_timestamps, merging.DROP_MISSING_TIMESTAMPS_SQL),
    (splitting.select_feature_columns, splitting.SELECT_FEATURE_COLUMNS_SQL),
    (encoding.zero_fill_indicators, encoding.ZERO_FILL_INDICATORS_SQL),
    (merging.exclude_monthly, merging.EXCLUDE_MONTHLY_SQL),
    (encoding.path_vocabulary, encoding.PATH_VOCABULARY_SQL),
    (expiry.expire_exports, expiry.EXPIRE_EXPORTS_SQL),
    (attributes.user_attribute_history, attributes.USER_ATTRIBUTE_HISTORY_SQL),
    (encoding.floor_hours, encoding.FLOOR_HOURS_SQL),
    (encoding.hours_since_start, encoding.HOURS_SINCE_START_SQL),
]


def validate_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    return df


def check(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, statement)
    validate_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently and yield their futures, since a small query leaves most cores idle.

    Also validate the physical plan of every intermediate table a query writes.
    """
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            "eventmill.sources.tables.parquet_writer",
            lambda df: parquet_writer(validate_plan(df)),
        )
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                params = item.callspec.params
                data_dir = request.getfixturevalue(params["tables"])
                futures[item] = pool.submit(
                    check, spark, data_dir, params["query"], params["statement"]
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(request, checks, query, statement, tables):
    checks[request.node].result()
