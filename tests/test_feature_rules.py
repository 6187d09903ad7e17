"""Test the feature export against hand-verified rows, and each rule in isolation. All events are synthetic."""

from datetime import date, datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from eventmill.functions.encoders import NO_PATH, STANDARD_PATHS
from eventmill.operators.copies import expand_duplicates
from eventmill.plans.features.conversations import (
    conversation_features,
    apply_export_layout,
    parse_feature_events,
)
from eventmill.plans.features.timing import shift_days
from tests.support import (
    completion,
    experiment,
    first_start,
    in_order,
    create_lines_df,
    collect_sorted_rows,
    start,
    subscription,
)

FIRST_STARTS = {
    "u1": "2019-11-01T17:41:44",
    "u2": "2019-11-01T17:51:55",
    "u3": "2019-11-01T17:58:15",
    "u4": "2019-11-01T18:01:31",
    "u5": "2019-11-04T08:45:08",
    "u6": "2019-11-04T08:57:30",
    "u7": "2019-11-04T13:33:40",
}

# Fields: user, conversation, index, start time, arm, plan, path flags, hours_since_start, num_convo, hours_since_last.
SAME_DAY_ROWS = [
    ("u1", "c1", 0, "2019-11-01T17:42:09", "1", None, "00000010000", 0, 2, 0),
    ("u1", "c2", 1, "2019-11-01T17:51:00", None, None, "00000100000", 0, 2, 0),
    ("u2", "c3", 0, "2019-11-01T17:52:35", "2", None, "01101100110", 0, 2, 0),
    ("u2", "c4", 1, "2019-11-01T17:54:48", None, None, "00000010000", 0, 2, 0),
    ("u4", "c5", 0, "2019-11-01T18:01:50", "1", None, "01101100011", 0, 2, 0),
    ("u4", "c6", 1, "2019-11-01T18:03:55", None, None, "00000010000", 0, 2, 0),
    ("u5", "c7", 0, "2019-11-04T08:47:04", "1", None, "01101100110", 0, 1, 0),
    ("u6", "c8", 0, "2019-11-04T09:00:32", "1", None, "01101100110", 0, 2, 0),
    ("u6", "c9", 1, "2019-11-04T12:36:47", None, None, "00101101011", 3, 2, 3),
    ("u7", "c10", 0, "2019-11-04T13:33:59", "2", "yearly", "01101100110", 0, 4, 0),
    ("u7", "c11", 1, "2019-11-04T13:41:08", None, None, "00010000000", 0, 4, 0),
    ("u7", "c12", 2, "2019-11-04T13:41:23", None, None, "00101100010", 0, 4, 0),
    ("u7", "c13", 3, "2019-11-04T13:42:48", None, None, "10101100111", 0, 4, 0),
]
LATER_DAY_ROWS = [
    ("u3", "c14", 0, "2019-11-04T08:39:00", "1", None, "00000010000", 62, 1, 0),
    ("u4", "c15", 2, "2019-11-04T12:39:00", None, None, "01000100000", 66, 4, 66),
    ("u4", "c16", 3, "2019-11-04T12:58:00", None, None, "00000100000", 66, 4, 0),
]


def at(time):
    return f"2024-03-10T{time}:00"


FIRST_START_LINE = first_start("u", at("00:00"))


def export(lines_df, partition_columns=(), paths=STANDARD_PATHS):
    events = (
        parse_feature_events(lines_df)
        .withColumnRenamed("export_day", "day")
        .checkpoint()
    )
    return apply_export_layout(
        expand_duplicates(conversation_features(events, partition_columns)), paths
    ).drop("day")


def exported(spark, lines, *columns):
    return collect_sorted_rows(export(create_lines_df(spark, lines)), *columns)


def make_expected_row(
    user, conversation, index, start_time, arm, plan, flags, *metrics
):
    started_at, first_start_at = map(
        datetime.fromisoformat, (start_time, FIRST_STARTS[user])
    )
    return (
        user,
        conversation,
        "1.10",
        index,
        started_at,
        arm,
        first_start_at,
        plan,
        *map(int, flags),
        *metrics,
    )


@pytest.fixture(scope="module")
def two_days(spark):
    lines_by_day = {"2019-11-01": [], "2019-11-04": []}
    for user, timestamp in FIRST_STARTS.items():
        lines_by_day[timestamp[:10]].append(first_start(user, timestamp))
    for user, conversation, index, timestamp, arm, plan, flags, *_ in (
        SAME_DAY_ROWS + LATER_DAY_ROWS
    ):
        lines = lines_by_day[timestamp[:10]]
        lines.append(start(user, conversation, timestamp, index))
        paths = [
            path
            for path, flag in zip(STANDARD_PATHS, flags, strict=True)
            if flag == "1"
        ]
        if paths != [NO_PATH]:
            lines.append(
                completion(
                    user,
                    conversation,
                    [path[5:].replace("_", " ").title() for path in paths],
                )
            )
        if arm:
            lines.append(
                experiment(
                    user, conversation, {"1": "With Voice", "2": "No Voice"}[arm]
                )
            )
        if plan:
            lines.append(subscription(user, conversation, plan))
    return reduce(
        DataFrame.union,
        (
            create_lines_df(spark, lines, date.fromisoformat(day))
            for day, lines in lines_by_day.items()
        ),
    )


def test_daily_exports_contain_only_first_day_conversations(two_days):
    assert collect_sorted_rows(export(two_days, ["day"])) == in_order(
        make_expected_row(*row) for row in SAME_DAY_ROWS
    )


def test_history_export_includes_and_counts_later_conversations(two_days):
    updated_rows = [
        (*row[:8], 4, row[9]) if row[0] == "u4" else row for row in SAME_DAY_ROWS
    ]
    assert collect_sorted_rows(export(two_days)) == in_order(
        make_expected_row(*row) for row in updated_rows + LATER_DAY_ROWS
    )


def test_shift_days_changes_only_dates(two_days):
    timestamp_columns = ["conversationstartedatconsta", "datelocaltimecomfirsta"]
    shifted = shift_days(
        export(two_days).filter("conversationid = 'c9'"), timestamp_columns, 134
    )
    assert collect_sorted_rows(
        shifted, *timestamp_columns, "hours_since_start", "hours_since_last"
    ) == [(datetime(2020, 3, 17, 12, 36, 47), datetime(2020, 3, 17, 8, 57, 30), 3, 3)]


def test_monthly_filter_is_case_sensitive_and_applied_after_aggregation(spark):
    lines = [
        FIRST_START_LINE,
        start("u", "a", at("00:00")),
        start("u", "b", at("02:00")),
        start("u", "c", at("05:00")),
    ]
    lines += [subscription("u", "b", "monthly"), subscription("u", "c", "Monthly")]
    assert exported(
        spark,
        lines,
        "conversationid",
        "frequencysubcon",
        "num_convo",
        "hours_since_last",
    ) == [
        ("a", None, 3, 0),
        ("c", "Monthly", 3, 3),
    ]


def test_null_join_keys_match_but_are_not_counted(spark):
    lines = [
        FIRST_START_LINE,
        start("u", None, at("01:00")),
        completion("u", None, ["Goals"]),
    ]
    lines += [
        first_start(None, at("00:00")),
        start(None, "a", at("01:00")),
        start(None, "b", at("09:00")),
    ]
    assert exported(
        spark,
        lines,
        "distinct_id",
        "conversationid",
        "path_goals",
        "num_convo",
        "hours_since_last",
    ) == [
        ("u", None, 1, 0, 0),
        (None, "a", 0, None, 0),
        (None, "b", 0, None, 0),
    ]


def test_duplicate_events_fan_out_in_joins(spark):
    lines = [
        FIRST_START_LINE,
        FIRST_START_LINE,
        start("u", "a", at("01:00")),
        start("u", "b", at("04:00")),
        start("u", "b", at("04:00")),
    ]
    rows = exported(spark, lines, "conversationid", "hours_since_last")
    assert rows == [("a", 0)] * 2 + [("b", 0)] * 4 + [("b", 3)] * 4


def test_missing_timestamp_drops_row_but_malformed_timestamp_does_not(spark):
    lines = [FIRST_START_LINE, start("u", "a", None), start("u", "b", "n/a")]
    columns = [
        "conversationid",
        "conversationstartedatconsta",
        "hours_since_start",
        "hours_since_last",
    ]
    assert exported(spark, lines, *columns) == [("b", None, None, None)]


def test_gaps_use_timestamp_order_not_input_order(spark):
    lines = [
        FIRST_START_LINE,
        start("u", "z", at("05:00")),
        start("u", "y", at("05:00")),
        start("u", "x", at("02:00")),
    ]
    assert exported(spark, lines, "conversationid", "hours_since_last") == [
        ("x", 0),
        ("y", 3),
        ("z", 0),
    ]


def test_day_without_conversation_starts_produces_no_rows(spark):
    assert exported(spark, [FIRST_START_LINE]) == []
