from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventmill.events import EVENT_TYPES
from eventmill.functions import clock, encoders, json_values, names
from eventmill.sources.tables import create_small_dataframe


def apply_column_function(spark, function, values, value_type="string"):
    df = create_small_dataframe(
        spark, [[value] for value in values], f"value {value_type}"
    )
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def test_parses_unpadded_and_dst_gap_timestamps(spark):
    timestamps = ["2024-1-2T3:4:5", "2024-03-10T02:30:00", "0001-01-01T00:00:00"]
    expected = [
        datetime(2024, 1, 2, 3, 4, 5),
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
    ]
    assert apply_column_function(spark, clock.parse_clock_text, timestamps) == expected


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic timestamp strings that are deliberately malformed.
    valid = "2024-01-02T03:04:05"
    invalid = [
        None,
        "",
        f"{valid}Z",
        f"{valid}.2",
        f"{valid}\n",
        f" {valid}",
        valid.replace("T", " "),
        valid[:16],
    ]
    invalid += [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    assert set(apply_column_function(spark, clock.parse_clock_text, invalid)) == {None}


def test_hours_between_is_floored_across_dst_transition(spark):
    epoch_before_dst = 1_710_034_200

    def compute_hours(offset):
        return clock.hours_between(
            *(
                clock.from_epoch_seconds(F.lit(epoch_before_dst) + s)
                for s in (0, offset)
            )
        )

    offsets = [-3601, -1, 0, 3599, 3600, 90_000, None]
    assert apply_column_function(spark, compute_hours, offsets, "long") == [
        -2,
        -1,
        0,
        0,
        1,
        25,
        None,
    ]


def test_out_of_range_epoch_times_are_null(spark):
    assert apply_column_function(
        spark, clock.from_epoch_seconds, [-1, 2**63 - 1], "long"
    ) == [datetime(1969, 12, 31, 23, 59, 59), None]
    assert apply_column_function(
        spark, clock.from_epoch_millis, [1_250, -(2**63)], "long"
    ) == [
        datetime(1970, 1, 1, 0, 0, 1, 250_000),
        None,
    ]


def test_weeks_begin_on_monday(spark):
    days = [date(2024, 3, 10), date(2024, 3, 11)]
    assert apply_column_function(spark, clock.monday_of, days, "date") == [
        date(2024, 3, 4),
        date(2024, 3, 11),
    ]


def test_event_suffixes(spark):
    suffixes = apply_column_function(
        spark, names.suffix_of, [*EVENT_TYPES, " Push_Token *\tRe-sent ", ""]
    )
    assert suffixes == [
        "comfirsta",
        "consta",
        "concom",
        "abonbvoi",
        "subcon",
        "pusre",
        "",
    ]


def test_only_join_keys_omit_event_suffix(spark):
    keys = [
        "Conversation ID",
        "distinct_id",
        "$app_version",
        "Date: Local Time",
        "Duration (s)",
        "Opt-In*",
    ]
    assert apply_column_function(
        spark,
        lambda key: names.property_column_name(F.lit("Conversation Started"), key),
        keys,
    ) == [
        "conversationid",
        "distinct_id",
        "app_versionconsta",
        "datelocaltimeconsta",
        "duration(s)consta",
        "optinconsta",
    ]


def test_unknown_arms_pass_through(spark):
    arms = ["With Voice", "No Voice", "with voice", None]
    assert apply_column_function(spark, encoders.encode_arm, arms) == [
        "1",
        "2",
        "with voice",
        None,
    ]


def test_null_and_empty_label_arrays_encode_differently(spark):
    label_arrays = [None, [], [None], ["Sleep Aid", "Goals", "GOALS", "Goals "]]
    paths = apply_column_function(
        spark,
        lambda labels: encoders.or_no_path(encoders.path_set(labels)),
        label_arrays,
        "array<string>",
    )
    assert paths == [
        ["path_n"],
        [],
        [],
        ["path_goals", "path_goals_", "path_sleep_aid"],
    ]


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (json_values.as_text, ["7", "7", "2.5", None, None, None, None]),
        (json_values.as_integer, [None, 7, None, None, None, None, None]),
        (json_values.as_double, [None, 7.0, 2.5, None, None, None, None]),
        (json_values.as_boolean, [None, None, None, True, None, None, None]),
        (
            json_values.as_text_list,
            [None, None, None, None, ["a", "1", None], None, None],
        ),
        (
            json_values.json_type,
            ["string", "number", "number", "boolean", "array", "object", None],
        ),
        (json_values.is_object, [False, False, False, False, False, True, False]),
    ],
)
def test_json_type_mismatch_returns_null(spark, reader, expected):
    json_strings = ['"7"', "7", "2.5", "true", '["a", 1, false]', '{"a": 1}', "null"]
    assert (
        apply_column_function(
            spark, lambda column: reader(F.parse_json(column)), json_strings
        )
        == expected
    )
