"""Tests for duplicate JSON keys, name collisions and numeric edge cases across all readers, using synthetic lines."""

import pytest
from pyspark.sql.types import VariantType

from eventmill.events import START
from eventmill.functions.json_values import as_text, property_of, stored_property
from eventmill.plans.audits.extracts import extract_status
from eventmill.plans.ingest.declared import to_event_history
from eventmill.plans.ingest.download import fetch_events, replay_transport
from eventmill.plans.ingest.event_store import merge_lines, open_event_table
from eventmill.plans.schema.event_tables import split_events
from eventmill.plans.schema.properties import flatten_lines, schema_drift
from eventmill.sources import landing, ndjson
from tests.support import DAY, create_lines_df, collect_sorted_rows

OVERSIZED_INTEGER = "123456789012345678901234567890123456789012"


def make_start_line(members):
    return f'{{"event": "{START}", "properties": {{{members}}}}}'


VALID_LINES = [
    make_start_line('"time": 1, "$city": "x", "$city": "y", "R": {"a": 1, "a": 2}'),
    make_start_line(
        f'"time": 2, "a": {{"b": "nested", "c": [1.50, "t", null]}}, "a.b": "dotted", "a.c": null, "n": {OVERSIZED_INTEGER}'
    ),
    make_start_line(
        '"time": 3, "n": 7, "v": 3.10, "w": "say \\"x\\": 1.0]", "\\u0076": 1e3'
    ),
    f'{{"event": 1, "properties": 5, "event": "{START}", "properties": {{"time": 4}}}}',
]
INVALID_LINES = [
    f'{{"event": "{START}", "properties": {{}}, "properties": 5}}',
    f'{{"event": "{START}", "properties": {{}}, "\\u0070roperties": []}}',
    '{"event": 1.5, "properties": {}}',
    make_start_line('"n": 01.5'),
    make_start_line('"n": 1, 2.5: 1'),
    make_start_line('"n": NaN, "properties": 1'),
    make_start_line('"n": 1') * 2,
]


@pytest.fixture
def lines(spark):
    return create_lines_df(spark, VALID_LINES + INVALID_LINES)


@pytest.mark.parametrize(
    "properties",
    [ndjson.ALL_PROPERTIES, ndjson.pruned_properties_schema("R"), VariantType()],
)
def test_line_validity_is_consistent_across_schemas(lines, properties):
    valid_flags = [
        flag
        for _, flag in collect_sorted_rows(
            ndjson.parse_lines(lines, properties), "line_id", "valid"
        )
    ]
    assert valid_flags == [True] * len(VALID_LINES) + [False] * len(INVALID_LINES)
    assert collect_sorted_rows(extract_status(lines, DAY, DAY), "valid_lines") == [
        (len(VALID_LINES),)
    ]


def test_flatten_keeps_last_value_of_duplicate_keys(lines):
    assert collect_sorted_rows(
        flatten_lines(lines).filter("property != 'time'").drop("event")
    ) == [
        (0, "$city", "string", "y"),
        (0, "R.a", "number", "2"),
        (1, "a.b", "string", "dotted"),
        (1, "a.c", "array", "1.50|t"),
        (1, "n", "number", OVERSIZED_INTEGER),
        (2, "n", "number", "7"),
        (2, "v", "number", "1e3"),
        (2, "w", "string", 'say "x": 1.0]'),
    ]


def test_flattens_deep_nesting_without_materializing(spark, stored_plans):
    nested_df = create_lines_df(
        spark, [make_start_line('"k": {' * 200 + '"k": 1' + "}" * 200)]
    )
    assert (
        collect_sorted_rows(flatten_lines(nested_df), "property")
        == [(".".join("k" * 201),)]
        and not stored_plans
    )


def test_duplicate_keys_count_once_and_large_integers_keep_precision(
    spark, lines, tmp_path
):
    assert collect_sorted_rows(
        schema_drift(lines).filter("property = '$city'"), "line_count"
    ) == [(1,)]
    tables = split_events(lines, str(tmp_path))
    column_stats = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            tables.columns, "property", "data_type", "row_count", "filled"
        )
    }
    assert [column_stats[key] for key in ("$city", "n", "v")] == [
        ("string", 4, 1),
        ("string", 4, 2),
        ("double", 4, 1),
    ]
    starts_df = spark.read.parquet(tables.folders[START]).filter("timeconsta IN (2, 3)")
    assert collect_sorted_rows(starts_df, "nconsta", "vconsta", "`a.cconsta`") == [
        (OVERSIZED_INTEGER, None, ["1.50", "t", None]),
        ("7", 1e3, None),
    ]


def test_event_table_keeps_all_valid_lines(spark, lines, tmp_path):
    table = open_event_table(spark, str(tmp_path))
    merge_lines(table, lines)
    stored_df = table.read().orderBy("epoch_s")
    assert collect_sorted_rows(
        stored_df, "epoch_s", as_text(stored_property("$city"))
    ) == [(1, "y"), (2, None), (3, None), (4, None)]
    assert stored_df.collect()[2].properties.toPython()["v"] == 1000


def test_numbers_keep_source_text_and_only_integer_literals_parse_as_integers(spark):
    numbers = [
        "3.10",
        "10.0",
        "1e3",
        OVERSIZED_INTEGER,
        "9223372036854775808",
        "-9223372036854775808",
        "9300000000000000000",
    ]
    raw_lines = [
        make_start_line(
            f'"$app_version":{n},"Conversation Index":{n},"Paths Completed":[{n}]'
        )
        for n in numbers
    ]
    events_df = to_event_history(create_lines_df(spark, raw_lines))
    expected = [
        (n, -(2**63) if n.startswith("-") else None, [n]) for n in sorted(numbers)
    ]
    assert (
        collect_sorted_rows(
            events_df, "app_version", "conversation_index", "paths_completed"
        )
        == expected
    )


def test_staged_lines_round_trip_unchanged(spark, settings):
    raw_lines = [
        "\ufeffmarked",
        "two\nlines + 100%",
        "\x1eencoded:a%20b",
        "return\r",
        "",
    ]
    landing.stage_lines(create_lines_df(spark, raw_lines), settings.landing)
    assert collect_sorted_rows(
        landing.read_all_runs(spark, settings.landing), "line_text"
    ) == [(text,) for text in sorted(raw_lines)]


def test_replays_multiline_event(spark, settings):
    landing.stage_lines(
        create_lines_df(spark, [make_start_line('\n"n": "1 + 1"\n')]), settings.landing
    )
    fetched_df = fetch_events(
        spark, replay_transport(spark, settings.landing), "made-up credential", DAY, DAY
    )
    assert collect_sorted_rows(fetched_df, as_text(property_of("n"))) == [("1 + 1",)]
