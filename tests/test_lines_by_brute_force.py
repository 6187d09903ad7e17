"""Compare the wide merge, reconciliation and schema validation with reference implementations on the same input."""

import json
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventmill.events import (
    COMPLETION,
    EVENT_TYPES,
    EXPERIMENT,
    FIRST_START,
    START,
    SUBSCRIPTION,
)
from eventmill.functions.names import export_name
from eventmill.plans.audits.reconciliation import EVENT_KEY, reconcile_event_history
from eventmill.plans.exports.gate import GATE_DAILY_EXPORTS_SQL, gate_daily_exports
from eventmill.plans.features.wide_merge import (
    REPORT_COLUMNS,
    AmbiguousColumns,
    merge_all_properties,
    merge_event_tables,
)
from eventmill.plans.ingest.declared import DECLARED_PROPERTIES, DEVICE_PROPERTIES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    line,
    create_lines_df,
    read_rows,
    collect_sorted_rows,
)

INTEGER_COLUMNS = "conversation_index duration_s emotion_before_scaled emotion_after_scaled screen_height screen_width".split()


def read_latest_run_events(data_dir, table):
    """Yield (day, event name, properties) for valid lines in each day's latest run. Floats stay as raw strings."""
    rows = read_rows(data_dir, table)
    latest_runs = dict(sorted((row["export_day"], row["run_id"]) for row in rows))
    for row in rows:
        try:
            record = json.loads(row["line_text"], parse_float=str)
        except ValueError:
            continue
        match record:
            case {"event": str(name), "properties": dict(properties)} if (
                row["run_id"] == latest_runs[row["export_day"]]
            ):
                yield row["export_day"], name, properties


def leaves(properties, prefix=""):
    for key, value in properties.items():
        yield from (
            leaves(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else [(prefix + key, value)]
        )


def as_text(value):
    return str(value) if type(value) in (str, int) else None


def test_wide_merge_matches_python_reference(spark, sample_dir):
    tables = defaultdict(list)
    for day, name, properties in read_latest_run_events(sample_dir, "export_lines"):
        if name in EVENT_TYPES:
            row = {
                export_name(name, key): value
                for key, value in [*leaves(properties), ("event", name)]
            }
            tables[day, row.pop("distinct_id", None), name].append(
                (row.pop("conversationid", None), row)
            )

    def get_matching_rows(day, user, name, conversation):
        return [
            row
            for join_key, row in tables.get((day, user, name), [])
            if join_key == conversation
        ] or [{}]

    expected = []
    for (day, user, name), first_starts in tables.items():
        for conversation, start in (
            tables.get((day, user, START), [(None, {})]) if name == FIRST_START else []
        ):
            outcomes = (
                get_matching_rows(day, user, event_type, conversation)
                for event_type in (COMPLETION, EXPERIMENT, SUBSCRIPTION)
            )
            for parts in product([row for _, row in first_starts], [start], *outcomes):
                merged = {
                    column: value
                    for part in parts
                    for column, value in part.items()
                    if value is not None
                }
                report_values = [
                    as_text(merged.get(column)) for column in REPORT_COLUMNS.values()
                ]
                expected.append((day, user, conversation, *report_values, len(merged)))
    assert_same_rows(merge_event_tables(spark, sample_dir), expected)


def test_wide_merge_preserves_keys_and_types_per_event(spark):
    # Synthetic lines covering null, empty and numeric join keys, a duplicate, an escaped event name and malformed JSON.
    start_line = line(START, {"Distinct_ID": "7", "Conversation ID": 1, "n": 2})
    lines = [
        line(
            FIRST_START, {"distinct_id": 7, "Conversation ID": "ignored", "n": "text"}
        ),
        line(FIRST_START, {"n": "nobody"}),
        line(FIRST_START, {"distinct_id": ""}),
        start_line,
        start_line.replace("Started", "St\\u0061rted"),
        line(COMPLETION, {"distinct_id": "7", "conversation-id": "1", "n": 0.5}),
        line(EXPERIMENT, {"distinct_id": None, "n": True}),
        line("Other", {"distinct_id": "7", "n": START}),
        *[start_line[:-1], "", None],
    ]
    merged = merge_all_properties(create_lines_df(spark, lines))
    assert collect_sorted_rows(
        merged,
        "distinct_id",
        "conversationid",
        "ncomfirsta",
        "nconsta",
        "nconcom",
        "nabonbvoi",
    ) == [
        ("", None, None, None, None, None),
        *[("7", "1", "text", 2, 0.5, None)] * 2,
        (None, None, "nobody", None, None, True),
    ]
    assert not [name for name in merged.columns if name.endswith("subcon")]


def test_wide_merge_of_empty_input_has_only_key_columns(spark):
    merged = merge_all_properties(create_lines_df(spark, []))
    assert (
        merged.columns == ["day", "distinct_id", "conversationid"] and merged.isEmpty()
    )


def test_wide_merge_raises_on_column_name_collision(spark):
    with pytest.raises(AmbiguousColumns, match="osconsta"):
        merge_all_properties(
            create_lines_df(spark, [line(START, {"$os": "a", "OS": "b"})])
        )


def cast_to_declared_type(column, value):
    if column in ("event_time", "processed_at"):
        unit = (
            timedelta(seconds=1)
            if column == "event_time"
            else timedelta(milliseconds=1)
        )
        try:
            return datetime(1970, 1, 1) + value * unit if type(value) is int else None
        except OverflowError:
            return None
    if column in ("paths_completed", "units_shown"):
        return list(map(as_text, value)) if isinstance(value, list) else None
    if column in INTEGER_COLUMNS:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if column == "wifi":
        return value if isinstance(value, bool) else None
    return as_text(value)


def test_reconciliation_matches_python_reference(spark, sample_dir):
    property_keys = {
        column: spec.key
        for column, spec in (DECLARED_PROPERTIES | DEVICE_PROPERTIES).items()
    }
    archive = [
        {"export_day": day, "event_name": name}
        | {
            c: cast_to_declared_type(c, properties.get(key))
            for c, key in property_keys.items()
        }
        for day, name, properties in read_latest_run_events(sample_dir, "archive_lines")
    ]
    days = {row["export_day"] for row in read_rows(sample_dir, "archive_lines")}
    history = [
        row | (row["device"] or {})
        for row in read_rows(sample_dir, "app_events")
        if row["export_day"] in days
    ]
    events_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((archive, history)):
        for row in rows:
            events_by_key[tuple(row[column] for column in EVENT_KEY)][side].append(row)

    def get_distinct_values(rows, column):
        values = (row.get(column) for row in rows)
        return {
            (
                "|".join(x for x in value if x is not None)
                if isinstance(value, list)
                else value
            )
            for value in values
        }

    expected = []
    for key, (archive_rows, history_rows) in events_by_key.items():
        mismatched_columns = "|".join(
            column
            for column in sorted(property_keys)
            if get_distinct_values(archive_rows, column)
            != get_distinct_values(history_rows, column)
        )
        if not (archive_rows and history_rows):
            expected.append(
                (
                    *key,
                    "only_lines" if archive_rows else "only_history",
                    len(archive_rows),
                    len(history_rows),
                    None,
                )
            )
        elif mismatched_columns or len(archive_rows) != len(history_rows):
            status = "values_differ" if mismatched_columns else "counts_differ"
            expected.append(
                (*key, status, len(archive_rows), len(history_rows), mismatched_columns)
            )
    assert_same_rows(reconcile_event_history(spark, sample_dir), expected)


def test_schema_validation_matches_sql_after_deduplicating_json_keys(
    spark, sample_dir, tmp_path
):
    for table in ("export_lines", "archive_lines"):
        rows = read_rows(sample_dir, table)
        for row in rows:
            with suppress(ValueError):
                row["line_text"] = json.dumps(json.loads(row["line_text"]))
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    assert_matches_sql(
        gate_daily_exports(spark, sample_dir), tmp_path, GATE_DAILY_EXPORTS_SQL
    )
