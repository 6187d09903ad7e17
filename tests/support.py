"""Test helpers for building synthetic events and comparing results."""

import json
import math
from collections import namedtuple
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from eventmill.events import COMPLETION, EXPERIMENT, FIRST_START, START, SUBSCRIPTION

DAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)

_TEXT_COLUMNS = """insert_id distinct_id event_name local_time app_version country_code device_id conversation_id
    conversation_started_at ab_value frequency price currency"""
_INTEGER_COLUMNS = (
    "conversation_index duration_s emotion_before_scaled emotion_after_scaled"
)

EVENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_TEXT_COLUMNS.split(), pa.string()),
        **dict.fromkeys(_INTEGER_COLUMNS.split(), pa.int64()),
        **dict.fromkeys(["event_time", "processed_at"], pa.timestamp("us")),
        **dict.fromkeys(["paths_completed", "units_shown"], pa.list_(pa.string())),
        "export_day": pa.date32(),
    }
)
LINE_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "run_id": pa.int64(),
        "export_day": pa.date32(),
        "line_text": pa.string(),
    }
)


def event(event_name, user_id="u1", conversation_id=None, at=NOON, **overrides):
    """Build an event history row as a dict."""
    keys = {
        "insert_id": "i",
        "event_name": event_name,
        "distinct_id": user_id,
        "conversation_id": conversation_id,
    }
    return {
        **keys,
        "event_time": at,
        "processed_at": at,
        "export_day": at.date(),
        **overrides,
    }


def create_events_df(spark, events):
    schema = from_arrow_schema(EVENT_SCHEMA, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(events, EVENT_SCHEMA), schema)


def line(event_name, properties):
    return json.dumps({"event": event_name, "properties": properties})


def first_start(user_id, local_time):
    return line(FIRST_START, {"distinct_id": user_id, "Date: Local Time": local_time})


def start(user_id, conversation_id, started_at, index=0):
    properties = {
        "Conversation Started at": started_at,
        "Conversation Index": index,
        "$app_version": "1.10",
    }
    return line(
        START,
        {"distinct_id": user_id, "Conversation ID": conversation_id, **properties},
    )


def completion(user_id, conversation_id, labels):
    return line(
        COMPLETION,
        {
            "distinct_id": user_id,
            "Conversation ID": conversation_id,
            "Paths Completed": labels,
        },
    )


def experiment(user_id, conversation_id, arm):
    return line(
        EXPERIMENT,
        {"distinct_id": user_id, "Conversation ID": conversation_id, "Value": arm},
    )


def subscription(user_id, conversation_id, frequency):
    return line(
        SUBSCRIPTION,
        {
            "distinct_id": user_id,
            "Conversation ID": conversation_id,
            "Frequency": frequency,
        },
    )


def create_lines_df(spark, texts, day=DAY, run=1):
    rows = [
        {"line_id": line_id, "run_id": run, "export_day": day, "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LINE_SCHEMA))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_events(data_dir, event_name=None, known=()):
    """Read event history rows, optionally filtered by event name and by non-null values in the ``known`` columns."""
    conditions = [
        f"event_name = '{event_name}'" if event_name else "true",
        *(f"{column} IS NOT NULL" for column in known),
    ]
    result = run_sql(data_dir, f"FROM app_events WHERE {' AND '.join(conditions)}")
    row_type = namedtuple("Event", [column[0] for column in result.description])
    return [row_type(*row) for row in result.fetchall()]


def get_path_columns(row):
    return {
        "path_" + label.lower().replace(" ", "_")
        for label in row.paths_completed or []
        if label is not None
    }


def run_sql(data_dir, statement):
    """Execute a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.execute(statement)


def in_order(rows):
    """Return rows as sorted tuples, with nulls last."""

    def sort_key(row):
        return [
            (
                (1, 0)
                if v is None
                else (0, float(f"{v:.6f}") if isinstance(v, float) else v)
            )
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return in_order(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def values_match(a, b):
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-11)
        )

    actual = collect_sorted_rows(df)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(df, data_dir, statement):
    result = run_sql(data_dir, statement)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(df, result.fetchall())


def get_final_plan(df):
    """Execute the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
