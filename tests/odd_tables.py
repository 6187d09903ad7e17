"""Generate small synthetic test tables with many ties, nulls, duplicates and malformed strings."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from eventmill.events import COMPLETION, EXPERIMENT, FIRST_START, START, SUBSCRIPTION
from eventmill.sources.exports import export_columns
from tests.support import EVENT_SCHEMA, LINE_SCHEMA

EVENT_NAMES = [
    FIRST_START,
    *[START] * 5,
    *[COMPLETION] * 4,
    EXPERIMENT,
    EXPERIMENT,
    SUBSCRIPTION,
    "conversation started",
]
USERS = [
    *["shared"] * 12,
    None,
    "",
    "U1",
    "é",
    "～",
    "\U0001f600",
    'a,"b"',
    *(f"u{n}" for n in range(16)),
]
CONVERSATIONS = [None, "", "C1", *(f"c{n}" for n in range(9))]
LABELS = [
    "Goals",
    "GOALS",
    "Goals ",
    "Mood Tracking",
    "N",
    "Thoughts",
    "Évasion",
    "Plans, Big",
    "v1.5",
    "",
    None,
]
UNITS = ["hello", "hello", "ask", "Ask", "reply", "bye", "", None]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-3-9T7:5:3",
    "2024-02-30T10:00:00",
    "2024-03-10T02:30:00",
    "2024-03-10T10:00:60",
    "2024-03-10T24:00:00",
    "2024-03-10 10:00:00",
    "2024-03-10T10:00:00Z",
    "2024-03-10T10:00:00\n",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:59",
]
MALFORMED_LINES = [
    "",
    " \t",
    "gateway timeout",
    "null",
    '{"event": "Conversation Started", "properties": {"distinct_id": "u1"',
    '{"event": "Conversation Started", "properties": null}',
    '{"event": "Conversation Started", "properties": [1]}',
    '{"event": 7, "properties": {}}',
    '[{"event": "Conversation Started", "properties": {}}]',
    '{"event": "Conversation Started", "properties": {}} trailing',
]
# Offsets at and around the jobs' time thresholds: 30 minutes, one hour, one day and one week.
OFFSETS_S = [
    0,
    0,
    1,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
    7200,
    9000,
    86_400,
    86_401,
    604_800,
    604_801,
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 2, 25),
    date(2024, 2, 26),
    date(2024, 3, 3),
    date(2024, 3, 10),
]


def generate_edge_case_event(rng: random.Random) -> dict:
    event_time = datetime.combine(rng.choice(DAYS), datetime.min.time()) + timedelta(
        seconds=rng.choice(OFFSETS_S)
    )

    def generate_timestamp_string():
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.25
            else event_time.isoformat()
        )

    def generate_nullable_list(values, max_size):
        return (
            None
            if rng.random() < 0.15
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    return {
        "insert_id": f"i{rng.randrange(4)}",
        "distinct_id": rng.choice(USERS),
        "event_name": rng.choice(EVENT_NAMES),
        "event_time": event_time,
        "processed_at": event_time
        + timedelta(
            seconds=rng.choice([-0.5, 0, 2.25, 3600, 3600.001, 70_000, 300_000])
        ),
        "export_day": event_time.date() + timedelta(days=rng.choice([0, 0, 0, 1])),
        "local_time": generate_timestamp_string(),
        "app_version": rng.choice(["3.10", "3.1", None]),
        "country_code": rng.choice(["NA", "US", None]),
        "device_id": (
            rng.choice(["", "u1", *(f"d{n}" for n in range(20))])
            if rng.random() < 0.08
            else None
        ),
        "conversation_id": rng.choice(CONVERSATIONS),
        "conversation_index": rng.choice([None, -1, 0, 0, 1, 2, 7]),
        "conversation_started_at": generate_timestamp_string(),
        "ab_value": rng.choice(
            [
                "With Voice",
                "With Voice",
                "No Voice",
                "No Voice",
                "No Voice ",
                "2",
                "",
                None,
            ]
        ),
        "paths_completed": generate_nullable_list(LABELS, 4),
        "units_shown": generate_nullable_list(UNITS, 8),
        "duration_s": rng.choice([None, -5, 0, 30, 65_535, 65_536, 900_000]),
        "emotion_before_scaled": rng.choice([None, -100, 0, 40]),
        "emotion_after_scaled": rng.choice([None, 0, 40, 100]),
        "frequency": rng.choice(["monthly", "monthly", "Monthly", "yearly", "", None]),
        "price": rng.choice(
            ["8.99", "8,99", "8.999", "149", "1234567890", "5\n", "", None]
        ),
        "currency": rng.choice(["USD", "usd", None]),
    }


def to_json_line(row: dict, rng: random.Random) -> str:
    properties = {
        "time": int((row["event_time"] - datetime(1970, 1, 1)).total_seconds()),
        "distinct_id": row["distinct_id"],
        "$insert_id": row["insert_id"],
        "$app_version": row["app_version"],
        "$city": rng.choice(["Ashby", "Île {d'Arne}", None]),
        "Date: Local Time": row["local_time"],
        "Conversation ID": row["conversation_id"],
        "Conversation Index": row["conversation_index"],
        "Conversation Started at": row["conversation_started_at"],
        "Value": row["ab_value"],
        "Paths Completed": row["paths_completed"],
        "Frequency": row["frequency"],
        "Price": row["price"],
        "Ratio": rng.choice([1, 2.5]),
        "Never": None,
        "Reminder": rng.choice(
            [None, "off", {}, {"On": True, "Slot": {"Hour": 7, "Days": [1, None, 2]}}]
        ),
    }
    if rng.random() < 0.3:
        properties[rng.choice(list(properties))] = rng.choice(
            [17, "17", True, ["x", 3, False], {"x": 1}]
        )
    if rng.random() < 0.3:
        del properties[rng.choice(list(properties))]
    text = json.dumps(
        {"event": row["event_name"], "properties": properties},
        ensure_ascii=rng.random() < 0.5,
    )
    return text.replace("/", "\\/") if rng.random() < 0.5 else text


def generate_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = []
    days = [date(2024, 2, 28), date(2024, 3, 3), date(2024, 3, 5), date(2024, 3, 10)]
    for day_index, day in enumerate(days):
        events = [generate_edge_case_event(rng) for _ in range(90)]
        original_lines = [to_json_line(row, rng) for row in events]
        rerun_lines = [
            *original_lines[20:70],
            *(to_json_line(row, rng) for row in events[60:]),
        ]
        runs = [original_lines[:80], rerun_lines][: 1 if day == date(2024, 3, 3) else 2]
        for attempt, texts in enumerate(runs):
            texts = [
                *texts,
                *rng.sample(texts, 4),
                *rng.sample(MALFORMED_LINES, 5),
                '{"event":"x","properties":{}}',
            ]
            lines += [(10 * attempt + day_index, day, text) for text in texts]
    # Add a day that has only a blank line and shares its run ID with another day.
    lines.append((0, date(2024, 3, 1), ""))
    rows = [
        dict(zip(LINE_SCHEMA.names, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def generate_edge_case_subscription_lines() -> list[str]:
    def build_csv_line(overrides):
        return ",".join(overrides.get(position, "") for position in range(40))

    return [
        build_csv_line(
            {0: "app_build_numbersubcon", 7: "had_persisted_distinct_idsubcon"}
        ),
        build_csv_line({39: SUBSCRIPTION}),
        build_csv_line({39: SUBSCRIPTION}),
        build_csv_line(
            {
                0: "#07",
                1: "3.10",
                2: " NA ",
                4: '"The ""Q"", Line"',
                5: '""',
                7: "3",
                17: "3.0",
                18: "-1e3",
            }
        ),
        build_csv_line({}),
        build_csv_line({7: "unknown"}),
        build_csv_line({7: "3d"}),
        build_csv_line({7: "NaN"}),
        build_csv_line({}) + ",",
        "too,few",
        "",
    ]


def write_edge_case_tables(output_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    events = [generate_edge_case_event(rng) for _ in range(500)]
    day_args = [
        None,
        "28-02-2024",
        "5-3-2024",
        "30-02-2024",
        "01-01-0000",
        "05-03-24",
        "05-03-2024\n",
        "",
    ]
    run_args = [
        (target, day) for day in day_args for target in ("local", "LOCAL", None)
    ]
    template_lines = [
        ";".join([*reversed(export_columns()), "path_goals", "path_extra"]),
        ";" * 23,
    ]
    tables = {
        "app_events": pa.Table.from_pylist(
            events + rng.choices(events, k=40), EVENT_SCHEMA
        ),
        "export_lines": pa.Table.from_pylist(
            generate_edge_case_lines(rng), LINE_SCHEMA
        ),
        "export_runs": pa.Table.from_pylist(
            [
                {
                    "run_id": run_id,
                    "run_at": datetime(2024, 2, 29, 0, 30),
                    "run_target": target,
                    "day_arg": day,
                }
                for run_id, (target, day) in enumerate(run_args)
                if run_id != 2
            ]
        ),
        "subscription_lines": pa.Table.from_pylist(
            [
                {"line_id": line_id, "file_name": "a.csv", "line_text": text}
                for line_id, text in enumerate(generate_edge_case_subscription_lines())
            ]
        ),
        "template_lines": pa.table(
            {"line_id": [2, 1], "line_text": template_lines[::-1]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
