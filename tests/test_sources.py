"""Tests for readers, writers and stored tables. Input lines, malformed text and credentials are synthetic."""

import base64
import csv
import io
import json
import math
import urllib.parse
import urllib.request
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from eventmill import scratch
from eventmill.errors import JobError
from eventmill.events import COMPLETION, START
from eventmill.functions.json_values import as_text, property_of, stored_property
from eventmill.parallel import run_concurrently
from eventmill.plans.audits.extracts import (
    IncompleteExtracts,
    extract_status,
    validate_extracts,
)
from eventmill.plans.features.deduplicated import (
    DuplicateFeatureRows,
    write_feature_table,
)
from eventmill.plans.ingest import declared, event_store, history, staging
from eventmill.plans.ingest.download import fetch_events
from eventmill.plans.ingest.subscriptions import scan_csv_typed
from eventmill.plans.schema.event_tables import split_events
from eventmill.plans.schema.properties import flatten_lines
from eventmill.sources import files, landing, ndjson
from eventmill.sources.export_api import ExportRequest, HttpTransport
from eventmill.sources.subscription_files import read_subscription_files
from eventmill.sources.tables import (
    read_app_events,
    create_small_dataframe,
    replace_table,
)
from eventmill.sources.versioned import KeyedTable
from tests.odd_tables import MALFORMED_LINES, generate_edge_case_subscription_lines
from tests.support import (
    DAY,
    NOON,
    assert_same_rows,
    event,
    create_events_df,
    line,
    create_lines_df,
    read_rows,
    collect_sorted_rows,
    run_sql,
)

EVENT_LINE = '{"event": "x", "properties": {"a": 1}}'


@pytest.mark.parametrize(
    "properties",
    [ndjson.ALL_PROPERTIES, ndjson.pruned_properties_schema("b"), VariantType()],
)
def test_valid_line_contains_exactly_one_event_object(spark, properties):
    valid_lines = [
        EVENT_LINE,
        f" {EVENT_LINE}\r",
        '{"properties": {}, "more": [], "event": ""}',
    ]
    invalid_lines = [text for text in MALFORMED_LINES if text.strip()]
    invalid_lines += [
        EVENT_LINE + EVENT_LINE,
        f"{EVENT_LINE},{EVENT_LINE}",
        EVENT_LINE + "}",
        EVENT_LINE[:-1],
        EVENT_LINE.replace('"', "'"),
    ]
    invalid_lines += [
        EVENT_LINE.replace("1", "NaN"),
        '{"event": "x", "properties": ""}',
        '{"Event": "x", "properties": {}}',
    ]
    invalid_lines += [f'{EVENT_LINE}, "more": 1']
    parsed_df = ndjson.parse_lines(
        create_lines_df(spark, [*valid_lines, *invalid_lines, "", " \t"]), properties
    )
    assert dict(collect_sorted_rows(parsed_df, "line_text", "valid")) == {
        text: text in valid_lines for text in valid_lines + invalid_lines
    }
    assert parsed_df.filter(
        "NOT valid AND (event IS NOT NULL OR properties IS NOT NULL)"
    ).isEmpty()


def test_staging_keeps_distinct_runs_and_overwrites_same_run_id(spark, settings):
    landing.stage_lines(
        create_lines_df(spark, ["first", "", " é\r"], run=1), settings.landing
    )
    landing.stage_lines(create_lines_df(spark, ["cut short"], run=2), settings.landing)
    landing.stage_lines(
        create_lines_df(spark, ["again", "again"], run=2), settings.landing
    )
    assert collect_sorted_rows(
        landing.read_all_runs(spark, settings.landing), "run_id", "line_text"
    ) == [
        (1, ""),
        (1, " é\r"),
        (1, "first"),
        (2, "again"),
        (2, "again"),
    ]
    assert (
        collect_sorted_rows(landing.read_latest_runs(spark, settings.landing))
        == [("again", DAY, 2)] * 2
    )


def test_retention_copies_unexpired_days_and_preserves_source(
    spark, settings, tmp_path
):
    for day in (4, 5, 6, 12):
        landing.stage_lines(
            create_lines_df(spark, ["x"], date(2024, 3, day)), settings.landing
        )
    for today, expected_days in ((10, [5, 6, 12]), (11, [6, 12]), (11, [6, 12])):
        retained_df = staging.retain_landing(
            spark, settings, date(2024, 3, today), str(tmp_path / "kept")
        )
        assert [
            day.day for (day,) in collect_sorted_rows(retained_df, "export_day")
        ] == expected_days
    with pytest.raises(JobError, match="overlaps"):
        staging.retain_landing(spark, settings, DAY, settings.landing)
    assert len(landing.list_landed_runs(spark, settings.landing)) == 4


def test_extract_validation_reports_empty_and_malformed_days(spark):
    lines_df = create_lines_df(spark, [EVENT_LINE], date(2024, 3, 8)).union(
        create_lines_df(spark, [EVENT_LINE, "oops"])
    )
    validate_extracts(extract_status(lines_df, date(2024, 3, 8), date(2024, 3, 8)))
    with pytest.raises(
        IncompleteExtracts, match="^2024-03-09 is empty, 2024-03-10 is malformed$"
    ):
        validate_extracts(extract_status(lines_df, date(2024, 3, 8), DAY))


def test_each_request_includes_credential_day_and_event_names(spark):
    class EchoTransport:
        def parts(self, request):
            return [None]

        def fetch(self, request, part):
            request_summary = (
                f"{request.credential} {request.day} {'+'.join(request.events)}"
            )
            yield json.dumps(
                {"event": "echo", "properties": {"asked": request_summary}}
            ).encode()

    events_df = fetch_events(
        spark, EchoTransport(), "not-a-secret", date(2024, 3, 9), DAY, ["a", "b"]
    )
    assert collect_sorted_rows(events_df, "day", as_text(property_of("asked"))) == [
        (date(2024, 3, 9), "not-a-secret 2024-03-09 a+b"),
        (DAY, "not-a-secret 2024-03-10 a+b"),
    ]
    assert "not-a-secret" not in events_df._jdf.queryExecution().toString()
    assert fetch_events(spark, EchoTransport(), "", DAY, date(2024, 3, 9)).count() == 0


@pytest.mark.parametrize(
    ("per_event", "lists"), [(False, ['["a", "b/c"]']), (True, ['["a"]', '["b/c"]'])]
)
def test_http_transport_posts_form_with_basic_auth(monkeypatch, per_event, lists):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.BytesIO(b"one\ntwo")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://example.com/export", per_event)
    request = ExportRequest("not-a-secret", DAY, ("a", "b/c"))
    lines = [
        text
        for part in transport.parts(request)
        for text in transport.fetch(request, part)
    ]

    assert lines == [b"one", b"two"] * len(lists)
    assert [
        dict(urllib.parse.parse_qsl(http_request.data.decode()))
        for http_request in sent_requests
    ] == [
        {"from_date": "2024-03-10", "to_date": "2024-03-10", "event": event_names}
        for event_names in lists
    ]
    assert (
        base64.b64decode(
            sent_requests[0].get_header("Authorization").removeprefix("Basic ")
        )
        == b"not-a-secret:"
    )


def test_subscription_parsing_matches_python_csv_reader(spark, data_dir):
    subscriptions_df = scan_csv_typed(spark, data_dir)
    converters = [
        float if data_type == "double" else str
        for _, data_type in subscriptions_df.dtypes
    ]
    expected = []
    for fields in csv.reader(
        row["line_text"] for row in read_rows(data_dir, "subscription_lines")
    ):
        try:
            values = [
                convert(field) if field else None
                for convert, field in zip(converters, fields, strict=True)
            ]
        except ValueError:
            continue
        if not any(isinstance(value, float) and math.isnan(value) for value in values):
            expected.append(values)
    assert len(subscriptions_df.columns) == 40 and converters.count(float) == 9
    assert_same_rows(subscriptions_df, expected)


def test_rejected_subscription_lines_are_quarantined(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(generate_edge_case_subscription_lines())
    )
    read_subscription_files(spark, str(tmp_path / "in"), str(tmp_path / "rejected"))
    reasons = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "rejected_for"
    )
    assert reasons == [("field_count",)] * 2 + [("not_a_number",)] * 3


def test_declared_events_match_history_schema_and_source_values(spark, sample_dir):
    events_df = declared.parse_declared_events(spark, sample_dir)
    assert dict(events_df.dtypes) == dict(read_app_events(spark, sample_dir).dtypes)

    def keep_if_type(expected_type, value):
        return value if type(value) is expected_type else None

    expected = []
    cursor = run_sql(
        sample_dir, f"SELECT event, properties FROM ({ndjson.LATEST_VALID_LINES_SQL})"
    )
    for event_name, properties_json in cursor.fetchall():
        properties = json.loads(properties_json)
        delay_ms = properties["mp_processing_time_ms"] - 1000 * properties["time"]
        values = (
            keep_if_type(int, properties.get("Duration (s)")),
            keep_if_type(bool, properties.get("$wifi")),
            len(properties.get("Units Shown") or []),
        )
        expected.append((event_name, properties["$insert_id"], delay_ms, *values))
    delay_ms_col = (
        (F.col("processed_at") - F.col("event_time")).cast("decimal(18,6)") * 1000
    ).cast("long")
    unit_count_col = F.coalesce(F.array_size("units_shown"), F.lit(0))
    assert_same_rows(
        events_df.select(
            "event_name",
            "insert_id",
            delay_ms_col,
            "duration_s",
            "device.wifi",
            unit_count_col,
        ),
        expected,
    )


def test_objects_are_flattened_at_any_depth(spark):
    nested = {
        "a": {"b": {"c": {"d": {"e": -1, "f": None}}, "g": ["x", None, True]}},
        "h": [],
    }
    assert collect_sorted_rows(
        flatten_lines(create_lines_df(spark, [line("x", nested)])),
        "property",
        "json_type",
        "value_text",
    ) == [
        ("a.b.c.d.e", "number", "-1"),
        ("a.b.g", "array", "x|true"),
        ("h", "array", ""),
    ]


def test_split_events_infers_types_and_rejects_column_name_collisions(spark, tmp_path):
    raw_lines = [
        line(
            START,
            {
                "distinct_id": "u",
                "Hour": 7,
                "Ratio": 1,
                "Tags": ["a"],
                "Alarm": {"On": True},
                "N": 3,
            },
        ),
        line(
            START,
            {
                "distinct_id": "v",
                "Hour": "08",
                "Ratio": 0.5,
                "Never": None,
                "Alarm": "off",
                "N": {},
            },
        ),
        line(COMPLETION, {"$os": "a", "OS": "b"}),
    ]
    tables = split_events(create_lines_df(spark, raw_lines), str(tmp_path))

    assert tables.refused == {COMPLETION: "'$os' and 'OS' would share osconcom"}
    assert [folder.name for folder in tmp_path.iterdir()] == ["consta"]
    stored_df = spark.read.parquet(tables.folders[START])
    assert sorted(stored_df.dtypes) == collect_sorted_rows(
        tables.columns.filter(F.col("event") == START), "column_name", "data_type"
    )
    assert stored_df.orderBy("distinct_id").toArrow().to_pydict() == {
        "distinct_id": ["u", "v"],
        "eventconsta": [START, START],
        "hourconsta": ["7", "08"],
        "ratioconsta": [1.0, 0.5],
        "tagsconsta": [["a"], None],
        "neverconsta": [None, None],
        "alarmconsta": [None, "off"],
        "alarm.onconsta": [True, None],
        "nconsta": [3, None],
    }


def make_line_with_city(user, city, epoch_s=1_710_000_000):
    return line(START, {"time": epoch_s, "distinct_id": user, "$city": city})


def test_interrupted_merge_is_atomic_and_retryable(spark, tmp_path, monkeypatch):
    table = event_store.open_event_table(spark, str(tmp_path))
    first_run_df = create_lines_df(
        spark,
        [
            make_line_with_city("a", "old"),
            make_line_with_city("b", "omitted", 0),
            make_line_with_city(None, "old", None),
        ],
        run=1,
    )
    rerun_df = create_lines_df(
        spark,
        [
            make_line_with_city("a", "new"),
            make_line_with_city("c", "late"),
            make_line_with_city(None, "new", None),
        ],
        run=2,
    )

    def read_stored_rows():
        return collect_sorted_rows(
            table.read(),
            "distinct_id",
            as_text(stored_property("$city")),
            "first_run_id",
            "last_run_id",
        )

    def raise_connection_error(*_):
        raise ConnectionError

    event_store.merge_lines(table, first_run_df)
    rows_before = read_stored_rows()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish_text", raise_connection_error)
        event_store.merge_lines(table, rerun_df)
    assert read_stored_rows() == rows_before

    event_store.merge_lines(table, rerun_df)
    assert not (tmp_path / "version=1" / "event_day=1970-01-01").exists()
    event_store.merge_lines(table, first_run_df)
    assert read_stored_rows() == [
        ("a", "new", 1, 2),
        ("b", "omitted", 1, 1),
        ("c", "late", 2, 2),
        (None, "new", 1, 2),
    ]


def test_keyed_table_skips_versions_before_latest_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.snapshot_every = 3
    expected = {}
    change_batches = [
        {"a": 1, "b": 2, None: 3},
        {"a": 4},
        {"b": None},
        {"c": 5, None: 6},
        {},
        {"a": None, "b": 7},
    ]
    for version, changes in enumerate(change_batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.merge(
            create_small_dataframe(
                spark, rows, "key string, value long, deleted boolean"
            ),
            version,
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(collect_sorted_rows(table.read())) == expected
    # Version 4 changed nothing, so it has no bucket to read.
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "version=3",
        "version=5",
    }


def test_deduplication_keeps_all_fields_of_first_delivery(spark):
    redelivered_at = datetime(2024, 3, 11)
    rows = [
        event(START, processed_at=redelivered_at, price="a", currency="a"),
        event(START, price="z", currency=None),
    ]
    deduplicated_df = history.first_deliveries(create_events_df(spark, rows))
    assert collect_sorted_rows(
        deduplicated_df, "processed_at", "price", "currency", "deliveries"
    ) == [(NOON, "z", None, 2)]


def test_duplicate_feature_rows_do_not_overwrite_existing_table(spark, tmp_path):
    features_df = create_small_dataframe(
        spark, [("u", "c")], "distinct_id string, conversationid string"
    )
    write_feature_table(features_df, str(tmp_path))
    with pytest.raises(DuplicateFeatureRows):
        write_feature_table(features_df.union(features_df), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.parquet", "day=2024-03-10"])
def test_replace_table_does_not_overwrite_unrelated_data(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(JobError, match="left alone"):
            replace_table(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep me"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    folder_before = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        scoped_folders = [
            scratch.create_scratch_folder(spark, "inside"),
            *run_concurrently(
                spark, [lambda: scratch.create_scratch_folder(spark, "job")]
            ),
        ]
    folder_after = scratch.create_scratch_folder(spark, "after")
    assert [
        Path(folder).exists()
        for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
