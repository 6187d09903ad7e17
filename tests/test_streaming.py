"""Tests for late events, failures and restarts in streaming jobs. All events are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventmill.events import COMPLETION, FIRST_START, START, SUBSCRIPTION
from eventmill.operators import joins
from eventmill.sources import files, tables
from eventmill.sources.exports import read_daily_exports
from eventmill.sources.landing import Run, stage_lines, stream_lines
from eventmill.sources.versioned import KeyedTable
from eventmill.streaming.counts import HourlyCounts, UserTargets
from eventmill.streaming.exports import refresh_exports
from eventmill.streaming.features import HistoryFeatures
from eventmill.streaming.ingest import EventIngest
from eventmill.streaming.outcomes import ConversationOutcomes
from eventmill.streaming.replay import replay_events
from eventmill.streaming.sessions import UserSessions
from tests.support import (
    DAY,
    NOON,
    event,
    create_events_df,
    first_start,
    line,
    create_lines_df,
    collect_sorted_rows,
    start,
)


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def started(conversation_id, seconds, user_id="u1"):
    return event(
        START,
        user_id,
        conversation_id,
        after(seconds),
        conversation_started_at=after(seconds).isoformat(),
    )


FIRST_START_EVENT = event(FIRST_START, local_time=NOON.isoformat())


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input events, restarts a job from its checkpoint and returns the job."""

    def append_and_run(job_class, *events):
        events_df = create_events_df(spark, list(events))
        events_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        streaming_job = job_class(spark, f"{tmp_path}/job")
        streaming_job.update(
            spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/inbox")
        )
        return streaming_job

    return append_and_run


def inject_commit_failure(patch, table_name, committed):
    """Make commits to ``table_name`` fail: after the commit marker is written if ``committed``, otherwise before."""
    original_publish = files.publish_text

    def failing_publish(spark, path, text):
        if committed or f"/{table_name}/" not in path:
            original_publish(spark, path, text)
        if f"/{table_name}/" in path:
            raise ConnectionError

    patch.setattr(files, "publish_text", failing_publish)


@pytest.mark.parametrize(
    "job",
    [HourlyCounts, UserTargets, ConversationOutcomes, UserSessions, HistoryFeatures],
)
def test_commit_failure_does_not_lose_or_duplicate_rows(spark, feed, monkeypatch, job):
    batches = [
        [FIRST_START_EVENT, started("a", 0)],
        [started("b", 60), event(COMPLETION, "u1", "a", after(90))],
    ]
    last_event = started("c", 120)
    monkeypatch.setattr(KeyedTable, "snapshot_every", 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, "table", committed=True)
        feed(job, *batches[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, "table", committed=False)
        feed(job, *batches[1])

    recovered_rows = collect_sorted_rows(feed(job, last_event).read())

    expected_df = replay_events(
        create_events_df(spark, [*batches[0], *batches[1], last_event]), job, arrivals=1
    )
    assert recovered_rows and recovered_rows == collect_sorted_rows(expected_df)


def test_late_event_merges_two_sessions(feed):
    initial_job = feed(
        UserSessions,
        started("a", 0),
        started("b", 3600),
        started("c", 5401),
        started("d", 0, "u2"),
    )
    assert initial_job.read().count() == 4
    updated_job = feed(UserSessions, event("Reminder Opened", at=after(1800)))
    assert collect_sorted_rows(updated_job.read()) == [
        ("u1", after(0), after(3600), 3, 2),
        ("u1", after(5401), after(5401), 1, 1),
        ("u2", after(0), after(0), 1, 1),
    ]
    assert collect_sorted_rows(
        updated_job.table.read_version(1), "session_start", "deleted"
    ) == [(NOON, False), (after(3600), True)]


def test_outcomes_update_on_late_events_and_advancing_event_time(feed):
    def update_outcomes(*events):
        return collect_sorted_rows(
            feed(ConversationOutcomes, *events).read(),
            "conversation_id",
            "seconds_taken",
            "outcome",
        )

    assert update_outcomes(event(COMPLETION, "u1", "a", after(3600))) == []
    assert update_outcomes(started("a", 0), started("b", 0)) == [
        ("a", 3600, "completed"),
        ("b", None, "open"),
    ]
    assert update_outcomes(
        started("a", -1), event("Reminder Opened", None, at=after(3601))
    ) == [
        ("a", None, "abandoned"),
        ("b", None, "abandoned"),
    ]


def test_late_events_insert_update_and_delete_feature_rows(feed):
    def update_features(*events):
        return collect_sorted_rows(
            feed(HistoryFeatures, *events).read(),
            "conversationid",
            "num_convo",
            "hours_since_last",
        )

    assert update_features(started("b", 9000), started("c", 9001)) == []
    assert update_features(FIRST_START_EVENT) == [("b", 2, 0), ("c", 2, 0)]
    assert update_features(
        started("a", 0), event(SUBSCRIPTION, "u1", "c", frequency="monthly")
    ) == [("a", 3, 0), ("b", 3, 2)]


def test_empty_history_produces_empty_table(spark):
    assert replay_events(create_events_df(spark, []), HourlyCounts).count() == 0


def test_ingest_deduplicates_events_after_commit_failure(
    spark, settings, tmp_path, monkeypatch
):
    year_one_epoch_s = -62_135_596_800

    def start_line(user_id, time=None):
        return line(START, {"distinct_id": user_id, "time": time})

    def ingest(lines, run):
        stage_lines(create_lines_df(spark, lines, run=run), settings.landing)
        job = EventIngest(spark, f"{tmp_path}/job")
        job.update(stream_lines(spark, settings.landing))
        return job

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, "events", committed=True)
        ingest(
            [
                start_line("a", 5),
                start_line("a", 5),
                start_line("b", year_one_epoch_s),
                start_line(None),
                "not json",
            ],
            run=1,
        )
    job = ingest(
        [
            start_line("a", 5),
            start_line("a", 6),
            start_line("b", year_one_epoch_s),
            start_line(None),
        ],
        run=2,
    )

    stored_rows = collect_sorted_rows(job.read(), "distinct_id", "epoch_s", "run_id")
    assert stored_rows == [
        ("a", 5, 1),
        ("a", 6, 2),
        ("b", year_one_epoch_s, 1),
        (None, None, 1),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [(DAY, 1, "not json")]


def test_refresh_rewrites_only_partitions_whose_latest_run_changed(spark, settings):
    other_day = date(2024, 3, 9)
    visit_lines = [
        first_start("u", "2024-03-10T10:00:00"),
        start("u", "a", "2024-03-10T10:00:00"),
    ]

    def refresh():
        refresh_exports(spark, settings)
        return collect_sorted_rows(
            read_daily_exports(spark, settings.exports), "day", "num_convo"
        )

    stage_lines(
        create_lines_df(spark, visit_lines, other_day, 5).union(
            create_lines_df(spark, visit_lines, DAY, 5)
        ),
        settings.landing,
    )
    assert refresh() == [(other_day, 1), (DAY, 1)]
    original_files = sorted(Path(settings.exports, f"day={other_day}").iterdir())

    stage_lines(create_lines_df(spark, ["superseded"], other_day, 4), settings.landing)
    Path(Run(DAY, 5).folder(settings.landing), "rest.txt").write_text(
        start("u", "b", "2024-03-10T11:00:00")
    )
    assert refresh() == [(other_day, 1), (DAY, 2), (DAY, 2)]

    stage_lines(create_lines_df(spark, visit_lines[1:], DAY, 6), settings.landing)
    assert refresh() == [(other_day, 1)]
    assert (
        sorted(Path(settings.exports, f"day={other_day}").iterdir()) == original_files
    )


@pytest.mark.parametrize("job", [UserSessions, HistoryFeatures])
def test_micro_batch_reads_only_affected_user_bucket(spark, feed, job):
    history = [
        row
        for user in range(40)
        for row in (
            {**FIRST_START_EVENT, "distinct_id": f"u{user}"},
            started("a", 0, f"u{user}"),
        )
    ]
    job_dir = Path(feed(job, *history).progress).parent
    original_contents = {
        file: file.read_bytes() for file in job_dir.rglob("bucket_of*/*.parquet")
    }
    unrelated_files = [
        file
        for file in original_contents
        if "u1" not in pq.read_table(file)["distinct_id"].to_pylist()
    ]
    assert len(unrelated_files) > len(original_contents) / 2
    for file in unrelated_files:
        file.write_bytes(b"deliberately unreadable")
    streaming_job = feed(job, started("b", 60))
    for file in unrelated_files:
        file.write_bytes(original_contents[file])
    expected_df = replay_events(
        create_events_df(spark, [*history, started("b", 60)]), job, arrivals=1
    )
    assert collect_sorted_rows(streaming_job.read()) == collect_sorted_rows(expected_df)


def test_micro_batch_does_not_rewrite_existing_facts(feed, monkeypatch):
    feed(HistoryFeatures, FIRST_START_EVENT, *(started(f"c{i}", i) for i in range(30)))
    written_fact_counts = []
    original_writer = tables.parquet_writer

    def counting_writer(df):
        if "start" in df.columns:
            written_fact_counts.append(df.count())
        return original_writer(df)

    monkeypatch.setattr(tables, "parquet_writer", counting_writer)
    streaming_job = feed(HistoryFeatures, started("late", 60))
    assert collect_sorted_rows(streaming_job.read(), "num_convo") == [(31,)] * 31
    assert sum(written_fact_counts) == 1


@pytest.mark.parametrize("busy_above", [1, 100])
def test_micro_batch_upserts_rows_only_for_affected_users(
    feed, configure, monkeypatch, busy_above
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "ROWS_PER_SALT", busy_above)
    history = [
        {**row, "distinct_id": f"u{user}"}
        for user in range(40)
        for row in (FIRST_START_EVENT, started("a", 0))
    ]
    feed(HistoryFeatures, *history)
    upserted_df = feed(HistoryFeatures, started("b", 7200)).table.read_version(1)
    assert collect_sorted_rows(
        upserted_df, "distinct_id", "conversationid", "hours_since_last"
    ) == [("u1", "a", 0), ("u1", "b", 2)]


def test_facts_are_compacted(feed, monkeypatch):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 1)
    feed(HistoryFeatures, FIRST_START_EVENT, started("a", 0))
    facts_df = feed(HistoryFeatures, started("a", 5), started("b", 60)).facts.read()
    assert facts_df.count() == 3 and all(
        "version=1" in file for file in facts_df.inputFiles()
    )


def test_backlog_is_split_into_multiple_micro_batches(spark, settings, tmp_path):
    for run in range(3):
        stage_lines(
            create_lines_df(spark, [line("e", {"time": run})], run=run),
            settings.landing,
        )
    job = EventIngest(spark, str(tmp_path / "ingest"))
    job.update(stream_lines(spark, settings.landing, bytes_per_batch=1))
    assert job.events.versions() == [0, 1, 2] and collect_sorted_rows(
        job.read(), "epoch_s"
    ) == [(0,), (1,), (2,)]
