"""Test user data erasure across all stores. All users and lines, including truncated lines, are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmill.operators import joins
from eventmill.plans.exports.jobs import (
    BACKFILL_FEATURES_SQL,
    HISTORY_FEATURES_SQL,
    run_backfill,
    run_history,
)
from eventmill.plans.features.deduplicated import DEDUPLICATED_FEATURES_SQL
from eventmill.plans.ingest import erasure
from eventmill.plans.ingest.event_store import (
    UPSERT_EVENT_TABLE_SQL,
    merge_lines,
    open_event_table,
)
from eventmill.plans.ingest.staging import land_export_lines
from eventmill.sources.exports import read_daily_exports, read_export
from eventmill.sources.landing import read_all_runs, stage_lines
from eventmill.sources.ndjson import VALID_LINES_SQL
from eventmill.sources.tables import replace_table, create_small_dataframe
from tests.support import (
    DAY,
    assert_matches_sql,
    first_start,
    create_lines_df,
    collect_sorted_rows,
    start,
)


def make_session_lines(user_id):
    truncated_line = f'"distinct_id":"{user_id}",'
    return [
        first_start(user_id, "2024-03-10T1:0:0"),
        start(user_id, 'a,"b"\n', "2024-03-10T2:0:0"),
        truncated_line,
    ]


def test_erasure_removes_user_from_all_files_and_preserves_other_rows(
    spark, settings, tmp_path
):
    event_table = open_event_table(spark, f"{tmp_path}/events")
    lines_by_day = {
        DAY: [
            *make_session_lines("leaver"),
            *make_session_lines("LEAVER"),
            *make_session_lines(""),
            "",
            "a\nb",
        ],
        date(2024, 3, 9): make_session_lines("leaver"),
    }
    for day, texts in lines_by_day.items():
        stage_lines(create_lines_df(spark, texts, day), settings.landing)
        merge_lines(event_table, create_lines_df(spark, texts, day))
        run_history(spark, settings)
    run_backfill(spark, settings)

    def collect_store_rows():
        dfs = [
            read_all_runs(spark, path)
            for path in (settings.landing, settings.quarantine)
        ]
        dfs += [
            read_daily_exports(spark, settings.exports),
            read_export(spark, settings.history),
        ]
        dfs.append(
            event_table.read().selectExpr(
                "* EXCEPT (properties)", "to_json(properties)"
            )
        )
        return [collect_sorted_rows(df) for df in dfs]

    expected = [
        [row for row in rows if "leaver" not in str(row)]
        for rows in collect_store_rows()
    ]
    for _ in range(2):
        stores = [
            *erasure.workspace_stores(spark, settings),
            *erasure.version_stores(event_table),
        ]
        erasure.erase_from_stores(spark, stores, "leaver")
        assert collect_store_rows() == expected and all(expected)
    for file in tmp_path.rglob("part-*"):
        file_contents = (
            str(pq.ParquetFile(file).read().to_pylist())
            if file.suffix == ".parquet"
            else file.read_text()
        )
        assert "leaver" not in file_contents
    run_history(spark, settings)


def test_landing_files_are_compressed_before_and_after_erasure(spark, tmp_path):
    retained_lines = [
        *make_session_lines("stayer"),
        "",
        "two\nlines",
        "\ufeffmarked",
        "return\r",
    ] * 50
    create_lines_df(
        spark, [*make_session_lines("leaver"), *retained_lines]
    ).write.parquet(f"{tmp_path}/export_lines.parquet")
    settings = land_export_lines(spark, str(tmp_path))

    def read_landing_bytes():
        return b"".join(
            file.read_bytes() for file in Path(settings.landing).rglob("part-*")
        )

    original_bytes = read_landing_bytes()
    erasure.erase_from_stores(
        spark, erasure.workspace_stores(spark, settings), "leaver"
    )
    assert (
        max(len(original_bytes), len(read_landing_bytes()))
        < len("".join(retained_lines)) / 5
    )
    assert b"leaver" in gzip.decompress(
        original_bytes
    ) and b"leaver" not in gzip.decompress(read_landing_bytes())
    assert collect_sorted_rows(read_all_runs(spark, settings.landing), "line_text") == [
        (text,) for text in sorted(retained_lines)
    ]


def test_initial_load_writes_events_once_with_zstd_compression(
    spark, tmp_path, stored_plans
):
    merge_lines(
        open_event_table(spark, str(tmp_path)),
        create_lines_df(spark, make_session_lines("stayer")),
    )
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*")
    }
    assert len(stored_plans) == 1 and codecs == {"ZSTD"}


def test_next_erasure_completes_failed_rewrite(spark, tmp_path, monkeypatch):
    table_path = f"{tmp_path}/table"
    replace_table(
        create_small_dataframe(
            spark, [["a"], ["b"], ["c"], [None]], "distinct_id string"
        ),
        table_path,
    )
    original_overwrite = erasure._overwrite

    def failing_overwrite(store, df, *args):
        original_overwrite(
            store,
            df.selectExpr("string(raise_error('made-up failure')) AS distinct_id"),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(erasure, "_overwrite", failing_overwrite)
        erasure.erase_from_stores(spark, erasure.table_stores(spark, table_path), "a")
    erasure.erase_from_stores(spark, erasure.table_stores(spark, table_path), "b")
    assert collect_sorted_rows(spark.read.parquet(table_path)) == [("c",), (None,)]


def test_single_scan_finds_rows_to_erase_and_computes_daily_counts(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    rows_scanned = spark.sparkContext.accumulator(0)
    replace_table(
        create_small_dataframe(spark, [["a"], ["b"], ["b"]], "distinct_id string"),
        table_path,
    )
    counting_udf = F.udf(
        lambda user_id: rows_scanned.add(1) or user_id, "string"
    ).asNondeterministic()
    (store,) = erasure.table_stores(spark, table_path)
    store = replace(
        store, with_user=lambda df: df.withColumn("_user", counting_udf("distinct_id"))
    )
    (counts,) = erasure.erase_from_stores(spark, [store], "unknown", count_days=True)[
        table_path
    ]
    assert (counts.day, counts.rows_before, counts.users_erased) == (
        None,
        3,
        0,
    ) and rows_scanned.value == 3


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_daily_counts_aggregate_across_partitions_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast)
    table_path = f"{tmp_path}/table"
    previous_day = date(2024, 3, 9)
    erased_rows = [
        ("a", DAY, 1),
        ("a", DAY, 1),
        ("a", DAY, 2),
        ("b", DAY, None),
        ("a", None, 2),
    ]
    retained_rows = [
        ("", DAY, 1),
        ("A", previous_day, 3),
        ("A", previous_day, 3),
        (None, DAY, None),
        (None, None, 1),
    ]
    replace_table(
        create_small_dataframe(
            spark, erased_rows + retained_rows, "distinct_id string, day date, part int"
        ),
        table_path,
        ["part"],
    )
    requests_df = create_small_dataframe(
        spark, [["a"], ["a"], ["b"], [""], [None], ["unknown"]], "distinct_id string"
    )

    def erase_and_count(users_df):
        counts_by_store = erasure.erase_from_stores(
            spark,
            erasure.table_stores(spark, table_path, ["part"]),
            users_df,
            count_days=True,
        )
        return {
            row.day: (row.rows_before, row.users_erased)
            for row in counts_by_store[table_path]
        }

    assert erase_and_count(requests_df.limit(0)) == {
        DAY: (6, 0),
        previous_day: (2, 0),
        None: (2, 0),
    }
    assert erase_and_count(requests_df) == {
        DAY: (6, 2),
        previous_day: (2, 0),
        None: (2, 1),
    }
    assert collect_sorted_rows(spark.read.parquet(table_path)) == retained_rows


def test_history_export_reparses_only_if_new_runs_landed_since_backfill(
    spark, settings, stored_plans
):
    stage_lines(create_lines_df(spark, make_session_lines("early")), settings.landing)
    backfill = run_backfill(spark, settings)
    run_history(spark, settings, after=backfill)
    assert sum("from_json" in plan for plan in stored_plans) == 1
    assert collect_sorted_rows(read_export(spark, settings.history), "distinct_id") == [
        ("early",)
    ]
    stage_lines(
        create_lines_df(spark, make_session_lines("late"), run=2), settings.landing
    )
    run_history(spark, settings, after=backfill)
    assert collect_sorted_rows(read_export(spark, settings.history), "distinct_id") == [
        ("late",)
    ]
    assert collect_sorted_rows(read_all_runs(spark, settings.quarantine), "run_id") == [
        (1,),
        (2,),
    ]


def test_report_counts_rows_and_users_before_and_after_erasure(
    spark, sample_dir, stored_plans
):
    expected_sql = f"""
    WITH stored(store, day, person) AS (
        SELECT 'landing', l.export_day, if(valid, json_extract_string(properties, '/distinct_id'),
                                           regexp_extract(l.line_text, '"distinct_id":"([^"]*)"', 1))
        FROM export_lines l LEFT JOIN ({VALID_LINES_SQL}) USING (line_id)
        UNION ALL SELECT 'history', export_day, distinct_id FROM app_events
        UNION ALL SELECT 'events', day, distinct_id FROM ({UPSERT_EVENT_TABLE_SQL})
        UNION ALL SELECT 'daily_exports', day, distinct_id FROM ({BACKFILL_FEATURES_SQL})
        UNION ALL SELECT 'history_export', NULL, distinct_id FROM ({HISTORY_FEATURES_SQL})
        UNION ALL SELECT 'features', NULL, distinct_id FROM ({DEDUPLICATED_FEATURES_SQL})
    )
    SELECT store, day, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
           count(DISTINCT known) FILTER (erased) AS users_erased,
           count(DISTINCT known) FILTER (NOT erased) AS users_left
    FROM (SELECT *, nullif(person, '') AS known,
                 coalesce(known IN (SELECT distinct_id FROM erasure_requests), false) AS erased FROM stored)
    GROUP BY store, day
    """
    assert_matches_sql(erasure.erase_user(spark, sample_dir), sample_dir, expected_sql)
    # Two materialized steps scan the landing files: event parsing for both exports, and the post-erasure counts.
    assert sum("FileScan text" in plan for plan in stored_plans) == 2
