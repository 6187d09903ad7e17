"""Tests for line deduplication and levelled compaction of its sorted runs. All lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventmill.llm.line_dedup import (
    LINE_DEDUP_SQL,
    add_documents,
    drop_frequent_lines,
    drop_indexed_frequent_lines,
    line_dedup,
)
from eventmill.llm.line_runs import LineCountStore
from tests.llm.support import assert_no_python_execution, create_documents_df
from tests.support import assert_matches_sql, get_final_plan, collect_sorted_rows


@pytest.mark.parametrize("batches", [1, 5])
def test_counts_document_frequency_ignoring_ascii_case_and_padding(spark, batches):
    rows = [
        (0, "Menü\n\nown\ntwice"),
        (1, " \tMENü\r\n\ntwice\ntwice"),
        (1, " \tMENü\r\n\ntwice\ntwice"),
        (2, "menü\x0b\x0c\n\nmenü"),
        (3, "MENÜ\n\u00a0menü"),
        (None, "menü"),
        (5, None),
    ]
    assert collect_sorted_rows(
        drop_frequent_lines(
            create_documents_df(spark, rows), min_docs=3, batches=batches
        )
    ) == [
        (0, 4, 1, "\nown\ntwice"),
        (1, 4, 1, "\ntwice\ntwice"),
        (1, 4, 1, "\ntwice\ntwice"),
        (2, 3, 2, ""),
        (3, 2, 0, "MENÜ\n\u00a0menü"),
        (5, 1, 0, ""),
        (None, 1, 1, ""),
    ]


def test_runs_are_sorted_compacted_and_resumable(spark, tmp_path):
    def open_store():
        return LineCountStore(spark, str(tmp_path), min_docs=4, fanout=2)

    probe_df = create_documents_df(spark, ["footer\nsometimes\nbatch 0"])
    assert collect_sorted_rows(
        drop_indexed_frequent_lines(open_store(), probe_df), "n_dropped"
    ) == [(0,)]
    levels = []
    for batch_id in [0, 1, 1, 2, 3, 4]:
        texts = [
            f"footer\nbatch {batch_id}",
            "footer\nsometimes" if batch_id % 2 == 0 else "footer",
        ]
        add_documents(
            open_store(),
            batch_id,
            create_documents_df(
                spark, [(2 * batch_id + i, text) for i, text in enumerate(texts)]
            ),
        )
        levels.append([run.level for run in open_store().runs()])
    assert levels == [[0], [1], [1], [1, 0], [2], [2, 0]]

    (tmp_path / "level0-batches5to5-buckets3-interrupted").mkdir()
    assert collect_sorted_rows(
        drop_indexed_frequent_lines(open_store(), probe_df), "kept_text"
    ) == [("sometimes\nbatch 0",)]
    oldest_run_dir, newest_run_dir = (
        Path(run.folder.removeprefix("file:")) for run in open_store().runs()
    )
    # The footer reached min_docs after two batches, so later batches did not count it again.
    assert (
        max(pq.read_table(oldest_run_dir)["n_docs"].to_pylist()) == 4
        and len(pq.read_table(newest_run_dir)) == 2
    )
    for file in oldest_run_dir.glob("*.parquet"):
        assert (hashes := pq.read_table(file)["line_hash"].to_pylist()) == sorted(
            hashes
        )
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_batch_uses_sort_merge_join_without_shuffling_runs(
    spark, tmp_path, monkeypatch
):
    store = LineCountStore(spark, str(tmp_path), min_docs=1)
    plans = []
    add_documents(store, 0, create_documents_df(spark, ["a\nb"]))
    monkeypatch.setattr(
        store, "_write", lambda df, *_: plans.append(get_final_plan(df))
    )
    add_documents(store, 1, create_documents_df(spark, [(1, "b\nc")]))
    assert all(
        fragment in plans[0]
        for fragment in ("SortMergeJoin", "LeftAnti", "Bucketed: true")
    )


def test_query_matches_reference_sql_without_python_execution(
    spark, sample_dir, stored_plans
):
    result_df = line_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, LINE_DEDUP_SQL)
    assert_no_python_execution([*stored_plans, get_final_plan(result_df)])
