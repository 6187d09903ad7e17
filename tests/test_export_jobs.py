"""Test the files written by the export jobs. All events and malformed lines are synthetic."""

import csv
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from eventmill.errors import JobError
from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.plans.audits.extracts import MissingColumns
from eventmill.plans.exports.combine import combine_exports, indicator_report
from eventmill.plans.exports.delivery import deliver
from eventmill.plans.exports.expiry import retain_exports
from eventmill.plans.exports.jobs import (
    NoLines,
    rerun_day_export,
    rerun_days,
    run_backfill,
    run_daily,
    run_history,
)
from eventmill.plans.exports.publish import (
    DELIVERED_COUNTS_SQL,
    publish_export,
    publish_exports,
)
from eventmill.plans.ingest.run_days import InvalidJobArguments
from eventmill.sources import files
from eventmill.sources.exports import (
    export_columns,
    get_path_columns,
    read_daily_exports,
    read_export,
    write_export,
)
from eventmill.sources.landing import MalformedExtract, read_all_runs, stage_lines
from eventmill.sources.tables import replace_table, create_small_dataframe, write_table
from tests.support import (
    assert_matches_sql,
    completion,
    experiment,
    first_start,
    create_lines_df,
    collect_sorted_rows,
    start,
)

FRIDAY, SATURDAY, SUNDAY, MONDAY = (date(2024, 3, day) for day in (8, 9, 10, 11))


def make_session_lines(user, day, *labels):
    return [
        first_start(user, f"{day}T1:0:0"),
        start(user, "c", f"{day}T02:30:00"),
        completion(user, "c", labels),
    ]


def stage_export_lines(spark, settings, day, lines, run=1):
    stage_lines(create_lines_df(spark, lines, day, run), settings.landing)


def read_csv_bytes(directory):
    return {file: file.read_bytes() for file in Path(directory).rglob("*.csv")}


def header(directory):
    (first_line,) = {
        content.decode().split("\n")[0]
        for content in read_csv_bytes(directory).values()
    }
    return tuple(next(csv.reader([first_line])))


def users(spark, directory):
    return collect_sorted_rows(
        read_daily_exports(spark, directory), "day", "distinct_id"
    )


def test_daily_job_exports_latest_run_of_previous_day(spark, settings):
    stage_export_lines(
        spark, settings, SATURDAY, make_session_lines("earlier", SATURDAY)
    )
    stage_export_lines(
        spark, settings, SUNDAY, make_session_lines("superseded", SUNDAY), run=9
    )
    stage_export_lines(
        spark,
        settings,
        SUNDAY,
        [*make_session_lines("u", SUNDAY, "Goals", "Art"), "", "not json"],
        run=10,
    )

    run_daily(spark, settings, "local", today=MONDAY)

    ((file, content),) = read_csv_bytes(settings.exports).items()
    assert file.parent.name == "day=2024-03-10"
    assert content.decode().splitlines() == [
        ",".join(export_columns([*STANDARD_PATHS, "path_art"])),
        "u,c,1.10,0,2024-03-10 02:30:00,,2024-03-10 01:00:00,,0,1,1,0,0,0,0,0,0,0,0,0,1,1,0",
    ]
    assert collect_sorted_rows(read_all_runs(spark, settings.quarantine)) == [
        ("not json", SUNDAY, 10)
    ]


def test_invalid_arguments_and_extracts_write_no_output(spark, settings):
    stage_export_lines(
        spark, settings, SUNDAY, [*make_session_lines("u", SUNDAY), "not json"]
    )
    with pytest.raises(NoLines, match="2024-03-09"):
        run_daily(spark, settings, "local", "09-03-2024")
    with pytest.raises(InvalidJobArguments, match="cloud"):
        run_daily(spark, settings, "cloud", today=MONDAY)
    with pytest.raises(InvalidJobArguments, match="30-02-2024"):
        rerun_days(spark, settings, ["10-03-2024", "30-02-2024"])
    with pytest.raises(MalformedExtract, match="2024-03-10"):
        run_daily(spark, replace(settings, strict=True), "local", today=MONDAY)
    assert (
        not Path(settings.exports).exists() and not Path(settings.quarantine).exists()
    )


def test_rerun_overwrites_or_empties_only_requested_partitions(spark, settings):
    for day in (FRIDAY, SATURDAY, SUNDAY):
        stage_export_lines(spark, settings, day, make_session_lines("first", day))
    run_backfill(spark, settings)
    friday_snapshot = read_csv_bytes(f"{settings.exports}/day={FRIDAY}")
    stage_export_lines(
        spark, settings, FRIDAY, make_session_lines("not rerun", FRIDAY), run=2
    )
    stage_export_lines(
        spark, settings, SATURDAY, make_session_lines("late", SATURDAY), run=2
    )
    stage_export_lines(
        spark, settings, SUNDAY, make_session_lines("no first start", SUNDAY)[1:], run=2
    )

    rerun_days(spark, settings, ["9-3-2024", "10-03-2024"])

    assert users(spark, settings.exports) == [(FRIDAY, "first"), (SATURDAY, "late")]
    assert read_csv_bytes(f"{settings.exports}/day={FRIDAY}") == friday_snapshot
    assert header(f"{settings.exports}/day={SUNDAY}") == export_columns()


def test_backfill_uses_shared_schema_and_reports_missing_days(spark, settings):
    stage_export_lines(spark, settings, FRIDAY, make_session_lines("a", FRIDAY, "Zen"))
    stage_export_lines(spark, settings, SUNDAY, make_session_lines("b", SUNDAY, "Art"))
    stage_export_lines(
        spark, settings, MONDAY, make_session_lines("c", MONDAY, "Outside The Range")
    )

    assert run_backfill(spark, settings, last_day=SUNDAY).missing_days == [SATURDAY]
    assert run_backfill(spark, settings, SATURDAY, SATURDAY).rows().count() == 0

    assert header(settings.exports) == export_columns(
        [*STANDARD_PATHS, "path_art", "path_zen"]
    )
    assert users(spark, settings.exports) == [(FRIDAY, "a"), (SUNDAY, "b")]


def test_history_export_is_overwritten_and_round_trips_special_characters(
    spark, settings
):
    stage_export_lines(spark, settings, FRIDAY, make_session_lines("old", FRIDAY))
    run_history(spark, settings)
    user_ids = ["", " padded ", 'a,"b"\\', "two\nlines", "é"]
    lines = [
        line
        for user in user_ids
        for line in [
            *make_session_lines(user, FRIDAY),
            experiment(user, "c", "No Voice "),
        ]
    ]
    stage_export_lines(spark, settings, FRIDAY, lines, run=2)

    export = run_history(spark, settings)

    assert collect_sorted_rows(
        read_export(spark, settings.history)
    ) == collect_sorted_rows(export.rows())
    assert collect_sorted_rows(export.rows(), "distinct_id") == [
        (user,) for user in sorted(user_ids)
    ]


def test_template_sets_standard_paths_and_vocabulary_pins_path_columns(
    spark, settings, tmp_path
):
    stage_export_lines(spark, settings, SUNDAY, make_session_lines("u", SUNDAY, "Art"))
    (tmp_path / "template.csv").write_text("distinct_id;path_zen;path_n\n;;\n")
    run_backfill(spark, replace(settings, template=str(tmp_path / "template.csv")))
    assert get_path_columns(header(settings.exports)) == [
        "path_art",
        "path_n",
        "path_zen",
    ]

    write_table(
        create_small_dataframe(spark, [["path_zen"], ["path_goals"]], "path string"),
        str(tmp_path / "paths"),
    )
    run_backfill(spark, replace(settings, vocabulary=str(tmp_path / "paths")))
    assert get_path_columns(header(settings.exports)) == ["path_goals", "path_zen"]


def test_export_supports_thousands_of_path_columns(spark, settings):
    labels = [f"label {i}" for i in range(2_500)]
    stage_export_lines(
        spark, settings, SUNDAY, make_session_lines("u", SUNDAY, *labels)
    )
    run_backfill(spark, settings)
    assert len(get_path_columns(header(settings.exports))) == len(STANDARD_PATHS) + len(
        labels
    )
    assert collect_sorted_rows(
        read_daily_exports(spark, settings.exports), "path_label_2499", "path_n"
    ) == [(1, 0)]


def make_complete_session_lines(user, day):
    return [*make_session_lines(user, day, "Goals"), experiment(user, "c", None)]


def make_session_lines_with_renamed_property(user, day):
    return [
        line.replace("Conversation Started at", "Began at")
        for line in make_complete_session_lines(user, day)
    ]


def test_schema_validation_preserves_existing_export_when_property_is_renamed(
    spark, settings, tmp_path, caplog
):
    validation_settings = replace(
        settings, require_columns=True, destinations={"aws": str(tmp_path / "bucket")}
    )
    stage_export_lines(
        spark, settings, SUNDAY, make_complete_session_lines("old", SUNDAY)
    )
    run_daily(spark, validation_settings, "local", today=MONDAY)
    stage_export_lines(
        spark,
        settings,
        SUNDAY,
        make_session_lines_with_renamed_property("new", SUNDAY),
        run=2,
    )
    with pytest.raises(
        MissingColumns, match="Run 2 of 2024-03-10 lacks conversationstartedatconsta"
    ):
        run_daily(spark, validation_settings, "aws", today=MONDAY)
    assert not (tmp_path / "bucket").exists()

    stage_export_lines(
        spark, settings, SATURDAY, make_complete_session_lines("other", SATURDAY)
    )
    run_backfill(spark, validation_settings)
    assert users(spark, settings.exports) == [(SATURDAY, "other"), (SUNDAY, "old")]

    caplog.clear()
    run_daily(spark, settings, "local", today=MONDAY)
    assert "lacks conversationstartedatconsta" in caplog.text
    assert users(spark, settings.exports) == [(SATURDAY, "other")]


def test_daily_exports_do_not_overwrite_unrelated_data(spark, settings):
    spark.range(3).write.parquet(f"{settings.exports}/day={SUNDAY}")
    stage_export_lines(spark, settings, SUNDAY, make_session_lines("u", SUNDAY))
    with pytest.raises(JobError, match="left alone"):
        run_backfill(spark, settings)
    assert spark.read.parquet(settings.exports).count() == 3


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (write_export, read_export),
        (replace_table, lambda spark, path: spark.read.parquet(path)),
    ],
)
def test_failed_write_preserves_previous_output(spark, tmp_path, write, read):
    output_dir = str(tmp_path / "output")
    for user in ("first", "second"):
        write(spark.range(1).selectExpr(f"'{user}' AS distinct_id"), output_dir)
    with pytest.raises(Exception, match="made-up failure"):
        write(
            spark.range(4).selectExpr(
                "if(id = 3, raise_error('made-up failure'), 'third') AS distinct_id"
            ),
            output_dir,
        )
    assert [
        collect_sorted_rows(read(spark, version))
        for version in files.list_output_versions(spark, output_dir)
    ] == [[("second",)], [("first",)]]


def test_invalid_date_is_rejected_before_reading_input(spark):
    with pytest.raises(InvalidJobArguments):
        rerun_day_export(spark, "no-such-folder", ["28-02-2024", "31-02-2024"])


def test_export_retention_is_based_on_write_time(spark, settings, tmp_path):
    for day in (FRIDAY, SATURDAY, SUNDAY):
        stage_export_lines(spark, settings, day, make_session_lines("u", day, "Art"))
    run_backfill(spark, settings)
    now = datetime(2024, 3, 16, 12)
    write_times = [
        (FRIDAY, now - timedelta(days=6, seconds=-1)),
        (SATURDAY, now - timedelta(days=6)),
        (SUNDAY, None),
    ]
    write_times_df = create_small_dataframe(
        spark, write_times, "day date, written_at timestamp_ntz"
    )
    for retention_setting in ("2", "ten"):
        retained_df = retain_exports(
            settings.exports,
            write_times_df,
            now,
            retention_setting,
            str(tmp_path / "kept"),
        )
        assert collect_sorted_rows(retained_df, "day", "path_art") == [
            (FRIDAY, 1),
            (SUNDAY, 1),
        ]


def test_exports_with_different_schemas_are_unioned_by_name(spark, settings, tmp_path):
    stage_export_lines(
        spark,
        settings,
        FRIDAY,
        make_session_lines("a", FRIDAY, 'Plans, "Big"', "Goals"),
    )
    stage_export_lines(
        spark, settings, SUNDAY, make_session_lines("b", SUNDAY, "Évasion `v1.5`")
    )
    rerun_days(spark, settings, ["08-03-2024", "10-03-2024"])

    combined = combine_exports(spark, settings.exports, str(tmp_path / "combined"))

    extra_columns = ['path_plans,_"big"', "path_évasion_`v1.5`"]
    assert combined.columns == [
        *export_columns([*STANDARD_PATHS, *extra_columns]),
        "day",
    ]
    report = collect_sorted_rows(indicator_report(combined, settings.exports))
    assert [row for row in report if row[1] in extra_columns] == [
        (FRIDAY, extra_columns[0], True, 1, 1),
        (FRIDAY, extra_columns[1], False, 1, 0),
        (SUNDAY, extra_columns[0], False, 1, 0),
        (SUNDAY, extra_columns[1], True, 1, 1),
    ]


def test_published_copies_match_exports(spark, data_dir):
    report = publish_export(spark, data_dir)
    assert_matches_sql(report.drop("location"), data_dir, DELIVERED_COUNTS_SQL)
    assert all(
        str(day) in location
        for day, location in collect_sorted_rows(report, "day", "location")
    )


def test_republishing_overwrites_previous_copy(spark, settings, tmp_path):
    settings = replace(
        settings,
        destinations={target: str(tmp_path / target) for target in ("gcp", "aws")},
    )
    stage_export_lines(
        spark, settings, SATURDAY, make_session_lines("a", SATURDAY, "Art")
    )
    stage_export_lines(spark, settings, SUNDAY, make_session_lines("b", SUNDAY))
    run_backfill(spark, settings)
    assert not deliver(spark, settings, "local") and not (tmp_path / "aws").exists()
    assert collect_sorted_rows(publish_exports(spark, settings)) == collect_sorted_rows(
        publish_exports(spark, settings)
    )

    stage_export_lines(
        spark, settings, SUNDAY, make_session_lines("b", SUNDAY)[1:], run=2
    )
    run_daily(spark, settings, "aws", today=MONDAY)

    delivered = read_daily_exports(spark, settings.destinations["aws"])
    assert "path_art" in delivered.columns
    assert collect_sorted_rows(delivered) == collect_sorted_rows(
        read_daily_exports(spark, settings.exports)
    )
    assert users(spark, settings.destinations["gcp"]) == [
        (SATURDAY, "a"),
        (SUNDAY, "b"),
    ]


def test_delivery_failure_is_fatal_only_for_aws(spark, settings, caplog):
    settings = replace(
        settings, destinations=dict.fromkeys(["gcp", "aws"], "nowhere://bucket")
    )
    stage_export_lines(spark, settings, SUNDAY, make_session_lines("u", SUNDAY))
    run_daily(spark, settings, "gcp", today=MONDAY)
    assert "Delivery to gcp failed" in caplog.text
    with pytest.raises(Exception, match="nowhere"):
        run_daily(spark, settings, "aws", today=MONDAY)
    assert users(spark, settings.exports) == [(SUNDAY, "u")]
