"""Test the command-line interface using synthetic events and a dummy credential."""

from datetime import date, timedelta

import pytest

from eventmill import cli
from eventmill.sources.export_api import FileTransport
from eventmill.sources.exports import read_daily_exports, read_export
from eventmill.sources.landing import stage_lines
from tests.support import first_start, create_lines_df, collect_sorted_rows, start

SESSION_LINES = [
    first_start("u", "2024-03-10T10:00:00"),
    start("u", "c", "2024-03-10T10:05:00"),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command in a temporary directory with a settings file."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.chdir(tmp_path)
    (tmp_path / "eventmill.toml").write_text(
        f'root = "{tmp_path}"\nexport_url = "https://example.com"\n[destinations]\naws = "{tmp_path}/bucket"\n'
    )
    return lambda *args: cli.main(args)


def test_daily_downloads_exports_and_publishes_previous_day(
    spark, run, tmp_path, monkeypatch
):
    yesterday = date.today() - timedelta(days=1)
    (tmp_path / "provider").mkdir()
    (tmp_path / "provider" / "events.json").write_text("\n".join(SESSION_LINES))
    transport = FileTransport({yesterday: str(tmp_path / "provider")})
    monkeypatch.setattr(cli, "HttpTransport", lambda url, per_event: transport)
    monkeypatch.setenv(cli.CREDENTIAL_VARIABLE, "not-a-secret")

    run("daily", "aws")

    assert collect_sorted_rows(
        read_daily_exports(spark, f"{tmp_path}/bucket"), "day", "distinct_id"
    ) == [(yesterday, "u")]
    with pytest.raises(SystemExit, match="no events for 2020-01-01"):
        run("daily", "local", "01-01-2020")
    run("retain", f"{tmp_path}/kept")
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 2


@pytest.mark.parametrize(
    "command",
    [["backfill", "--first-day", "9-3-2024"], ["rerun", "10-03-2024"], ["refresh"]],
)
def test_staged_days_can_be_exported_and_published(spark, run, tmp_path, command):
    stage_lines(create_lines_df(spark, SESSION_LINES), f"{tmp_path}/landing")
    run(*command)
    run("publish", "aws")
    assert read_daily_exports(spark, f"{tmp_path}/bucket").count() == 1


def test_check_and_history_commands(spark, run, tmp_path):
    stage_lines(create_lines_df(spark, SESSION_LINES), f"{tmp_path}/landing")
    run("check", "10-03-2024", "10-03-2024")
    with pytest.raises(SystemExit, match="2024-03-09 is empty"):
        run("check", "09-03-2024", "10-03-2024")
    run("history")
    assert read_export(spark, f"{tmp_path}/history").count() == 1


def test_erase_and_expire_commands(spark, run, tmp_path):
    stage_lines(
        create_lines_df(
            spark,
            [*SESSION_LINES, *(text.replace('"u"', '"v"') for text in SESSION_LINES)],
        ),
        f"{tmp_path}/landing",
    )
    spark.sql("SELECT 1L AS run_id, localtimestamp() AS run_at").write.parquet(
        f"{tmp_path}/calls"
    )
    run("backfill")
    run("erase", "u")
    run("expire", f"{tmp_path}/calls", f"{tmp_path}/kept")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/kept"), "distinct_id"
    ) == [("v",)]


def test_queries_are_listed_and_run_by_name(spark, run, sample_dir, tmp_path, capsys):
    run("list")
    assert "active_users" in capsys.readouterr().out
    run("query", "active_users", sample_dir, "--output", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


@pytest.mark.parametrize(
    "command",
    [["daily", "cloud"], ["check", "2024-03-10", "10-03-2024"], ["query", "x", "."]],
)
def test_invalid_arguments_exit_with_error_code(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(*command)
