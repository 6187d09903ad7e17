"""Build CSV exports from landed runs. Shared by the daily, backfill, history and incremental jobs."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.encoders import STANDARD_PATHS
from eventmill.operators.copies import expand_stored_duplicates
from eventmill.parallel import run_concurrently
from eventmill.plans.audits.extracts import missing_columns, report_missing_columns
from eventmill.plans.features.conversations import (
    conversation_features,
    apply_export_layout,
    parse_feature_events,
)
from eventmill.plans.schema.vocabulary import load_vocabulary
from eventmill.scratch import materialize
from eventmill.settings import Settings
from eventmill.sources.exports import (
    Header,
    group_days_by_header,
    export_columns,
    get_path_columns,
    write_daily_exports,
    write_export,
)
from eventmill.sources.landing import (
    Run,
    in_runs,
    quarantine_invalid,
    read_runs,
    require_valid,
)
from eventmill.sources.template import read_standard_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Result of an export job: feature rows, their source ``runs``, missing columns per run, and days with no input.

    ``events`` holds the parsed lines of every run in ``missing_columns``, including blocked runs.
    """

    features: DataFrame
    runs: Collection[Run] = ()
    missing_columns: Mapping[Run, Sequence[str]] = field(default_factory=dict)
    missing_days: Sequence[date] = ()
    events: DataFrame | None = None

    def rows(self, paths: Collection[str] = STANDARD_PATHS) -> DataFrame:
        """Return the exported rows with indicator columns for ``paths``."""
        return apply_export_layout(self.features, paths)

    def has_events_of(self, runs: Collection[Run]) -> bool:
        """Return whether this result holds parsed events for exactly these runs."""
        return self.events is not None and set(self.missing_columns) == set(runs)


def export_days(
    spark: SparkSession,
    settings: Settings,
    runs: Collection[Run],
    own_paths: bool = False,
    skip_blocked: bool = True,
) -> ExportResult:
    """Overwrite the daily export for each run's day. All days are computed together, each from a single run.

    Each day uses its latest run not blocked by ``settings.require_columns``; if there is none, its export is unchanged.
    If ``skip_blocked`` is false, a blocked run fails the job before anything is written. All days share one set of
    indicator columns unless ``own_paths`` is true, in which case each day gets only the columns it needs.
    """
    result = _build_run_features(spark, settings, runs, ["day"], skip_blocked)
    _write_days(
        result.features, settings, [run.export_day for run in result.runs], own_paths
    )
    return result


def export_event_history(events: DataFrame, settings: Settings) -> ExportResult:
    """Overwrite the daily export for every day in an already parsed event table."""
    features = _materialize_features(events, scope=["day"])
    _write_days(
        features,
        settings,
        [row.export_day for row in events.select("export_day").distinct().collect()],
    )
    return ExportResult(features)


def export_as_one_batch(
    spark: SparkSession,
    settings: Settings,
    runs: Collection[Run],
    after: ExportResult | None = None,
) -> ExportResult:
    """Overwrite the history export with features computed across all runs.

    ``after`` is a preceding export with the same settings. If it covers the same runs, its parsed events are reused.
    """
    result = _build_run_features(
        spark, settings, runs, scope=[], skip_blocked=False, after=after
    )
    used_paths = _collect_paths_by_export(result.features, F.lit("all")).get("all", ())
    paths = get_path_columns(_make_header_builder(spark, settings)(used_paths))
    write_export(
        apply_export_layout(result.features.hint("rebalance"), paths), settings.history
    )
    log.info("Exported the history of %d days to %s", len(runs), settings.history)
    return result


def _build_run_features(
    spark: SparkSession,
    settings: Settings,
    runs: Collection[Run],
    scope: list[str],
    skip_blocked: bool,
    after: ExportResult | None = None,
) -> ExportResult:
    if after and after.has_events_of(runs):
        events, missing_by_run, quarantine_tasks = (
            after.events,
            after.missing_columns,
            [],
        )
    else:
        # Validation, quarantine and the merge all read the events, so parse the JSON once into a narrow table.
        events = materialize(
            parse_feature_events(read_runs(spark, settings.landing, runs))
        )
        if settings.strict:
            require_valid(events)
        missing_by_run = missing_columns(events, runs)
        quarantine_tasks = [partial(quarantine_invalid, events, settings.quarantine)]
    report_missing_columns(
        missing_by_run, fail=settings.require_columns and not skip_blocked
    )
    eligible_runs = [
        run
        for run in sorted(runs)
        if not (settings.require_columns and missing_by_run[run])
    ]
    selected_runs = set({run.export_day: run for run in eligible_runs}.values())
    features, *_ = run_concurrently(
        spark,
        [
            partial(
                _materialize_features, events.filter(in_runs(selected_runs)), scope
            ),
            *quarantine_tasks,
        ],
    )
    return ExportResult(features, selected_runs, missing_by_run, events=events)


def _materialize_features(events: DataFrame, scope: list[str]) -> DataFrame:
    features = conversation_features(
        events.withColumnRenamed("export_day", "day"), scope
    )
    return expand_stored_duplicates(materialize(features))


def _write_days(
    features: DataFrame,
    settings: Settings,
    days: Sequence[date],
    own_paths: bool = False,
) -> None:
    spark = features.sparkSession
    build_header = _make_header_builder(spark, settings)
    paths_by_day = _collect_paths_by_export(features, F.col("day"))
    all_paths = set().union(*paths_by_day.values())
    headers = {
        day: build_header(paths_by_day.get(day, ()) if own_paths else all_paths)
        for day in days
    }

    def write_group(header: Header, group_days: list[date]) -> None:
        df = features.filter(F.col("day").isin(group_days)).hint("rebalance", "day")
        write_daily_exports(
            apply_export_layout(df, get_path_columns(header)),
            settings.exports,
            set(group_days) - set(paths_by_day),
        )

    run_concurrently(
        spark,
        [
            partial(write_group, *group)
            for group in group_days_by_header(headers).items()
        ],
    )
    log.info("Exported %d days to %s", len(days), settings.exports)


def _make_header_builder(
    spark: SparkSession, settings: Settings
) -> Callable[[Iterable[str]], Header]:
    """Return a function that builds an export's header from its paths, or from the fixed vocabulary if configured."""
    if settings.vocabulary:
        fixed_header = export_columns(load_vocabulary(spark, settings.vocabulary))
        return lambda used_paths: fixed_header
    standard_paths = (
        read_standard_paths(spark, settings.template)
        if settings.template
        else STANDARD_PATHS
    )
    return lambda used_paths: export_columns([*standard_paths, *used_paths])


def _collect_paths_by_export(
    features: DataFrame, export_key: Column
) -> dict[object, list[str]]:
    """Collect the distinct paths in each non-empty export, for use as column names in its header."""
    paths = features.select(
        export_key.alias("export"), F.explode_outer("paths").alias("path")
    )
    return dict(paths.groupBy("export").agg(F.collect_set("path")).collect())
