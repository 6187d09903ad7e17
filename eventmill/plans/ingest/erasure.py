"""Erase users from every dataset that the jobs write.

Only partitions that contain rows to erase are rewritten. Their retained rows are first written to a journal next to
the store. A journal that was not fully applied is replayed on the next erasure, so an interruption loses no data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from eventmill.functions.json_values import as_text, property_of
from eventmill.operators.joins import null_safe_join, marked_by_keys
from eventmill.parallel import run_concurrently
from eventmill.plans.exports.jobs import run_backfill, run_history
from eventmill.plans.features.deduplicated import (
    build_feature_table,
    write_feature_table,
)
from eventmill.plans.ingest.event_store import merge_lines, open_event_table
from eventmill.plans.ingest.staging import land_export_lines
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.session import SMALL_SPLIT_BYTES, with_small_splits
from eventmill.settings import Settings
from eventmill.sources import exports, files, landing
from eventmill.sources.ndjson import pruned_properties_schema, parse_lines
from eventmill.sources.tables import (
    parquet_writer,
    read_app_events,
    read_export_lines,
    read_table,
    replace_table,
    create_small_dataframe,
    write_table,
)
from eventmill.sources.versioned import AppendTable

_PENDING, _APPLIED = "_pending", "_applied"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _with_row_user_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_user", F.nullif("distinct_id", F.lit("")))


def _with_line_user_id(lines: DataFrame) -> DataFrame:
    """Add each raw line's user id as ``_user``, falling back to a regex match for malformed lines."""
    parsed = parse_lines(
        lines, pruned_properties_schema("distinct_id"), keep_blank=True
    )
    fallback_id = F.regexp_extract("line_text", '"distinct_id":"([^"]*)"', 1)
    user_id = F.when(F.col("valid"), as_text(property_of("distinct_id"))).otherwise(
        fallback_id
    )
    return parsed.select(*lines.columns, F.nullif(user_id, F.lit("")).alias("_user"))


@dataclass(frozen=True)
class Store:
    """A dataset folder with its reader and writer. ``read`` returns one DataFrame per distinct schema."""

    folder: str
    read: Callable[[str], Sequence[DataFrame]]
    writer: Callable[[DataFrame], DataFrameWriter] = parquet_writer
    partition_by: Sequence[str] = ()
    with_user: Callable[[DataFrame], DataFrame] = _with_row_user_id


def workspace_stores(spark: SparkSession, settings: Settings) -> list[Store]:
    """Return stores for the landing area, quarantine, daily exports, their delivered copies and all history exports."""

    def read_raw_lines(folder: str) -> list[DataFrame]:
        return [landing.read_all_runs(spark, folder)]

    def create_line_writer(folder: str, rows: DataFrame) -> DataFrameWriter:
        return landing.line_writer(
            rows, compressed=landing.has_compressed_runs(spark, folder)
        )

    def read_daily(folder: str) -> list[DataFrame]:
        files.require_safe_to_overwrite(spark, folder)
        days_by_header = exports.group_days_by_header(
            exports.read_daily_headers(spark, folder)
        )
        return [
            exports.read_days(spark, folder, *group) for group in days_by_header.items()
        ]

    def read_history(folder: str) -> list[DataFrame]:
        files.require_safe_to_overwrite(spark, folder)
        return (
            [exports.read_export(spark, folder)]
            if files.has_data(spark, folder)
            else []
        )

    run_columns = ["export_day", "run_id"]
    raw_folders = (settings.landing, settings.quarantine)
    daily_folders = (settings.exports, *settings.destinations.values())
    return [
        *(
            Store(
                folder,
                read_raw_lines,
                partial(create_line_writer, folder),
                run_columns,
                _with_line_user_id,
            )
            for folder in raw_folders
        ),
        *(
            Store(folder, read_daily, exports.csv_writer, ["day"])
            for folder in daily_folders
        ),
        *(
            Store(folder, read_history, exports.csv_writer)
            for folder in files.list_output_versions(spark, settings.history)
        ),
    ]


def table_stores(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> list[Store]:
    """Return stores for the current and superseded versions of a Parquet table written by ``replace_table``."""

    def read(version_path: str) -> list[DataFrame]:
        files.require_safe_to_overwrite(spark, version_path)
        return (
            [spark.read.parquet(version_path)]
            if files.has_data(spark, version_path)
            else []
        )

    return [
        Store(path, read, partition_by=partition_by)
        for path in files.list_output_versions(spark, folder)
    ]


def version_stores(table: AppendTable) -> list[Store]:
    """Return one store per version of a partitioned, versioned table."""

    def read(folder: str) -> list[DataFrame]:
        return [table.read_version(int(files.partition_value(folder, "version")))]

    return [
        Store(table.folder(version), read, partition_by=table.partition_by)
        for version in table.versions()
    ]


def erase_from_stores(
    spark: SparkSession,
    stores: Sequence[Store],
    requests: str | DataFrame,
    count_days: bool = False,
) -> dict[str, list[Row]]:
    """Delete the rows for one user id, or for every ``distinct_id`` in a DataFrame. Not safe with concurrent writers.

    With ``count_days``, the result maps each store folder to per-``day`` ``rows_before`` and ``users_erased`` counts.
    """
    if isinstance(requests, str):
        requests = create_small_dataframe(spark, [[requests]], "distinct_id string")
    users = _requested_users(requests)
    mark = partial(
        marked_by_keys, wanted=users, mark="_erased", distinct_keys=users.count()
    )
    store_counts = run_concurrently(
        spark,
        [partial(_erase_store, spark, store, mark, count_days) for store in stores],
    )
    return {
        store.folder: daily_counts
        for store, daily_counts in zip(stores, store_counts, strict=True)
    }


def _requested_users(requests: DataFrame) -> DataFrame:
    return materialize(
        _with_row_user_id(requests)
        .select("_user")
        .filter(F.col("_user").isNotNull())
        .distinct()
    )


def _erase_store(
    spark: SparkSession,
    store: Store,
    mark: Callable[[DataFrame], DataFrame],
    count_days: bool,
) -> list[Row]:
    journal = files.sibling_path(store.folder, "journal")
    daily_counts = []
    _apply_journal(spark, store, journal)
    partition_values = [
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in store.partition_by
    ]
    partition_path = F.format_string(
        "".join(f"/{name}=%s" for name in store.partition_by), *partition_values
    )
    for rows in store.read(store.folder):
        flagged = mark(store.with_user(rows))
        counts = _count_erased_rows(flagged, partition_path, count_days).collect()
        daily_counts += [row for row in counts if row.path is None]
        affected_partitions = [row for row in counts if row.path is not None]
        if rewrite_paths := [
            row.path for row in affected_partitions if row.rows_erased < row.rows_before
        ]:
            retained = flagged.filter(
                partition_path.isin(rewrite_paths) & ~F.col("_erased")
            ).drop("_user", "_erased")
            parquet_writer(retained).option(
                "parquet.block.size", SMALL_SPLIT_BYTES
            ).save(journal)
            files.publish_text(spark, f"{journal}/{_PENDING}", "")
            _apply_journal(spark, store, journal)
        for path in (
            row.path
            for row in affected_partitions
            if row.rows_erased == row.rows_before
        ):
            empty_df = spark.createDataFrame([], rows.drop(*store.partition_by).schema)
            _overwrite(store, empty_df, store.folder + path, partition_by=())
    return daily_counts


def _count_erased_rows(
    flagged: DataFrame, partition_path: Column, count_days: bool
) -> DataFrame:
    """Count erased rows per affected partition ``path`` and, optionally, per ``day`` (null path), in a single scan."""
    grouping_sets = [["path"], ["day", "_user"]] if count_days else [["path"]]
    return (
        flagged.select(
            partition_path.alias("path"), _day_column(flagged), "_user", "_erased"
        )
        .groupingSets(grouping_sets, "path", "day", "_user")
        .agg(F.count("*").alias("rows"), F.count_if("_erased").alias("erased"))
        .groupBy("path", "day")
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum("erased").alias("rows_erased"),
            F.count(F.when(F.col("erased") > 0, F.col("_user"))).alias("users_erased"),
        )
        .filter(F.col("path").isNull() | (F.col("rows_erased") > 0))
    )


def _day_column(rows: DataFrame) -> Column:
    """Return the ``export_day`` or ``day`` column aliased as ``day``, or a null date if neither exists."""
    day = next(
        (F.col(name) for name in ("export_day", "day") if name in rows.columns),
        F.lit(None).cast("date"),
    )
    return day.alias("day")


def _apply_journal(spark: SparkSession, store: Store, journal: str) -> None:
    """Overwrite the store's partitions from a pending journal, then clear the journal so no extra copy remains."""
    if files.exists(spark, f"{journal}/{_PENDING}"):
        _overwrite(
            store,
            with_small_splits(spark).read.parquet(journal),
            store.folder,
            store.partition_by,
        )
        files.move(spark, f"{journal}/{_PENDING}", f"{journal}/{_APPLIED}")
    if files.exists(spark, journal):
        write_table(spark.range(0), journal)


def _overwrite(
    store: Store, rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    store.writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).save(folder)
    if not store.partition_by:
        files.mark_as_output(rows.sparkSession, folder)


def _count_remaining(rows: DataFrame) -> DataFrame:
    """Count a store's remaining rows and distinct users per day."""
    with_user_id = (
        _with_line_user_id if "line_text" in rows.columns else _with_row_user_id
    )
    user_counts = with_user_id(rows).groupBy(_day_column(rows), "_user").count()
    return user_counts.groupBy("day").agg(
        F.sum("count").alias("rows_after"), F.count("_user").alias("users_left")
    )


def erase_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate six stores, erase the users in ``erasure_requests``, and report before and after counts."""
    caller_session, spark = spark, with_small_splits(spark)
    settings = land_export_lines(spark, data_dir)
    folder = create_scratch_folder(spark, "stores")
    history = read_app_events(spark, data_dir)
    event_table = open_event_table(spark, f"{folder}/events")
    load_tasks = [
        partial(replace_table, history, f"{folder}/history", ["export_day"]),
        partial(merge_lines, event_table, read_export_lines(spark, data_dir)),
        lambda: run_history(spark, settings, after=run_backfill(spark, settings)),
        lambda: write_feature_table(build_feature_table(history), f"{folder}/features"),
    ]
    run_concurrently(spark, load_tasks)
    requests = read_table(spark, data_dir, "erasure_requests")
    tables = [
        *table_stores(spark, f"{folder}/history", ["export_day"]),
        *table_stores(spark, f"{folder}/features"),
    ]
    stores = [*workspace_stores(spark, settings), *version_stores(event_table), *tables]
    daily_counts = erase_from_stores(spark, stores, requests, count_days=True)
    # Folder and reader for each store in the report. The initial load writes all events to version 0.
    reported_stores = {
        "landing": (
            settings.landing,
            partial(landing.read_all_runs, spark, settings.landing),
        ),
        "history": (
            f"{folder}/history",
            lambda: spark.read.schema(history.schema).parquet(f"{folder}/history"),
        ),
        "events": (event_table.folder(0), event_table.read),
        "daily_exports": (
            settings.exports,
            partial(exports.read_daily_exports, spark, settings.exports, ()),
        ),
        "history_export": (
            settings.history,
            partial(exports.read_export, spark, settings.history),
        ),
        "features": (
            f"{folder}/features",
            lambda: spark.read.parquet(f"{folder}/features"),
        ),
    }
    counts_before, counts_after = [], []
    for name, (location, read) in reported_stores.items():
        counts_before += [
            (name, row.day, row.rows_before, row.users_erased)
            for row in daily_counts[location]
        ]
        counts_after.append(_count_remaining(read()).withColumn("store", F.lit(name)))
    before = create_small_dataframe(
        caller_session,
        counts_before,
        "store string, day date, rows_before bigint, users_erased bigint",
    )
    after = materialize(reduce(DataFrame.union, counts_after), read_in=caller_session)
    report = null_safe_join(before, after, ["store", "day"], "left")
    return report.select(
        "store", "day", "rows_before", "rows_after", "users_erased", "users_left"
    ).fillna(0)
