"""Build subscription tables. Subscriptions are rare, so a day may have none but still needs the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.events import SUBSCRIPTION
from eventmill.functions.json_values import as_double, as_text, property_of, text_sql
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.landing import filter_latest_runs
from eventmill.sources.ndjson import (
    LATEST_VALID_LINES_SQL,
    parse_event_lines,
    pruned_properties_schema,
)
from eventmill.sources.subscription_files import read_subscription_files
from eventmill.sources.tables import read_export_lines, read_table

# Daily subscription table: column name -> (property key, conversion function).
_DAILY_COLUMNS = {
    "distinct_id": ("distinct_id", as_text),
    "conversationid": ("Conversation ID", as_text),
    "frequencysubcon": ("Frequency", as_text),
    "pricesubcon": ("Price", as_text),
    "currencysubcon": ("Currency", as_text),
    "conversationindexsubcon": ("Conversation Index", as_double),
    "timesubcon": ("time", as_double),
}


def daily_subscriptions(lines: DataFrame) -> DataFrame:
    """Extract subscriptions from each day's latest run, adding a null-filled placeholder row for days with none."""
    properties_schema = pruned_properties_schema(
        *(key for key, _ in _DAILY_COLUMNS.values())
    )
    subscriptions = materialize(
        parse_event_lines(
            filter_latest_runs(lines), SUBSCRIPTION, properties_schema
        ).select(
            F.col("export_day").alias("day"),
            *(
                convert(property_of(key)).alias(column)
                for column, (key, convert) in _DAILY_COLUMNS.items()
            ),
        )
    )
    days = lines.select(F.col("export_day").alias("day")).distinct()
    placeholders = days.join(subscriptions.select("day").distinct(), "day", "left_anti")
    return subscriptions.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "eventsubcon", F.lit(SUBSCRIPTION)
    )


def default_missing_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a subscription table with the declared schema and at least one row per export day."""
    return daily_subscriptions(read_export_lines(spark, data_dir))


def _number_sql(key: str) -> str:
    return f"CASE WHEN json_type(properties, '/{key}') <> 'VARCHAR' THEN try_cast({text_sql(key)} AS DOUBLE) END"


DEFAULT_MISSING_EVENT_SQL = f"""
SELECT export_day AS day, {text_sql("distinct_id")} AS distinct_id, {text_sql("Conversation ID")} AS conversationid,
       {text_sql("Frequency")} AS frequencysubcon, {text_sql("Price")} AS pricesubcon,
       {text_sql("Currency")} AS currencysubcon, {_number_sql("Conversation Index")} AS conversationindexsubcon,
       {_number_sql("time")} AS timesubcon, '{SUBSCRIPTION}' AS eventsubcon
FROM (SELECT DISTINCT export_day FROM export_lines)
LEFT JOIN ({LATEST_VALID_LINES_SQL} AND event = '{SUBSCRIPTION}') USING (export_day)
"""


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the subscription CSV files from their stored lines and read them with the declared schema."""
    workspace = create_scratch_folder(spark, "subscriptions")
    lines = read_table(spark, data_dir, "subscription_lines")
    lines.sortWithinPartitions("file_name", "line_id").select("line_text").write.text(
        f"{workspace}/files"
    )
    return read_subscription_files(
        spark, f"{workspace}/files", f"{workspace}/quarantine"
    )
