"""Cloud publishing: build the daily exports, deliver them and report on the delivered data."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.parallel import run_concurrently
from eventmill.plans.exports.delivery import DELIVERY_IS_REQUIRED, deliver
from eventmill.plans.exports.jobs import BACKFILL_FEATURES_SQL, run_backfill
from eventmill.plans.ingest.staging import land_latest_lines
from eventmill.scratch import create_scratch_folder
from eventmill.settings import Settings
from eventmill.sources.exports import read_daily_exports


def delivery_report(spark: SparkSession, settings: Settings, target: str) -> DataFrame:
    """Count rows, users and conversations per non-empty day by reading the files delivered to ``target``."""
    destination_path = settings.destinations[target]
    return (
        read_daily_exports(spark, destination_path, paths=())
        .groupBy(F.lit(target).alias("destination"), "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("distinct_id").alias("users"),
            F.count_distinct("conversationid").alias("conversations"),
        )
        .withColumn(
            "location",
            F.concat(F.lit(f"{destination_path}/day="), F.col("day").cast("string")),
        )
    )


def publish_exports(spark: SparkSession, settings: Settings) -> DataFrame:
    """Deliver all stored daily exports to both cloud targets and report on each successful delivery."""
    targets = list(DELIVERY_IS_REQUIRED)
    succeeded = run_concurrently(
        spark, [partial(deliver, spark, settings, target) for target in targets]
    )
    reports = [
        delivery_report(spark, settings, target)
        for target, ok in zip(targets, succeeded, strict=True)
        if ok
    ]
    return reduce(DataFrame.union, reports)


def publish_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and deliver all days, and return the delivery report. Two scratch folders serve as the buckets."""
    buckets_dir = create_scratch_folder(spark, "buckets")
    destinations = {
        target: f"{buckets_dir}/{target}" for target in DELIVERY_IS_REQUIRED
    }
    settings = replace(land_latest_lines(spark, data_dir), destinations=destinations)
    run_backfill(spark, settings)
    return publish_exports(spark, settings)


# Omits ``location``, which differs between runs.
DELIVERED_COUNTS_SQL = f"""
SELECT unnest(['gcp', 'aws']) AS destination, day, count(*) AS row_count, count(DISTINCT distinct_id) AS users,
       count(DISTINCT conversationid) AS conversations
FROM ({BACKFILL_FEATURES_SQL}) GROUP BY day
"""
