"""Deliver daily exports to a cloud target's bucket."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from eventmill.settings import Settings
from eventmill.sources import files
from eventmill.sources.exports import (
    read_daily_headers,
    group_days_by_header,
    is_header_only,
    read_days,
    write_daily_exports,
)

log = logging.getLogger(__name__)

# Maps each cloud target to whether a failed delivery fails the run.
DELIVERY_IS_REQUIRED = {"gcp": False, "aws": True}


def deliver(
    spark: SparkSession,
    settings: Settings,
    target: str,
    days: Collection[date] | None = None,
) -> bool:
    """Copy the exports for ``days`` (default: all) to the target's destination and return whether they were delivered.

    The copy runs on the executors and overwrites any existing copy of a day. Local exports are only read, so a
    failure leaves them intact. Non-cloud targets are skipped.
    """
    if target not in DELIVERY_IS_REQUIRED:
        log.info("Nothing to deliver for target %s", target)
        return False
    try:
        _copy_exports(spark, settings.exports, settings.destinations[target], days)
    except Exception:
        if DELIVERY_IS_REQUIRED[target]:
            raise
        log.exception("Delivery to %s failed; the local export is complete", target)
        return False
    log.info("Delivered to %s", settings.destinations[target])
    return True


def _copy_exports(
    spark: SparkSession, source: str, destination: str, days: Collection[date] | None
) -> None:
    files.require_disjoint_paths(spark, source, destination)
    for header, group_days in group_days_by_header(
        read_daily_headers(spark, source, days)
    ).items():
        empty_days = [
            day for day in group_days if is_header_only(spark, f"{source}/day={day}")
        ]
        write_daily_exports(
            read_days(spark, source, header, group_days), destination, empty_days
        )
