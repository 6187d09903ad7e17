"""TIMESTAMP_NTZ arithmetic. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 24 * HOUR_S

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_clock_text(text: Column | str) -> Column:
    """Parse a device timestamp in ``yyyy-M-d'T'H:m:s`` format, returning null for any other input."""
    text = _to_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down.

    Avoids ``timestamp_diff``, which converts through the session time zone and shifts timestamps that
    fall in a daylight-saving gap.
    """
    return F.floor((_to_column(end) - _to_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours from ``start`` to ``end``, rounded down (-1 second becomes -1 hour)."""
    return F.floor(seconds_between(start, end) / HOUR_S)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return _to_column(timestamp) + F.expr(f"INTERVAL '{seconds:d}' SECOND")


def time_bucket(timestamp: Column | str, width_s: int = HOUR_S) -> Column:
    """Return the index of the ``width_s``-second bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(seconds_between(_epoch(), timestamp) / width_s)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = _to_column(seconds)
    in_range = seconds.between(-62_135_596_800, 253_402_300_799)
    return _epoch() + F.when(in_range, seconds).cast("interval second")


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert Unix epoch milliseconds to a timestamp. See ``from_epoch_seconds`` for the valid range."""
    return from_epoch_seconds(_to_column(millis).cast("decimal(19,0)") / 1000)


def monday_of(day: Column | str) -> Column:
    """Return the Monday on or before a date or TIMESTAMP_NTZ value."""
    return F.trunc(_to_column(day).cast("date"), "week")


def parse_clock_text_sql(text: str) -> str:
    """Return the DuckDB equivalent of ``parse_clock_text``."""
    pattern = r"\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END"
    )


def elapsed_sql(start: str, end: str, unit_s: int = 1) -> str:
    """Return a DuckDB expression for the elapsed time in units of ``unit_s`` seconds, rounded down."""
    return (
        f"floor((epoch_us({end}) - epoch_us({start})) / {unit_s * 1_000_000})::BIGINT"
    )
