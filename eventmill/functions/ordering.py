"""Sort keys for selecting one row per group, using partial aggregation to reduce large groups before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts by ``columns`` in order, nulls last. Aggregate with ``min`` to get the first row."""
    fields = []
    for column in columns:
        fields += [F.col(column).isNull().alias(f"{column}_is_null"), F.col(column)]
    return F.struct(*fields)
