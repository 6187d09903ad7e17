"""Exact quantiles of integers. Spark's ``percentile`` would hold all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.operators.joins import null_safe_join

_BAND_BITS = 16


def cumulative_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the input for ``quantile``: one row per group and distinct ``value``, with its count in ``rows``.

    Nulls get their own row but are excluded from quantiles. Cumulative counts are computed within bands of 65,536
    consecutive values, so a window partition holds at most that many rows, or one row per band.
    """
    band_keys = [*keys, "_band"]
    histogram = (
        df.groupBy(*keys, "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("_band", F.shiftright("value", _BAND_BITS))
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        histogram.groupBy(*band_keys)
        .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("_size"))
        .select(
            *band_keys,
            (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(group_window).alias("group_rows"),
        )
    )
    cumulative_count = F.col("_below") + F.sum("rows").over(
        Window.partitionBy(*band_keys).orderBy("value")
    )
    return null_safe_join(histogram, band_offsets, band_keys).select(
        *keys, "value", "rows", cumulative_count.alias("rows_up_to"), "group_rows"
    )


def quantile(percent: int, where: Column | None = None) -> Column:
    """Aggregate a ``cumulative_histogram`` to the smallest value with ``percent``% of its group at or below it."""
    meets_rank = F.col("rows_up_to") * 100 >= F.col("group_rows") * percent
    return F.min(
        F.when(meets_rank if where is None else meets_rank & where, F.col("value"))
    )


def quantile_sql(value: str, percent: int) -> str:
    """Return the DuckDB equivalent of ``quantile``, as an aggregate over the raw values."""
    return f"list({value} ORDER BY {value} NULLS LAST)[greatest((count({value}) * {percent} + 99) // 100, 1)]"
