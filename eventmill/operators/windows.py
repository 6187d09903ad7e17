"""Ordered window functions that split skewed keys across tasks.

Range partitioning divides the table into equally sized ranges, splitting hot keys and even tied rows. Windows are
evaluated within each range, and a key that continues from earlier ranges gets one carry-in row summarizing them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmill.scratch import materialize

Order = Sequence[Column | str]
Aggregations = Mapping[str, Callable[[str], Column]]


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Order, column: str
) -> DataFrame:
    """Add ``previous_<column>``: ``lag(column)`` partitioned by ``keys`` and sorted by ``order``."""
    last_value = F.max_by(column, "_serial").alias(column)
    partitioned = _with_carry_in_rows(
        _range_partition_and_sort(df, keys, order), keys, [last_value], {column: F.last}
    )
    lagged = partitioned.withColumn(
        f"previous_{column}", F.lag(column).over(_range_partition_window(keys))
    )
    return lagged.filter(F.col("_serial").isNotNull()).drop("_range", "_serial")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the columns in ``sums`` and ``maxima`` with their running sum or maximum, partitioned by ``keys``."""
    aggs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    return _compute_running_aggregates(
        _range_partition_and_sort(df, keys, order), keys, aggs
    ).drop("_range", "_serial")


def with_row_number(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, a 1-based global row number sorted by ``keys`` (nulls last) and then ``order``.

    If ``keys`` is not empty, also add ``key_position``, the row number within each key.
    """
    partitioned = _range_partition_and_sort(df, keys, order)
    # One row per shuffle partition, regardless of table size.
    stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    offsets = stats.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
    )
    if keys:
        partitioned = _compute_running_aggregates(
            partitioned.withColumn("key_position", F.lit(1)),
            keys,
            {"key_position": F.sum},
        )
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        "position", F.col("_serial") + F.col("_shift")
    )
    return numbered.drop("_range", "_serial", "_shift")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group sorted by ``order``, with their row number in ``place``.

    No range partitioning is needed: Spark applies limits of up to 1000 in each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Sort the rows, adding the partition id as ``_range`` and a consecutive id within it as ``_serial``.

    The result is materialized because range boundaries are sampled and would differ between evaluations.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Use the input partition id as the final sort key so that tied rows can span several ranges.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    sorted_df = with_origin.orderBy(*map(F.asc_nulls_last, keys), *order, "_origin")
    return materialize(sorted_df.withColumns(id_cols).drop("_origin"))


def _range_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_range").orderBy(F.asc_nulls_first("_serial"))


def _with_carry_in_rows(
    df: DataFrame,
    keys: Sequence[str],
    partial_aggs: Sequence[Column],
    aggs: Aggregations,
) -> DataFrame:
    """Add a carry-in row, with a null ``_serial``, that aggregates a key's earlier ranges wherever it continues."""
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        df.groupBy(*keys, "_range")
        .agg(*partial_aggs)
        .withColumns(
            {name: agg(name).over(preceding_ranges) for name, agg in aggs.items()}
        )
        .withColumn("_continues", F.count("*").over(preceding_ranges) > 0)
    )
    combined = df.unionByName(
        carry_in.filter("_continues").drop("_continues"), allowMissingColumns=True
    )
    # Hash partitioning could send several ranges of a hot key to the same task.
    return combined.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
    )


def _compute_running_aggregates(
    df: DataFrame, keys: Sequence[str], aggs: Aggregations
) -> DataFrame:
    running_window = _range_partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _with_carry_in_rows(
            df, keys, [agg(name).alias(name) for name, agg in aggs.items()], aggs
        )
        .withColumns(
            {name: agg(name).over(running_window) for name, agg in aggs.items()}
        )
        .filter(F.col("_serial").isNotNull())
    )
