"""Collapse duplicate rows into one row with a ``copies`` count, and expand them again.

Duplicate events cause join fan-out. Multiplying their counts instead keeps a burst of resent events from
overloading one task, and the rows are only expanded at the very end.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_UNCHUNKED_DUPLICATES = 100
COPIES_PER_CHUNK = 100_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Rows with large counts are expanded in chunks across tasks."""
    chunks = counts.withColumn(
        "_done",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_CHUNK))),
    )
    # Without an explicit partition count, AQE would coalesce partitions based on their size before expansion.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = F.least(F.col("copies") - F.col("_done"), F.lit(COPIES_PER_CHUNK))
    return _repeat_rows(chunks.repartition(num_partitions), chunk_size).drop(
        "copies", "_done"
    )


def expand_stored_duplicates(counts: DataFrame) -> DataFrame:
    """Like ``expand_duplicates``, but use a stored table's statistics to check cheaply if the shuffle is needed."""
    if counts.filter(F.col("copies") > MAX_UNCHUNKED_DUPLICATES).isEmpty():
        return _repeat_rows(counts, F.col("copies")).drop("copies")
    return expand_duplicates(counts)


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))
    ).drop("_copy")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and would send every duplicate of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
