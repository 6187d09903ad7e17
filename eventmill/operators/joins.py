"""Null-safe equi-joins, with and without salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 2_000
MAX_SALTS = 16_384
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys in ``rows``, each with its number of salt buckets in ``_salts``."""
    return find_hot_keys_from_counts(rows.groupBy(*keys).count(), keys, F.col("count"))


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame:
    """Like ``find_hot_keys``, but for a table with one row per key and a precomputed ``row_count``.

    The result has at most ``MAX_SALTED_KEYS`` rows, so it is safe to broadcast. A key excluded by this limit has
    less than ``1 / MAX_SALTED_KEYS`` of the rows and needs no salting.
    """
    return (
        key_counts.select(*keys, row_count.alias("_rows"))
        .filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` with salting to handle key skew on the left side.

    A hot key's rows are spread across its salt buckets and its lookup rows are replicated once per bucket; other
    keys are joined unsalted. Adaptive query execution (AQE) cannot handle this skew when the lookup is an aggregate
    on the same keys, because that side then has no shuffle to split.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` when the hot keys can be computed
    from a cheaper source than ``rows``; it only affects partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot keep unmatched lookup rows: {how!r}")
    hot = F.broadcast(find_hot_keys(rows, keys) if hot is None else hot)
    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition id spreads exact duplicates and, unlike a random number, is stable across task retries.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    rows = null_safe_join(rows, hot, keys, "left").select(
        *rows.columns, row_salt.alias("_salt")
    )
    lookup = null_safe_join(lookup, hot, keys, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return null_safe_join(rows, lookup, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame, wanted: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the ``rows`` that have a match in ``wanted``, using all of its columns as join keys.

    The distinct keys are counted first. If there are at most ``max_broadcast``, they are broadcast to filter a
    large table without shuffling it. Otherwise a salted join is used.
    """
    return _broadcast_or_salted_join(
        rows, wanted.distinct(), wanted.columns, "left_semi", max_broadcast
    )


def marked_by_keys(
    rows: DataFrame, wanted: DataFrame, mark: str, distinct_keys: int | None = None
) -> DataFrame:
    """Add the boolean column ``mark``, which is true for the ``rows`` that ``semi_join`` would return.

    If ``wanted`` has no duplicates, pass its row count as ``distinct_keys`` to skip deduplicating and counting it.
    """
    flagged_keys = (wanted.distinct() if distinct_keys is None else wanted).withColumn(
        mark, F.lit(True)
    )
    joined = _broadcast_or_salted_join(
        rows, flagged_keys, wanted.columns, "left", MAX_BROADCAST_KEYS, distinct_keys
    )
    return joined.withColumn(mark, F.col(mark).isNotNull())


def _broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    max_broadcast: int,
    size: int | None = None,
) -> DataFrame:
    if (lookup.count() if size is None else size) <= max_broadcast:
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)
