"""Single-shuffle multiway join on a shared key that tolerates skew on more than one side.

The input has one struct column per side, and each row populates exactly one. A key's rows are collected and
cross-joined in one task. A skewed key is first split into a grid: each side is divided into chunks, with one tile
per combination of chunks.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.operators.joins import null_safe_join

ROWS_PER_CHUNK = 2_000
COMBINATIONS_PER_TILE = 100_000
MAX_TILED_KEYS = 200_000


def count_rows_per_side(
    df: DataFrame, keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Count each side's rows per key, naming each count column after its side."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"count({side}) AS {side}") for side in sides)
    )


def join_cardinality(sides: Sequence[str]) -> Column:
    """Compute the output rows per key from ``count_rows_per_side``, counting an empty side as one row.

    The result is a double to avoid overflow.
    """
    return F.expr(" * ".join(f"greatest({side}, 1D)" for side in sides))


def filter_skewed_keys(side_counts: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Filter ``count_rows_per_side`` output to keys large enough to tile, the only ones ``multiway_join`` needs."""
    return side_counts.filter(join_cardinality(sides) > ROWS_PER_CHUNK)


def multiway_join(
    df: DataFrame,
    keys: Sequence[str],
    sides: Sequence[str],
    required: Collection[str],
    side_counts: DataFrame,
) -> DataFrame:
    """Return the Cartesian product of the sides for each key, using null-safe key equality.

    Keys missing a ``required`` side are dropped; any other missing side is null. ``side_counts`` has the schema of
    ``count_rows_per_side``. It may be an estimate, provided that it does not overestimate an optional side.
    Only its largest keys are broadcast, up to ``MAX_TILED_KEYS``.
    """
    chunk_counts = [f"nvl(_{side}_chunks, 1)" for side in sides]
    strides = [" * ".join(["1L", *chunk_counts[:index]]) for index in range(len(sides))]

    def case_by_side(values: Sequence[str]) -> str:
        cases = (
            f"WHEN {side} IS NOT NULL THEN {value}"
            for side, value in zip(sides, values, strict=True)
        )
        return f"CASE {' '.join(cases)} END"

    # An empty chunk implies a missing side only if that side has a single chunk.
    allow_missing = {
        side: f"{n} = 1"
        for side, n in zip(sides, chunk_counts, strict=True)
        if side not in required
    }
    flag_cols = [f"_{side}_may_lack" for side in sides]
    replicated = null_safe_join(
        df, F.broadcast(_plan_tile_grids(side_counts, keys, sides)), keys, "left"
    ).selectExpr(
        *keys,
        *sides,
        *(f"{allow_missing.get(side, 'false')} AS _{side}_may_lack" for side in sides),
        f"{case_by_side(chunk_counts)} AS _chunks",
        f"{case_by_side(strides)} AS _stride",
        f"explode(sequence(0L, {' * '.join(chunk_counts)} div {case_by_side(chunk_counts)} - 1)) AS _rest",
    )
    # The tile id is a mixed-radix number with one digit per side. A row's chunk fixes its own side's digit,
    # and the row is replicated across all values of the other digits.
    chunk_expr = f"if(_chunks = 1, 0, pmod(xxhash64({', '.join(sides)}), _chunks))"
    tile_expr = f"((_rest div _stride) * _chunks + {chunk_expr}) * _stride + _rest % _stride AS _tile"
    # Without an explicit partition count, AQE would coalesce tiles based on their size before the join fan-out.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicated.selectExpr(*keys, *sides, *flag_cols, tile_expr)
        .repartition(num_partitions, *keys, "_tile")
        .groupBy(*keys, "_tile", *flag_cols)
        .agg(*(F.expr(f"collect_list({side}) AS _{side}_rows") for side in sides))
        .filter(
            " AND ".join(
                f"(_{side}_may_lack OR size(_{side}_rows) > 0)" for side in sides
            )
        )
        .selectExpr(
            *keys, *(f"explode_outer(_{side}_rows) AS {side}" for side in sides)
        )
    )


def _plan_tile_grids(
    side_counts: DataFrame, keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Return per-side chunk counts for the largest keys, dividing tile capacity among sides by log row count."""

    def chunk_count_expr(side: str) -> str:
        chunk_size = (
            f"pow(greatest({side}, 1), least(log(_total, {COMBINATIONS_PER_TILE}), 1))"
        )
        return f"ceil(greatest({side}, 1) / least(ceil({chunk_size}), {ROWS_PER_CHUNK})) AS _{side}_chunks"

    skewed = filter_skewed_keys(side_counts, sides).withColumn(
        "_total", join_cardinality(sides)
    )
    return (
        skewed.orderBy(F.desc("_total"), *keys)
        .limit(MAX_TILED_KEYS)
        .selectExpr(*keys, *map(chunk_count_expr, sides))
    )
