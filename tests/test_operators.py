"""Compare each skew-safe operator with a simple reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmill.operators import copies, joins, multiway, propagation
from eventmill.operators.components import connected_components
from eventmill.operators.propagation import propagate
from eventmill.operators.quantiles import cumulative_histogram, quantile
from eventmill.operators.windows import (
    top_per_group,
    with_row_number,
    with_lag,
    with_running_aggregates,
)
from eventmill.session import build_session, derive_session
from eventmill.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 10 + [None] * 3 + list("abcdefg")
    rows = [
        (rng.choice(keys), n, rng.randrange(-40, 200), rng.choice([None, 1, 5, -2]))
        for n in range(600)
    ]
    return create_small_dataframe(
        spark, rows, "key string, id long, time long, amount long"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)],
        "key string, tag long",
    )
    expected = collect_sorted_rows(
        joins.null_safe_join(skewed, lookup_df, ["key"], how)
    )
    assert (
        expected
        and collect_sorted_rows(joins.salted_join(skewed, lookup_df, ["key"], how))
        == expected
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("broadcast_limit", [2, 100])
def test_semi_join_with_and_without_broadcast(spark, skewed, broadcast_limit):
    keys_df = create_small_dataframe(
        spark, [["hot"], ["hot"], [None], ["z"]], "key string"
    )
    matched_df = joins.semi_join(skewed, keys_df, broadcast_limit)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        skewed.filter("key = 'hot' OR key IS NULL")
    )


def test_count_and_expand_duplicates_round_trip(spark, skewed, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 7)
    df = skewed.select("key", "amount")
    assert collect_sorted_rows(
        copies.expand_duplicates(copies.count_duplicates(df))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("tiled_keys", [0, 2, 100])
def test_multiway_join_matches_chained_left_joins(spark, monkeypatch, tiled_keys):
    for name, value in {
        "ROWS_PER_CHUNK": 3,
        "COMBINATIONS_PER_TILE": 6,
        "MAX_TILED_KEYS": tiled_keys,
    }.items():
        monkeypatch.setattr(multiway, name, value)
    sizes_by_key = {
        "all": (9, 7, 5),
        "left": (20, 0, 1),
        "right": (1, 20, 0),
        None: (4, 4, 0),
        "none": (0, 5, 5),
    }
    rows = [
        (key, side, n)
        for key, side_sizes in sizes_by_key.items()
        for side, size in enumerate(side_sizes)
        for n in range(size)
    ]
    df = create_small_dataframe(spark, rows, "key string, side int, n int")
    sides = ["a", "b", "c"]
    a_df, b_df, c_df = (
        df.filter(f"side = {index}").select("key", F.struct("n").alias(name))
        for index, name in enumerate(sides)
    )
    union_df = a_df.unionByName(b_df, allowMissingColumns=True).unionByName(
        c_df, allowMissingColumns=True
    )
    joined_df = multiway.multiway_join(
        union_df,
        ["key"],
        sides,
        ["a"],
        multiway.count_rows_per_side(union_df, ["key"], sides),
    )
    expected_df = joins.null_safe_join(
        joins.null_safe_join(a_df, b_df, ["key"], "left"), c_df, ["key"], "left"
    )
    assert collect_sorted_rows(
        joined_df, "key", "a.n", "b.n", "c.n"
    ) == collect_sorted_rows(expected_df, "key", "a.n", "b.n", "c.n")


@pytest.mark.parametrize("most", [3, 300])
def test_expand_stored_duplicates_shuffles_only_above_threshold(spark, most):
    expanded_df = copies.expand_stored_duplicates(
        create_small_dataframe(
            spark, [("a", 1), ("b", most)], "key string, copies long"
        )
    )
    assert collect_sorted_rows(expanded_df) == [("a",)] + [("b",)] * most
    assert ("Exchange" in get_final_plan(expanded_df)) == (
        most > copies.MAX_UNCHUNKED_DUPLICATES
    )


def test_batch_deduplication_keeps_all_distinct_rows(skewed):
    df = skewed.select("key", "amount")
    deduplicated_rows = collect_sorted_rows(copies.deduplicate_within_batches(df))
    assert (
        set(deduplicated_rows) == set(collect_sorted_rows(df))
        and len(deduplicated_rows) < df.count() / 3
    )


@pytest.fixture(params=[1, 7, 40])
def ranges(request, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": request.param,
        }
    )


def test_range_partitioned_lag_matches_window_lag(skewed, ranges):
    expected_df = skewed.withColumn(
        "lag", F.lag("amount").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_sorted_rows(
        with_lag(skewed, ["key"], ["time", "id"], "amount")
    ) == collect_sorted_rows(expected_df)


def test_range_partitioned_running_aggregates_match_window_aggregates(skewed, ranges):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {"amount": F.sum("amount").over(window), "id": F.max("id").over(window)}
    )
    assert collect_sorted_rows(
        with_running_aggregates(
            skewed, ["key"], ["time", "id"], sums=["amount"], maxima=["id"]
        )
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_are_consecutive_across_partitions_and_ties(skewed, ranges):
    rows = collect_sorted_rows(skewed, "key", "amount")
    keys = [key for key, _ in rows]
    expected = [(n + 1, n + 1 - keys.index(row[0]), *row) for n, row in enumerate(rows)]
    numbered_df = with_row_number(
        skewed.select("key", "amount"), ["key"], [F.asc_nulls_last("amount")]
    )
    assert (
        collect_sorted_rows(numbered_df, "position", "key_position", "key", "amount")
        == expected
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 2)
    assert set(
        Counter(key for (key,) in collect_sorted_rows(top_df, "key")).values()
    ) == {2}
    assert "2, Partial" in get_final_plan(top_df)


def test_quantiles_are_exact_across_buckets(spark):
    rng = random.Random(0)
    values_by_key = {
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(100)],
        None: [3, 3, 3, 9],
        "empty": [],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    percentiles = (7, 50, 95, 100)
    histogram_df = cumulative_histogram(
        create_small_dataframe(spark, rows, "key string, value long"), ["key"]
    )
    expected = [
        (
            key,
            *(
                (
                    sorted(values)[-(-len(values) * percentile // 100) - 1]
                    if values
                    else None
                )
                for percentile in percentiles
            ),
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        histogram_df.groupBy("key").agg(*map(quantile, percentiles)), expected
    )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_task):
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        (f"chain.{a}", f"chain.{b}") for a, b in zip(chain, chain[1:], strict=False)
    ]
    edges += [("star.hub", f"star.{n}") for n in range(200)] * 2
    edges += [(f"pair{n}.a", f"pair{n}.b") for n in range(20)] + [("loop.a", "loop.a")]
    assignments = collect_sorted_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a string, b string"), links_per_task
        )
    )
    assert [node for node, _ in assignments] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(
        node.split(".")[0] == component.split(".")[0] for node, component in assignments
    )
    assert len({component for _, component in assignments}) == 23


@pytest.mark.parametrize("edges_per_salt", [8, 10_000])
@pytest.mark.parametrize("max_steps", [0, 4, None])
def test_propagation_matches_matrix_power_series(spark, max_steps, edges_per_salt):
    num_nodes, rng = 30, np.random.default_rng(0)
    weights = rng.random((num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.05
    )
    weights[0] = 1
    weights *= 0.4 / np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
    seeds = rng.random(num_nodes)
    edges = [
        (str(a), str(b), weights[a, b]) for a, b in zip(*weights.nonzero(), strict=True)
    ]
    values_df = propagate(
        create_small_dataframe(
            spark, edges, "source string, target string, weight double"
        ),
        create_small_dataframe(
            spark,
            [(str(n), seed) for n, seed in enumerate(seeds)],
            "node string, seed double",
        ),
        max_steps,
        tolerance=1e-6,
        edges_per_salt=edges_per_salt,
    )
    path_lengths = range(100 if max_steps is None else max_steps + 1)
    expected = sum(
        seeds @ np.linalg.matrix_power(weights, length) for length in path_lengths
    )
    abs_tolerance = 1e-6 * seeds.sum() if max_steps is None else 1e-12
    assert dict(collect_sorted_rows(values_df)) == pytest.approx(
        {str(n): value for n, value in enumerate(expected)}, abs=abs_tolerance
    )


def get_shuffle_partition_counts(spark, stored_plans):
    """Run two propagation steps on a 30-node cycle and return the shuffle partition counts used."""
    edges_df = spark.range(30).selectExpr(
        "id AS source", "(id + 1) % 30 AS target", "0.5D AS weight"
    )
    values_df = propagate(
        edges_df, spark.range(30).selectExpr("id AS node", "1D AS seed"), max_steps=2
    )
    assert collect_sorted_rows(values_df) == [(node, 1.75) for node in range(30)]
    step_plans = "".join(plan for plan in stored_plans if "InMemoryTableScan" in plan)
    return set(
        map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", step_plans))
    )


def test_small_graph_uses_fewer_shuffle_partitions_than_configured(
    spark, configure, stored_plans
):
    configure({"spark.sql.shuffle.partitions": 64})
    assert get_shuffle_partition_counts(spark, stored_plans) == {4}


@pytest.mark.parametrize(("links_per_task", "width"), [(10, 6), (1, 8)])
def test_shuffle_partitions_scale_with_graph_size(
    spark, configure, stored_plans, monkeypatch, links_per_task, width
):
    configure({"spark.sql.shuffle.partitions": 8})
    monkeypatch.setattr(propagation, "LINKS_PER_TASK", links_per_task)
    assert get_shuffle_partition_counts(spark, stored_plans) == {width}


def test_propagation_leaves_session_unchanged(spark):
    edges_df = create_small_dataframe(
        spark, [("a", "b", 0.5)], "source string, target string, weight double"
    )
    seeds_df = create_small_dataframe(
        spark, [("a", 1.0), ("b", 0.0)], "node string, seed double"
    )
    original_conf = spark.conf.getAll
    values_df = propagate(edges_df, seeds_df, max_steps=1)
    assert collect_sorted_rows(values_df) == [("a", 1.0), ("b", 0.5)]
    assert (
        values_df.sparkSession is spark
        and spark.conf.getAll == spark.getActiveSession().conf.getAll == original_conf
    )


def test_derived_session_inherits_current_config(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5"})
    derived_session = derive_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert derived_session.conf.getAll == {
        **spark.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }


def test_derives_session_after_builder_overrides_driver_memory(spark):
    original_memory = spark.conf.get("spark.driver.memory")
    try:
        assert (
            derive_session(build_session({"spark.driver.memory": "7g"}), {})
            .range(3)
            .count()
            == 3
        )
    finally:
        build_session({"spark.driver.memory": original_memory})
