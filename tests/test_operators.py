"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sealbook.operators import graphs, similarity
from sealbook.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from sealbook.operators.joins import skew_join, semi_join, anti_join
from sealbook.operators.keys import first_per_key, last_per_key, repeated_keys
from sealbook.operators.ordered import OrderedGroups
from sealbook.operators.ranks import exact_percentiles, with_rank_and_share
from sealbook.operators.similarity import find_similar_sets
from tests.comparing import get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def test_deduplicates_by_key_and_finds_duplicate_keys(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", None), ("a", 3), (None, 1), (None, 1)], "k string, n int"
    )
    assert collect_rows(first_per_key(df, ["k"], ["n"])) == [(None, 1), ("a", None)]
    assert collect_rows(last_per_key(df, ["k"], ["n"])) == [(None, 1), ("a", 3)]
    assert collect_rows(repeated_keys(df, ["k"])) == [("a", 3)]


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(0, 1_000, 1, 4).selectExpr("id % 2 AS k", "id")
    _, _, pre_shuffle_plan = get_executed_plan(
        last_per_key(df, ["k"], ["id"])
    ).rpartition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert collect_rows(semi_join(df, keys_df, ["k"])) == [(None,), ("a",)]
    assert collect_rows(anti_join(df, keys_df, ["k"])) == [("b",)]


def test_skew_join_splits_skewed_partition_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    counts_df = spark.range(60_000).groupBy(F.col("id").alias("k")).count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(joined_df.groupBy("k").agg(F.max("v"), F.max("count")))

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(counts_df, "k", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, counts_df, ["k"], "left")
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_running_aggregates_carry_across_slice_boundaries(spark):
    rng = random.Random(0)
    groups = ["hot"] * 12 + [None, None, "a", "b", "z"]
    rows = [
        (rng.choice(groups), time, rng.choice([None] * 30 + [-3, 8]))
        for time in range(400)
    ]
    expected, totals, latest = [], Counter(), {}
    for group, time, value in rows:
        expected.append((time, totals[group], latest.get(group)))
        if value is not None:
            totals[group] += value
            latest[group] = value

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, time int, value int"
    )
    ordered_groups = OrderedGroups.of(df, ["g"], ["time"])
    result = ordered_groups.with_earlier(
        sums={"total": F.col("value")}, latest={"last": F.col("value")}
    )
    assert collect_rows(result.rows, "time", "total", "last") == expected
    assert (
        max(
            size
            for _, size in ordered_groups.sliced.groupBy("_slice").count().collect()
        )
        <= 7
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    values_by_group = {
        "a": [rng.randrange(-50, 50) for _ in range(333)],
        None: [7],
        "b": [1, 2],
    }
    rows = [
        (group, value)
        for group in values_by_group
        for value in [*values_by_group[group], None]
    ]
    df = spark.createDataFrame(rows, "g string, v bigint")
    result = exact_percentiles(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()
    assert {row.g: (row["count"], row.p50, row.p99) for row in result} == {
        group: (
            len(values),
            *(
                sorted(values)[-(-percent * len(values) // 100) - 1]
                for percent in (50, 99)
            ),
        )
        for group, values in values_by_group.items()
    }


def test_ties_get_same_rank_and_cumulative_share(spark):
    df = spark.createDataFrame([(4,), (2,), (2,), (1,), (1,)], "size bigint")
    expected = [(1, 4, 0.1, 1.0)] * 2 + [(2, 2, 0.2, 0.8)] * 2 + [(4, 1, 0.4, 0.4)]
    assert collect_rows(with_rank_and_share(df, "size")) == expected


def test_connected_components_of_long_path_and_star_graph(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    edges_df = spark.createDataFrame(
        [*zip(path_nodes, path_nodes[1:]), *star_edges, (900, 900)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 400) for node in range(401, 600)
    ]
    assert collect_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_nearest_sources_follow_paths_of_any_length(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(0)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges += [(2, 100), *((node, node + 1) for node in range(100, 190)), (190, 110)]
    edges += [(200, 201), (201, 200), (201, 202), (300, 300)]
    expected = frontier = {source: (0, source) for source in (2, 9, 999)}
    while frontier:
        candidates = [
            (dst, (frontier[src][0] + 1, frontier[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = dict(
            sorted(
                (candidate for candidate in candidates if candidate[0] not in expected),
                reverse=True,
            )
        )
        expected = expected | frontier

    sources_df = spark.createDataFrame([(2,), (9,), (9,), (999,)], "node int")
    result_df = find_nearest_sources(
        spark.createDataFrame(edges, "a int, b int"), sources_df
    )
    assert collect_rows(result_df, "node", "hops", "source") == sorted(
        (k, *v) for k, v in expected.items()
    )


def test_page_rank_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 3)
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, (20, 20)) * (rng.random((20, 20)) < 0.15)
    weights[0], weights[15:] = 1, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 20
    )
    expected = np.full(20, 1 / 20)
    for _ in range(4):
        expected = 0.15 / 20 + 0.85 * expected @ transitions

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    ranks_df = page_rank(spark.createDataFrame(edges, "a int, b int, w int"), 4, 0.85)
    assert [
        score for _, score in collect_rows(ranks_df, "node", "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "SETS_PER_LANE", 4)
    rng = random.Random(0)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 2, 4, 5, 10, 30)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(4)))
        for _ in range(150)
    ]
    sets = [members for members in sets if members]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    df = spark.createDataFrame(enumerate(map(list, sets)), "id int, members array<int>")
    assert collect_rows(find_similar_sets(df, threshold)) == expected
