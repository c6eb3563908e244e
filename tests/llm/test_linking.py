"""Tests for building connected components from candidate buckets."""

import random
import re

import pytest

from fleetgauge.llm import linking
from tests.comparing import assert_rows_equal
from tests.llm.corpora import brute_force_components


def test_labels_components_of_shuffled_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((9, leaf) for leaf in range(-3, 9)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    expected = [
        *((node, 100) for node in chain),
        *((node, -3) for node in range(-3, 10)),
        (50, 50),
        (51, 50),
    ]
    assert_rows_equal(
        linking.label_components(spark.createDataFrame(edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("few_strays", [0, 1_000])
def test_finds_edges_between_non_leader_nodes_across_tiles(
    spark, monkeypatch, few_strays
):
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 4)
    monkeypatch.setattr(linking, "_FEW_STRAYS", few_strays)
    rng = random.Random(2)
    positions = {node: rng.randrange(150) for node in range(80)}
    buckets = {node: set(rng.sample(range(5), 2)) for node in positions}
    rows = [
        (bucket, node, positions[node])
        for node in positions
        for bucket in buckets[node]
    ]
    labels_df = linking.link_buckets(
        spark.createDataFrame(rows, "bucket long, node long, place long"),
        "node",
        "abs(a.place - b.place) <= 3",
        lambda pairs_df: pairs_df.filter("(a + b) % 5 != 0"),
    )
    roots = brute_force_components(
        positions,
        lambda a, b: buckets[a] & buckets[b]
        and abs(positions[a] - positions[b]) <= 3
        and (a + b) % 5,
    )
    assert_rows_equal(
        labels_df,
        [
            (node, root)
            for node, root in roots.items()
            if list(roots.values()).count(root) > 1
        ],
    )


def test_large_component_needs_one_comparison_per_member(spark):
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df

    members_df = spark.range(5_000).selectExpr(
        "explode(array(1L, 2L, 3L)) AS bucket", "id AS node"
    )
    assert_rows_equal(
        linking.link_buckets(members_df, "node", "true", verify_pairs)
        .groupBy("component")
        .count(),
        [(0, 5_000)],
    )
    assert sum(comparison_counts) == 4_999


def test_large_component_with_unmatched_leader_needs_few_comparisons_per_member(spark):
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("a >= 0 AND b >= 0")

    members_df = spark.range(-1, 5_000).selectExpr(
        "explode(array(1L, 2L, 3L)) AS bucket", "id AS node"
    )
    assert_rows_equal(
        linking.link_buckets(members_df, "node", "true", verify_pairs)
        .groupBy("component")
        .count(),
        [(0, 5_000)],
    )
    assert sum(comparison_counts) < 3 * 5_000


def test_plan_size_estimate_does_not_grow_across_iterations(spark):
    labels_df = linking.label_components(
        spark.range(16).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows_equal(labels_df, [(node, 0) for node in range(17)])
    # Spark formats size estimates of more than 100 digits with a three-digit exponent.
    assert not re.search(r"E\+\d{3}", labels_df._jdf.queryExecution().stringWithStats())


def test_pair_sharing_many_buckets_is_evaluated_once(spark):
    member_exprs = [
        "explode(sequence(1L, 40L)) AS bucket",
        "struct(id AS node) AS a",
        "id AS group",
    ]
    members_df = spark.range(6).selectExpr(*member_exprs, "0L AS main", "2L AS tiles")
    candidate_filter = linking.CandidateFilter(
        spark.range(6).toDF("node"), "node % 2", "a.detail = b.detail"
    )
    pairs_df = linking._filter_cross_group_pairs(
        members_df, "true", candidate_filter
    ).selectExpr("a.node AS a", "b.node AS b")
    assert_rows_equal(pairs_df, [(a, b) for a in range(6) for b in range(a % 2, a, 2)])


@pytest.mark.parametrize("next_buckets", [1, 32])
def test_pairs_deferred_to_later_bucket_are_not_dropped(
    spark, monkeypatch, next_buckets
):
    monkeypatch.setattr(linking, "_NEXT_BUCKETS", next_buckets)
    rng = random.Random(3)
    buckets = {
        node: set(rng.sample(range(12), rng.randrange(1, 7))) for node in range(40)
    }
    rows = [
        (bucket, (node,), node // 2, bucket, 1 + bucket % 3)
        for node in buckets
        for bucket in buckets[node]
    ]
    members_df = spark.createDataFrame(
        rows, "bucket long, a struct<node: long>, group long, main long, tiles long"
    )
    pairs_df = linking._filter_cross_group_pairs(
        members_df,
        "true",
        linking.CandidateFilter(spark.range(40).toDF("node"), "node", "true"),
    )
    expected = [
        (a, b)
        for a in buckets
        for b in range(a)
        if buckets[a] & buckets[b] and a // 2 != b // 2
    ]
    assert_rows_equal(
        pairs_df.selectExpr(
            "greatest(a.node, b.node)", "least(a.node, b.node)"
        ).distinct(),
        expected,
    )
