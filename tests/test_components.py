"""Tests for connected components, using graphs built from known components."""

import random
from itertools import pairwise

from fleetgauge.operators.components import connected_components
from tests.comparing import assert_rows_equal


def assert_components(spark, components, edges, node_type):
    nodes_df = spark.createDataFrame(
        [(node,) for component in components for node in component], f"node {node_type}"
    )
    edges_df = spark.createDataFrame(
        random.Random(6).sample(edges, len(edges)),
        f"one {node_type}, other {node_type}",
    )
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows_equal(connected_components(nodes_df, edges_df), expected)


def test_long_chain_across_partitions_forms_one_component(spark):
    chain = random.Random(7).sample(range(1000), 1000)
    assert_components(spark, [chain, [-1]], list(pairwise(chain)), "long")


def test_handles_stars_cycles_self_loops_and_duplicate_edges(spark, as_if_huge):
    star = [f"h{i}" for i in range(60)]
    cycle = ["é", "z", "📶", "\uffff", ""]
    edges = (
        [(star[-1], node) for node in star]
        + list(pairwise([*cycle, cycle[0]])) * 2
        + [("loop", "loop")]
    )
    assert_components(spark, [star, cycle, ["loop"], ["alone"]], edges, "string")


def test_graph_without_edges_has_one_component_per_node(spark):
    assert_components(spark, [[1], [2]], [], "long")
