"""Connected components.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) reduce every component to a star rooted at its minimum node. The iteration count grows
with the logarithm of a component's size, not with its diameter. Before each iteration, every task
contracts its local edges, which resolves most short chains without a shuffle.
"""

from pyspark.sql import DataFrame

from fleetgauge.operators.arrow_steps import contract_edges
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import summarize
from fleetgauge.session import reliable_checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``component``) and ``size``.

    ``nodes`` has one column of distinct values. ``edges`` has two columns and is treated as undirected.
    """
    stars = _contract_edges(edges.toDF("node", "parent"))
    while not _is_star_forest(stars):
        stars = _contract_edges(_small_star(reliable_checkpoint(_large_star(stars))))
    sizes = reliable_checkpoint(summarize(stars, ["parent"], size="count(*) + 1"))
    roots = sizes.selectExpr("parent AS node", "parent", "size")
    memberships = skew_aware_join(
        stars, sizes, ["parent"], spread_by="node"
    ).unionByName(roots)
    return (
        nodes.toDF("node")
        .join(memberships, "node", "left")
        .selectExpr(
            "node", "coalesce(parent, node) AS component", "coalesce(size, 1) AS size"
        )
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return equivalent edges that each point to a smaller node, checkpointed to truncate lineage."""
    return reliable_checkpoint(
        edges.mapInArrow(contract_edges, edges.schema.toNullable())
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (end, is_child)"
    )
    degrees = summarize(
        endpoints, ["end"], parents="count_if(is_child)", edges="count(*)"
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()


def _join_min_parent(
    edges: DataFrame, min_parents: DataFrame, join_key: str
) -> DataFrame:
    salt_column = "node" if join_key == "parent" else "parent"
    return skew_aware_join(
        edges,
        min_parents.toDF(join_key, "least"),
        [join_key],
        spread_by=salt_column,
        how="left",
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return reliable_checkpoint(summarize(edges, ["node"], parent="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    joined = _join_min_parent(edges, _find_min_parents(edges), "parent")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = _find_min_parents(edges)
    parent_edges = (
        _join_min_parent(edges, min_parents, "node")
        .filter("parent != least")
        .select("parent", "least")
    )
    return min_parents.union(parent_edges).distinct()
