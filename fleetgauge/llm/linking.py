"""Connected components of similar records, built from candidate buckets with DataFrame operations only.

Similarity blocking guarantees that any two similar records share a bucket. Comparing all pairs in a
bucket is quadratic for a large group of near-duplicates, although a few edges are enough to connect it.
Each member is therefore first compared only with its bucket's leader. Members left outside the bucket's
largest component are outliers (counted in the ``strays`` column). While many remain, they are compared
with a sampled outlier, which connects a group that excludes the leader. Finally, the remaining outliers
are compared with all other components in their bucket. The components match an all-pairs comparison exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import (
    release_unused,
    checkpoint_and_release,
    drop_size_estimate,
)
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize

# Large buckets are split into tiles of about this many members, each with its own join key.
_TILE_MEMBERS = 500
# Up to this average number of outlier comparisons per member, an exhaustive comparison is cheaper than another pass.
_FEW_STRAYS = 200
# Subsequent buckets tracked per member. A pair that only recurs beyond this lookahead is filtered in both buckets.
_NEXT_BUCKETS = 32


@dataclass(frozen=True)
class CandidateFilter:
    """A ``condition`` on ``a.detail`` and ``b.detail`` that accepts all linked pairs with few false positives.

    ``detail`` is a SQL expression over ``table``, which has one row per ``node``. It is too wide to attach to
    every member, so only buckets with outliers join it. Near misses are then dropped within the tile, before a shuffle.
    """

    table: DataFrame
    detail: str
    condition: str


def link_buckets(
    members: DataFrame,
    leader_order: str,
    candidate_condition: str,
    verify_pairs: Callable[[DataFrame], DataFrame],
    sub_buckets: str = "array()",
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` (the component's minimum node) for every linked node.

    ``members`` has ``bucket``, ``node`` and a few narrow node attributes; it is read twice. The member
    with the lowest ``leader_order`` is the bucket's leader. ``candidate_condition`` is a cheap, symmetric
    predicate on two members ``a`` and ``b``. ``verify_pairs`` takes distinct node pairs in columns ``a``
    and ``b`` and returns the rows that are linked. Hot nodes, which appear in many pairs, are in ``b``.

    ``sub_buckets`` lists the positive ids of the sub-buckets where a member is most likely to have links.
    The member is also compared with their leaders, which reduces outliers without changing the components.
    """
    member_struct = F.struct(*members.drop("bucket").columns).alias("a")
    sub_bucket = F.expr(f"explode(concat(array(0), {sub_buckets})) AS circle")
    ranked = members.select(
        "bucket", sub_bucket, "node", F.expr(leader_order).alias("rank"), member_struct
    )
    keys = ["bucket", "circle"]
    leaders = summarize(
        ranked,
        keys,
        b="min(struct(rank, node, a)).a",
        size="count(*)",
        shares=salt_bitmask_sql("node"),
    )
    with_leader = salted_join(
        ranked, leaders.filter("size > 1"), keys, spread_by="node"
    )
    with_leader = checkpoint_and_release(with_leader.select(*keys, "size", "a", "b"))
    leader_pairs = with_leader.filter(
        f"a.node != b.node AND ({candidate_condition})"
    ).selectExpr("a.node AS a", "b.node AS b")
    groups = label_components(verify_pairs(leader_pairs.distinct()).select("a", "b"))

    def find_group_edges(pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(candidate_condition).selectExpr(
            "a.node AS a", "b.node AS b", "group_a", "group_b"
        )
        return checkpoint_and_release(
            verify_pairs(candidates.distinct()).select("group_a", "group_b")
        )

    non_leaders = with_leader.filter("circle = 0 AND size > 2 AND a.node != b.node")
    prev_comparisons = math.inf
    for attempt in count():
        multi_group_members = checkpoint_and_release(
            _find_multi_group_buckets(non_leaders, groups)
        )
        comparisons, num_members = multi_group_members.selectExpr(
            "sum(double(strays))", "count(*)"
        ).first()
        if not num_members:
            return groups
        if not _FEW_STRAYS * num_members < comparisons <= prev_comparisons / 2:
            break
        if (
            group_edges := find_group_edges(
                _sample_candidate_pairs(multi_group_members, attempt)
            )
        ).isEmpty():
            break
        groups = _merge_groups(groups, group_edges)
        prev_comparisons = comparisons
    group_edges = find_group_edges(
        _filter_cross_group_pairs(
            multi_group_members, candidate_condition, candidate_filter
        )
        if candidate_filter
        else _find_cross_group_pairs(multi_group_members)
    )
    return groups if group_edges.isEmpty() else _merge_groups(groups, group_edges)


def find_candidate_pairs(members: DataFrame, candidate_condition: str) -> DataFrame:
    """Return distinct node pairs ``a``, ``b`` that share a bucket and meet the condition. Use when every edge is needed."""
    tile_counts = summarize(
        members,
        ["bucket"],
        tiles=f"ceil(count(*) / {_TILE_MEMBERS})",
        shares=salt_bitmask_sql("node"),
    )
    packed = members.select(
        "bucket", "node", F.struct(*members.drop("bucket").columns).alias("a")
    )
    tiled = checkpoint_and_release(
        salted_join(packed, tile_counts, ["bucket"], spread_by="node")
    )
    replicated = tiled.selectExpr(
        "bucket", "explode(sequence(0, tiles - 1)) AS tile", "a"
    )
    partitioned = tiled.selectExpr(
        "bucket", "pmod(hash(node), tiles) AS tile", "a AS b"
    )
    pairs = replicated.join(partitioned.hint("merge"), ["bucket", "tile"]).filter(
        f"a.node > b.node AND ({candidate_condition})"
    )
    return pairs.selectExpr("a.node AS a", "b.node AS b").distinct()


def join_pair_attributes(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join each pair to the ``table`` rows of its two nodes, as the structs ``of_a`` and ``of_b``.

    The side with hot nodes is joined last, when rows are already wide and Spark can detect and split skewed partitions.
    """
    for side in "ab":
        attributes = table.select(
            F.col("node").alias(side),
            F.struct(*table.drop("node").columns).alias(f"of_{side}"),
        )
        pairs = pairs.join(attributes.hint("merge"), side)
    return pairs


def min_per_component(labels: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Return each ``node`` in ``labels`` with its component's minimum of ``column`` from ``table``, as ``least``."""
    node_values = labels.join(table.select("node", column).hint("merge"), "node")
    minimums = summarize(
        node_values,
        ["component"],
        least=f"min({column})",
        shares=salt_bitmask_sql("node"),
    )
    return salted_join(labels, minimums, ["component"], spread_by="node").select(
        "node", "least"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of every edge, ignoring self-loops.

    In each iteration, a node takes its minimum neighbour as parent, links to its grandparent, and moves
    its other edges to its parent (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Each component converges to a star in a number of iterations logarithmic in its size.
    """
    edges = edges.toDF("a", "b")
    while True:
        ordered = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = drop_size_estimate(checkpoint_and_release(ordered.distinct()))
        endpoints = edges.selectExpr("high", "low", "explode(array(high, low)) AS node")
        # In a star, a node with a smaller neighbour has no other neighbours.
        converged_sql = "count(*) = 1 OR min(low) = node"
        nodes = checkpoint_and_release(
            summarize(
                endpoints,
                ["node"],
                parent="min(low)",
                settled=converged_sql,
                shares=salt_bitmask_sql("high, low"),
            )
        )
        release_unused(edges.sparkSession)
        if nodes.filter("NOT settled").isEmpty():
            return nodes.selectExpr("node", "parent AS component")
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS above_{endpoint}", "shares"
            )
            edges = salted_join(edges, parents, [endpoint], spread_by="high, low")
        edges = edges.selectExpr(
            "IF(above_high = low, high, above_high) AS a", "above_low AS b"
        )


def _merge_groups(groups: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Merge the ``groups`` connected by ``group_edges``. A previously unlinked node is a singleton group."""
    merged = label_components(group_edges)
    regrouped = groups.join(
        merged.toDF("component", "merged").hint("merge"), "component", "left"
    )
    return checkpoint_and_release(
        regrouped.selectExpr("node", "coalesce(merged, component) AS component")
        .union(merged)
        .distinct()
    )


def _find_multi_group_buckets(non_leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members ``a`` of multi-group buckets, with their ``group`` and the bucket's largest group, ``main``."""
    labelled = non_leaders.select("bucket", "a", "a.node").join(
        groups.hint("merge"), "node", "left"
    )
    members = labelled.selectExpr("bucket", "a", "coalesce(component, node) AS group")
    bucket_stats = summarize(
        summarize(
            members,
            ["bucket", "group"],
            size="count(*)",
            shares=salt_bitmask_sql("a.node"),
        ),
        ["bucket"],
        main="max(struct(size, group)).group",
        strays="sum(size) - max(size)",
        tiles=f"ceil(sum(size) / {_TILE_MEMBERS})",
        shares="bit_or(shares)",
    )
    return salted_join(
        members, bucket_stats.filter("strays > 0"), ["bucket"], spread_by="a.node"
    )


def _sample_candidate_pairs(multi_group_members: DataFrame, seed: int) -> DataFrame:
    """Pair outliers with one sampled outlier per bucket, which most likely comes from the largest outlier group."""
    outliers = multi_group_members.filter("group != main").selectExpr(
        "bucket", "a", "group AS group_a"
    )
    sample_sql = (
        f"min(struct(xxhash64(a.node, {seed}) AS lot, a AS b, group_a AS group_b))"
    )
    sampled = summarize(
        outliers, ["bucket"], drawn=sample_sql, shares=salt_bitmask_sql("a.node")
    ).select("bucket", "shares", "drawn.*")
    return salted_join(outliers, sampled, ["bucket"], spread_by="a.node").filter(
        "group_a != group_b"
    )


def _find_cross_group_pairs(multi_group_members: DataFrame) -> DataFrame:
    """Return every pair within a bucket that spans two groups. ``a`` is always an outlier."""
    outliers = multi_group_members.filter("group != main").selectExpr(
        "bucket", "explode(sequence(0, tiles - 1)) AS tile", "a", "group AS group_a"
    )
    partitioned = multi_group_members.selectExpr(
        "bucket",
        "pmod(hash(a.node), tiles) AS tile",
        "a AS b",
        "group AS group_b",
        "main",
    )
    return outliers.join(partitioned.hint("merge"), ["bucket", "tile"]).filter(
        "group_b = main OR group_b < group_a"
    )


def _filter_cross_group_pairs(
    multi_group_members: DataFrame,
    candidate_condition: str,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Return cross-group pairs that pass ``candidate_filter``, evaluated only where ``candidate_condition`` holds.

    Members of different groups form a pair in every bucket they share. To avoid duplicate work, a pair
    known to recur is deferred to the later bucket. The last shared bucket always evaluates it.
    """
    lookahead_window = f"PARTITION BY node ORDER BY bucket ROWS BETWEEN 1 FOLLOWING AND {_NEXT_BUCKETS} FOLLOWING"
    members = with_columns(
        with_columns(multi_group_members, node="a.node"),
        ahead=f"collect_list(bucket) OVER ({lookahead_window})",
    )
    enriched = members.join(candidate_filter.table.hint("merge"), "node")
    member_struct = (
        F.col("a")
        .withField("ahead", F.col("ahead"))
        .withField("detail", F.expr(candidate_filter.detail))
    )
    pairs = _find_cross_group_pairs(
        checkpoint_and_release(
            with_columns(enriched, a=member_struct).select(*multi_group_members.columns)
        )
    )
    return pairs.filter(
        f"({candidate_condition}) AND NOT arrays_overlap(a.ahead, b.ahead) AND ({candidate_filter.condition})"
    )
