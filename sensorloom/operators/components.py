"""Connected components by randomized graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into its lowest-hash neighbor. This removes a
constant fraction of the nodes on average, so even a long chain needs only O(log n) iterations,
each on a smaller graph than the last.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.runtime.scratch import checkpoint, staged


def linked_groups(memberships: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are transitively connected through shared links.

    Returns one row per member with ``group_id`` (the group's minimum member), the ``group_members``
    and ``group_links`` counts, and ``own_links`` (the number of links unique to that member).
    Members are connected only to each link's minimum member (its hub), so a high-degree link
    creates one edge per member instead of one per pair.
    """
    pairs = checkpoint(memberships.select(member_col, link_col).distinct())
    hubs = pairs.groupBy(link_col).agg(
        F.min(member_col).alias("other"), count("*").alias("sharing")
    )
    edges = lookup_join(pairs, hubs, [link_col], "inner").withColumnRenamed(
        member_col, "node"
    )
    link_counts = edges.groupBy("node").agg(
        count_if(col("node") == col("other")).alias("hub_links"),
        count_if(col("sharing") == 1).alias("own_links"),
    )
    with_components = link_counts.join(connected_components(edges), "node", "left")
    members = checkpoint(
        with_components.withColumn("group_id", coalesce("lowest", "node"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_members"), F.sum("hub_links").alias("group_links")
    )
    return lookup_join(members, group_sizes, ["group_id"], "inner").select(
        col("node").alias(member_col),
        "group_id",
        "group_members",
        "group_links",
        "own_links",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``lowest``, the minimum node id in its connected component.

    Edges are undirected (``node``, ``other``) pairs. Nodes with only self-loops are omitted.
    """
    leader_maps = _contract_graph(edges)
    if not leader_maps:
        return edges.select("node", col("other").alias("lowest")).limit(0)

    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        roots = _replace_with_leaders(leader_map, "leader", roots)
    roots = checkpoint(roots)
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("lowest"))
    return lookup_join(roots, component_ids, ["leader"], "inner").select(
        "node", "lowest"
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract until no edges remain and return each iteration's ``node``-to-``leader`` mapping.

    Each iteration's edges are staged as a table. A checkpoint would inherit the size estimate of
    the upstream joins, and those estimates compound across iterations until query planning stalls.
    """
    leader_maps = []
    with ExitStack() as stack:
        while not (
            remaining := stack.enter_context(staged(_normalize_edges(edges)))
        ).isEmpty():
            leader_maps.append(
                checkpoint(_choose_leaders(remaining, seed=len(leader_maps)))
            )
            leader_map = broadcast_if_small(leader_maps[-1])
            edges = _replace_with_leaders(
                _replace_with_leaders(remaining, "node", leader_map),
                "other",
                leader_map,
            )
    return leader_maps


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: the lowest-hash node among itself and its neighbors."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id"))
        for endpoint in ("node", "other")
    )
    candidates = edges.select(
        least(*hashed_endpoints).alias("offer"),
        explode(array("node", "other")).alias("end"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        F.min("offer")["id"].alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leader_map: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    joined = df.join(leader_map.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
