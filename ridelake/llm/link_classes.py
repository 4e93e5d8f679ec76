"""Link counts and connected components for a similarity join, computed without materializing the pairs.

A node represents all `copies` of one text or vector. Each task compares a tile of nodes and emits, per node, only
the number of rows it links to in that tile and a representative of its local component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.components import connected_components
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table

TILE_SUMMARY_SCHEMA = "node long, leader long, n_links long"


def summarize_tile(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return the component leader and link count of each linked node, given the tile's symmetric adjacency matrix."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    members = np.flatnonzero(adjacency.any(axis=1))
    leaders = np.full(len(nodes), -1)
    n_links = np.zeros(len(nodes), np.int64)
    for leader in members[np.argsort(nodes[members])]:
        if leaders[leader] >= 0:
            continue
        leaders[leader], queue = leader, [leader]
        for node in queue:
            (neighbors,) = adjacency[node].nonzero()
            n_links[node] = copies[neighbors].sum()
            unvisited = neighbors[leaders[neighbors] < 0]
            leaders[unvisited] = leader
            queue.extend(unvisited)
    return pa.table(
        {
            "node": nodes[members],
            "leader": nodes[leaders[members]],
            "n_links": n_links[members],
        }
    )


def cluster_linked_nodes(nodes: DataFrame, summaries: DataFrame) -> Lookup:
    """Return each node that has a duplicate or a link, with its per-row `n_links` and its cluster's representative.

    `nodes` provides each node's `copies` and minimum id, `first_id`. The representative is the cluster's first row,
    identified by its id (`component_id`) and its node (`keeper`).
    """
    summaries = scratch_table(summaries)
    components = connected_components(
        summaries.selectExpr("node AS src", "leader AS dst")
    )
    link_counts = (
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    members = scratch_table(
        nodes.select("node", "copies", "first_id")
        .join(link_counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
        .where("n_links > 0")
    )
    first_row = F.min(
        F.struct(F.col("first_id").alias("component_id"), F.col("node").alias("keeper"))
    )
    representatives = (
        members.groupBy("component")
        .agg(first_row.alias("first"))
        .select("component", "first.*")
    )
    clustered = Lookup.of(representatives).join_to(
        members, ["component"], spread_by=["node"]
    )
    return Lookup.of(clustered.select("node", "n_links", "component_id", "keeper"))
