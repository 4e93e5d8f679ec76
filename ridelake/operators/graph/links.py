"""Message passing along graph edges, shared by the iterative graph algorithms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.lookup import Lookup

_EDGES_PER_TASK = 250_000


def with_self_loops(edges: DataFrame, value_col: str) -> DataFrame:
    """Add a self-loop for each node, with `stay` set to true and `value_col` set to zero.

    Self-loops carry a node's own state through the same join as its neighbors' messages, so several steps can be
    chained in one plan without reading the state twice.
    """
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    return edges.selectExpr("src", "dst", value_col, "false AS stay").union(
        nodes.selectExpr("src", "src", "0", "true")
    )


def materialize_edges(edges: DataFrame) -> Lookup:
    """Checkpoint edges for `step`. If they are too large to broadcast, skewed `src` keys are salted in joins."""
    return Lookup.of(edges).with_hubs_split(["src"], spread_by=["dst"])


def coalesce_for_edges(nodes: DataFrame, edge_lookup: Lookup) -> DataFrame:
    """Coalesce nodes according to the edge count, since scheduling overhead dominates steps on small graphs."""
    return nodes.coalesce(max(1, math.ceil(edge_lookup.num_rows / _EDGES_PER_TASK)))


def step(
    nodes: DataFrame,
    edge_lookup: Lookup,
    *aggregates: Column,
    where: Column | None = None,
) -> DataFrame:
    """Send each node's row along edges matching `where` and aggregate by destination. Nodes are keyed by `src`."""
    return (
        edge_lookup.join_to(nodes, ["src"], where=where)
        .groupBy(F.expr("dst AS src"))
        .agg(*aggregates)
    )
