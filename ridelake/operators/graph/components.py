"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.draws import random_bits
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table, save_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a `component`, identified by one of that component's nodes.

    Each iteration contracts the graph by mapping every node to the minimum of itself and its neighbors. The first
    iteration orders nodes by ID. Later iterations each use a new random order, so that even a long chain shrinks by
    a constant factor per iteration.
    """
    mappings: list[Lookup] = []
    remaining, metrics = save_with_metrics(
        scratch_table,
        edges.select("src", "dst").where("src != dst"),
        edges=F.count("*"),
    )
    while metrics["edges"]:
        neighbors = remaining.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, other)"
        )
        representative = (
            F.min_by("other", random_bits(len(mappings), "merge", "other"))
            if mappings
            else F.min("other")
        )
        mappings.append(
            Lookup.of(neighbors.groupBy("node").agg(representative.alias("component")))
        )
        remaining, metrics = save_with_metrics(
            scratch_table, _contract_edges(remaining, mappings[-1]), edges=F.count("*")
        )

    labels = mappings[0].rows if mappings else remaining.toDF("node", "component")
    for mapping in mappings[1:]:
        parents = mapping.renamed({"node": "component", "component": "merged_into"})
        labels = parents.join_to(labels, ["component"], "left", spread_by=["node"])
        labels = labels.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint, other in (("src", "dst"), ("dst", "src")):
        edges = mapping.renamed(
            {"node": endpoint, "component": f"new_{endpoint}"}
        ).join_to(edges, [endpoint], spread_by=[other])
    cross_edges = edges.where("new_src != new_dst")
    return cross_edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    ).distinct()
