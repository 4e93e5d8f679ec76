"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.draws import random_fraction
from ridelake.operators.graph.links import materialize_edges, coalesce_for_edges
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table, save_with_metrics

logger = logging.getLogger(__name__)

_MOVE_PROBABILITY = 0.7
_SWEEPS_PER_LEVEL = 4
_EPSILON = 1e-12


@dataclass(frozen=True)
class _Graph:
    """A graph with symmetric edges and a self-loop per node. Each edge has a `weight` and the `degree` of its `dst`."""

    links: Lookup
    num_nodes: int
    total_degree: int

    @classmethod
    def of(cls, edges: DataFrame) -> _Graph:
        """Build a graph, summing the weights of parallel edges."""
        merged_edges, metrics = save_with_metrics(
            scratch_table,
            edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            num_nodes=F.expr("count_if(src = dst)"),
            total_degree=F.expr("zeroifnull(sum(weight))"),
        )
        degrees = merged_edges.groupBy("dst").agg(F.sum("weight").alias("degree"))
        links = Lookup.of_numbers(degrees, metrics["num_nodes"]).join_to(
            merged_edges, ["dst"], spread_by=["src"]
        )
        return cls(materialize_edges(links), **metrics)

    def singletons(self) -> DataFrame:
        """Assign each node to its own community."""
        return self.links.rows.where("src = dst").selectExpr(
            "src AS node", "src AS community", "degree"
        )

    def contracted(self, membership: DataFrame) -> _Graph:
        """Return the graph with each community contracted into a single node."""
        edges = self.links.rows
        communities = Lookup.of_numbers(membership, self.num_nodes)
        for endpoint, other in (("src", "dst"), ("dst", "src")):
            endpoint_lookup = communities.renamed(
                {"node": endpoint, "community": f"new_{endpoint}"}
            )
            edges = endpoint_lookup.join_to(edges, [endpoint], spread_by=[other])
        return _Graph.of(edges.selectExpr("new_src AS src", "new_dst AS dst", "weight"))


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's current `community`, `best` candidate and modularity `gain` from moving, with summary metrics."""

    nodes: DataFrame
    modularity: float
    potential: float
    keenest_node: int


def find_communities(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return the `community` and `degree` of each `node` in an undirected graph with integer edge `weight`.

    For a few sweeps, nodes move to the neighboring community with the highest modularity gain. Each community is
    then contracted into one node and the process repeats. This alternates with refinement on the original graph to
    correct earlier assignments, until no node move or merge of two communities improves modularity.
    """
    symmetrize_expr = "stack(4, src, dst, weight, dst, src, weight, src, src, 0L, dst, dst, 0L) AS (src, dst, weight)"
    graph = _Graph.of(
        edges.selectExpr("src", "dst", "bigint(weight) AS weight").selectExpr(
            symmetrize_expr
        )
    )
    membership = graph.singletons()
    if not graph.total_degree:
        return membership
    membership = _merged(graph, membership, seed) or membership
    while refined := _run_local_moves(graph, membership, seed):
        membership = _merged(graph.contracted(refined), refined, seed)
        if membership is None:
            return refined
    return membership


def _merged(graph: _Graph, membership: DataFrame, seed: int) -> DataFrame | None:
    """Merge the communities in `membership` (the nodes of `graph`). Return `None` if no merge improves modularity."""
    initial_membership = membership
    while updated := _run_local_moves(
        graph, graph.singletons(), seed, _SWEEPS_PER_LEVEL
    ):
        parents = Lookup.of_numbers(
            updated.selectExpr("node AS community", "community AS parent"),
            graph.num_nodes,
        )
        membership = parents.join_to(membership, ["community"], spread_by=["node"])
        membership = membership.selectExpr("node", "parent AS community", "degree")
        graph = graph.contracted(updated)
    return None if membership is initial_membership else scratch_table(membership)


def _run_local_moves(
    graph: _Graph, membership: DataFrame, seed: int, max_sweeps: float = math.inf
) -> DataFrame | None:
    """Run the Louvain local moving phase. Return the new membership, or `None` if no move improves modularity.

    Simultaneous moves can conflict, so only a random fraction of nodes moves. A sweep that does not improve modularity
    is retried with a smaller fraction, down to the highest-gain node alone, whose move is guaranteed to improve it.
    """
    current = _compute_modularity_gains(graph, membership)
    move_prob = _MOVE_PROBABILITY
    sweeps = 0
    for attempt in count():
        logger.debug(
            "%d nodes: modularity %f, %f to gain",
            graph.num_nodes,
            current.modularity,
            current.potential,
        )
        converged = current.potential <= _EPSILON or move_prob < _EPSILON
        if converged or sweeps == max_sweeps:
            break
        may_move = (random_fraction(seed, f"sweep {attempt}", "node") < move_prob) | (
            F.col("node") == current.keenest_node
        )
        new_community = F.when(may_move & (F.col("gain") > 0), F.col("best")).otherwise(
            F.col("community")
        )
        candidate = _compute_modularity_gains(
            graph,
            current.nodes.select("node", new_community.alias("community"), "degree"),
        )
        if candidate.modularity > current.modularity + _EPSILON:
            current = candidate
            move_prob = min(2 * move_prob, _MOVE_PROBABILITY)
            sweeps = sweeps + 1
        else:
            move_prob /= 4
    return current.nodes.select("node", "community", "degree") if sweeps else None


def _compute_modularity_gains(
    graph: _Graph, membership: DataFrame
) -> _CommunityAssignment:
    """Find each node's best move by comparing its actual and expected edge weight to each neighboring community."""
    membership = coalesce_for_edges(membership, graph.links)
    total_degree = graph.total_degree
    volumes = Lookup.of_numbers(
        membership.groupBy("community").agg(F.expr("sum(degree) AS volume")),
        graph.num_nodes,
    )
    src_nodes = volumes.join_to(
        membership.selectExpr("node AS src", "community"),
        ["community"],
        spread_by=["src"],
    )
    community_weights = (
        graph.links.join_to(src_nodes, ["src"])
        .groupBy("dst", "degree", "community", "volume")
        .agg(
            F.expr("sum(weight) AS tied"),
            F.expr("sum(if(src = dst, 0, weight)) AS tied_to_others"),
            F.expr("max(src = dst) AS own"),
        )
        .selectExpr(
            "*",
            f"tied_to_others - degree / {total_degree} * (volume - if(own, degree, 0)) AS pull",
        )
    )
    nodes = community_weights.groupBy(F.expr("dst AS node"), "degree").agg(
        F.expr("max(if(own, community, NULL)) AS community"),
        F.expr("max_by(community, struct(pull, community)) AS best"),
        F.expr(f"2 * (max(pull) - max(if(own, pull, NULL))) / {total_degree} AS gain"),
        F.expr(
            f"max(if(own, tied - degree / {total_degree} * volume, NULL)) / {total_degree} AS modularity"
        ),
    )
    materialized_nodes, metrics = save_with_metrics(
        scratch_table,
        nodes,
        modularity=F.expr("sum(modularity)"),
        potential=F.expr("sum(gain)"),
        keenest_node=F.expr("max_by(node, struct(gain, node))"),
    )
    return _CommunityAssignment(materialized_nodes, **metrics)
