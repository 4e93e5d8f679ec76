"""Single-source shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.links import (
    materialize_edges,
    coalesce_for_edges,
    step,
    with_self_loops,
)
from ridelake.session import checkpointed, save_with_metrics

_STEPS_PER_PASS = 6


def shortest_paths(edges: DataFrame, source: int) -> DataFrame:
    """Return the minimum total `cost`, and the fewest `legs` at that cost, for each `node` reachable from `source`.

    Costs must be non-negative. Step k extends only the frontier: the paths with k - 1 legs found by step k - 1.
    The search ends once the frontier is empty.
    """
    initial_state = edges.sparkSession.range(1).selectExpr(
        f"{source:d}L AS src", "0L AS total", "0 AS legs"
    )
    edges_with_source = edges.select("src", "dst", "cost").union(
        initial_state.select("src", "src", "total")
    )
    edge_lookup = materialize_edges(with_self_loops(edges_with_source, "cost"))
    best_path = F.expr(
        "min(struct(total + cost AS total, legs + int(NOT stay) AS legs)) AS best"
    )

    paths, num_steps, max_legs = initial_state, 0, 0
    while max_legs == num_steps:
        paths = coalesce_for_edges(paths, edge_lookup)
        for _ in range(_STEPS_PER_PASS):
            paths = step(
                paths,
                edge_lookup,
                best_path,
                where=F.expr(f"stay OR legs = {num_steps}"),
            ).select("src", "best.*")
            num_steps += 1
        paths, metrics = save_with_metrics(checkpointed, paths, longest=F.max("legs"))
        max_legs = metrics["longest"]
    return paths.selectExpr("src AS node", "total AS cost", "legs")
