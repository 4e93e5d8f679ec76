"""Weighted PageRank."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph.links import (
    materialize_edges,
    coalesce_for_edges,
    step,
    with_self_loops,
)
from ridelake.operators.lookup import Lookup
from ridelake.session import checkpointed

_STEPS_PER_PASS = 14
_MAX_PASSES = 200


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with a positive `weight`.

    Dangling nodes distribute their rank uniformly. Scores are proportional to the solution of
    `visits = 1 + flow(visits)`, where `flow` propagates the damped visits along the edges. Each pass propagates the
    residual for several steps and adds the linear combination of those steps that minimizes the residual (restarted
    GMRES), which takes about a third as many steps as fixed-point iteration. Iteration stops when no node's residual
    exceeds `tolerance` times its visits.
    """
    outflow = Lookup.of(edges.groupBy("src").agg(F.sum("weight").alias("outflow")))
    edges_with_outflow = outflow.join_to(edges, ["src"], spread_by=["dst"])
    transitions = edges_with_outflow.selectExpr(
        "src", "dst", f"{damping}d * weight / outflow AS share"
    )
    edge_lookup = materialize_edges(with_self_loops(transitions, "share"))
    state = edge_lookup.rows.where("stay").selectExpr(
        "src", "0d AS visits", "1d AS residual"
    )
    if edge_lookup.is_empty:
        return state.selectExpr("src AS node", "visits AS score")

    for _ in range(_MAX_PASSES):
        steps = coalesce_for_edges(
            checkpointed(
                _propagate_residual(coalesce_for_edges(state, edge_lookup), edge_lookup)
            ),
            edge_lookup,
        )
        state = _apply_step_weights(steps, _solve_step_weights(steps, damping))
        error, total = state.selectExpr(
            "max(abs(residual) / greatest(visits, 1))", "sum(visits + residual)"
        ).first()
        if error <= tolerance:
            return state.selectExpr(
                "src AS node", f"(visits + residual) / {total}d AS score"
            )
    raise RuntimeError(f"the ranks did not settle within {tolerance}")


def _propagate_residual(state: DataFrame, edge_lookup: Lookup) -> DataFrame:
    """Build each node's `steps` array, where element k is the residual after k propagation steps."""
    nodes = state.selectExpr("src", "visits", "residual AS step_0")
    step_cols = ["step_0"]
    for k in range(1, _STEPS_PER_PASS + 1):
        carried_cols = [
            F.expr(f"sum(if(stay, {name}, 0d)) AS {name}")
            for name in ("visits", *step_cols)
        ]
        nodes = step(
            nodes,
            edge_lookup,
            *carried_cols,
            F.expr(f"sum(share * {step_cols[-1]}) AS step_{k}"),
        )
        step_cols.append(f"step_{k}")
    return nodes.select("src", "visits", F.array(*step_cols).alias("steps"))


def _solve_step_weights(steps: DataFrame, damping: float) -> list[float]:
    """Solve for the least-squares step weights using the Gram matrix of the steps.

    Falls back to unit weights (fixed-point iteration, which always converges) if the solution is predicted to
    converge more slowly.
    """
    scale_sql = "greatest(1, aggregate(steps, visits, (total, step) -> total + step))"
    inner_products = (
        steps.selectExpr("steps", f"{scale_sql} AS size")
        .selectExpr(
            "posexplode(flatten(transform(steps, a -> transform(steps, b -> a * b / size)))) AS (cell, part)"
        )
        .groupBy("cell")
        .sum("part")
    )
    gram = np.array([total for _, total in sorted(inner_products.collect())]).reshape(
        _STEPS_PER_PASS + 1, -1
    )
    identity = np.eye(_STEPS_PER_PASS + 1)
    diff_matrix = np.diff(identity)
    weights = np.linalg.lstsq(
        diff_matrix.T @ gram @ diff_matrix, -diff_matrix.T @ gram[0], rcond=1e-14
    )[0]
    residual_coeffs = identity[0] + diff_matrix @ weights
    stalled = (
        residual_coeffs @ gram @ residual_coeffs > damping**_STEPS_PER_PASS * gram[0, 0]
    )
    return [1.0] * _STEPS_PER_PASS if stalled else weights.tolist()


def _apply_step_weights(steps: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Update the visits and residual. Each weighted step k added to visits is replaced by step k + 1 in the residual."""
    update_sql = " + ".join(
        f"{weight}d * steps[{k}]" for k, weight in enumerate(weights)
    )
    propagated_sql = " + ".join(
        f"{weight}d * steps[{k + 1}]" for k, weight in enumerate(weights)
    )
    return steps.selectExpr(
        "src",
        f"visits + {update_sql} AS visits",
        f"steps[0] - ({update_sql}) + {propagated_sql} AS residual",
    )
