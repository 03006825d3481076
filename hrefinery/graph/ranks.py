"""PageRank, and HITS hub and authority scores."""

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.graph.domain_graph import DomainGraph, routes
from hrefinery.operators.joins import join_lookup
from hrefinery.workspace import checkpoint, materialize, run_with_metrics

_STEPS_PER_CYCLE = 8


def pagerank(
    graph: DomainGraph,
    damping: float = 0.85,
    tolerance: float = 0.001,
    discounts: DataFrame | None = None,
) -> DataFrame:
    """Return ``(domain, pagerank)``, with every value guaranteed to be within ``tolerance`` of the exact one.

    Dangling nodes (no outgoing edges) distribute their rank uniformly, which only rescales the result. PageRank
    is therefore the normalised solution of ``x = 1 + A x``, where ``A`` is the damped transition matrix. If
    the residual ``1 + A x - x`` lies between ``low`` and ``high`` everywhere, each value is between
    ``1 - high`` and ``1 - low`` times the exact one. This bound is the convergence criterion.

    Each step adds the residual to ``x`` and propagates it. Closed link rings slow convergence, so each
    cycle of steps ends with an extrapolation, which saves about 40% of the steps.

    ``discounts`` is ``(domain, discount)``: the fraction, from 0 to 1, of a domain's outgoing rank that is
    distributed uniformly instead of along its links.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    senders = graph.nodes.filter("out_degree > 0")
    edge_weight = damping / F.col("out_degree")
    if discounts is not None:
        senders = senders.join(discounts, "domain", "left")
        edge_weight = edge_weight * F.expr("1 - nvl(discount, 0)")
    sender_weights = senders.select(
        F.col("node").alias("sender"), edge_weight.alias("share")
    )
    residual_sum = F.expr("sum(residual * share) AS residual")
    bound_exprs = {
        "low": F.expr("least(min(residual), 0)"),
        "high": F.expr("greatest(max(residual), 0)"),
    }
    state = graph.nodes.selectExpr("node", "0D AS x", "1D AS residual")
    residuals = [state.drop("x")]
    with routes(
        join_lookup(graph.edges, sender_weights, ["sender"], "inner"), graph.edge_count
    ) as send:
        while True:
            residual, bounds = run_with_metrics(
                checkpoint,
                send(residuals[-1]).groupBy("node").agg(residual_sum),
                **bound_exprs,
            )
            if bounds["high"] - bounds["low"] <= tolerance * (1 - bounds["high"]):
                break
            residuals.append(residual)
            if len(residuals) > _STEPS_PER_CYCLE:
                state = _extrapolate(state.drop("residual"), residuals)
                residuals = [state.drop("x")]
    totals = (
        reduce(DataFrame.union, residuals, state.drop("residual"))
        .groupBy("node")
        .agg(F.sum("x").alias("score"))
    )
    return graph.with_domains(_normalise_scores(totals)).withColumnRenamed(
        "score", "pagerank"
    )


def _extrapolate(initial_state: DataFrame, residuals: list[DataFrame]) -> DataFrame:
    """Return a new state that combines a cycle's iterates to minimise the residual (reduced rank extrapolation).

    Falls back to the last iterate unless the combination has a lower L1 residual, which guarantees convergence.
    """
    steps = range(len(residuals))
    indexed_residuals = [
        residual.withColumn("step", F.lit(step))
        for step, residual in enumerate(residuals)
    ]
    pivoted_residuals = (
        reduce(
            DataFrame.union,
            indexed_residuals,
            initial_state.selectExpr("node", "x AS value", "-1 AS step"),
        )
        .groupBy("node")
        .agg(
            F.expr("sum(if(step = -1, value, 0)) AS x"),
            *(F.expr(f"sum(if(step = {step}, value, 0)) AS r{step}") for step in steps),
        )
    )
    dot_products = {
        f"{i},{j}": F.expr(f"sum(r{i} * r{j})")
        for i, j in combinations_with_replacement(steps, 2)
    }
    history, metrics = run_with_metrics(materialize, pivoted_residuals, **dot_products)
    weights = _solve_extrapolation_weights(
        np.array([[metrics[f"{min(i, j)},{max(i, j)}"] for j in steps] for i in steps])
    )
    if not history.selectExpr(
        f"sum(abs({_weighted_sum_sql(weights)})) < sum(abs(r{steps[-1]}))"
    ).first()[0]:
        weights = np.eye(len(steps))[-1]
    return history.selectExpr(
        "node",
        f"x + {_weighted_sum_sql(1 - weights.cumsum())} AS x",
        f"{_weighted_sum_sql(weights)} AS residual",
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that give the minimum-norm combination of vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-12 * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * r{step}" for step, weight in enumerate(weights.tolist())
    )


def hubs_and_authorities(graph: DomainGraph, iterations: int = 10) -> DataFrame:
    """Return ``(domain, hub, authority)`` after a fixed number of HITS iterations, starting from uniform hub scores.

    A domain's authority score is the sum of its referrers' hub scores, and its hub score is the sum of the
    authority scores of the domains it links to. Each score column is normalised to sum to 1.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    score_sum = F.sum("score").alias("score")
    hubs = graph.nodes.selectExpr("node", "1D AS score")
    with routes(graph.edges, graph.edge_count) as send_forward, routes(
        graph.reversed_edges, graph.edge_count
    ) as send_backward:
        for _ in range(iterations):
            authorities = send_forward(hubs).groupBy("node").agg(score_sum)
            hubs = _normalise_scores(
                send_backward(authorities).groupBy("node").agg(score_sum)
            )
        authorities = _normalise_scores(authorities)
    scores = hubs.toDF("node", "hub").join(
        authorities.toDF("node", "authority"), "node", "full"
    )
    return graph.with_domains(scores).fillna(0.0)


def _normalise_scores(scores: DataFrame) -> DataFrame:
    checkpointed, metrics = run_with_metrics(checkpoint, scores, total=F.sum("score"))
    return checkpointed.withColumn("score", F.col("score") / F.lit(metrics["total"]))
