"""Community detection on the domain graph using the Louvain method (Blondel et al., 2008).

With plain label propagation, one hub domain's label can spread to the whole graph. Maximising modularity
avoids this, because a community is scored only on its edges in excess of those expected by chance.

A node's *strength* is its weighted degree and its *loop* is its self-loop weight. A community's
*volume* is the total strength of its members.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.graph.domain_graph import DomainGraph, Send, routes
from hrefinery.operators.joins import Lookup, join_lookup, prepare_lookup
from hrefinery.workspace import materialize, run_with_metrics


def detect_communities(graph: DomainGraph, min_gain: float = 0.015) -> DataFrame:
    """Return ``(domain, community, community_size, cohesion)``, ignoring edge direction. The result is deterministic.

    Each community is named after its highest-degree domain. ``cohesion`` is the fraction of its members' edges
    that are internal. Nodes move between communities while a sweep's relative modularity gain exceeds
    ``min_gain``; each community is then collapsed into a single node and the process repeats.
    """
    total_weight = 2 * graph.edge_count
    edges, edge_count = _aggregate_edge_weights(
        graph.edges.union(graph.reversed_edges).selectExpr("*", "1L AS weight")
    )
    members = graph.nodes.selectExpr(
        "domain", "in_degree + out_degree AS degree", "node"
    )
    previous_modularity = 0.0
    while edge_count:
        labels, modularity = _move_nodes(edges, edge_count, total_weight, min_gain)
        members = _relabel_nodes(members, "node", labels)
        edges, edge_count = _aggregate_edge_weights(
            _relabel_nodes(_relabel_nodes(edges, "sender", labels), "receiver", labels)
        )
        if modularity <= previous_modularity * (1 + min_gain):
            break
        previous_modularity = modularity
    cohesion = F.expr("sum(if(sender = receiver, weight, 0)) / sum(weight) AS cohesion")
    community_stats = (
        members.groupBy("node")
        .agg(
            F.expr("min(struct(-degree, domain)).domain AS community"),
            F.count("*").alias("community_size"),
        )
        .join(edges.groupBy(F.col("sender").alias("node")).agg(cohesion), "node")
    )
    return join_lookup(members, community_stats, ["node"]).drop("node", "degree")


def _aggregate_edge_weights(edges: DataFrame) -> tuple[DataFrame, int]:
    weighted_edges = edges.groupBy("sender", "receiver").agg(
        F.sum("weight").alias("weight")
    )
    materialized_edges, metrics = run_with_metrics(
        materialize, weighted_edges, count=F.count("*")
    )
    return materialized_edges, metrics["count"]


def _relabel_nodes(df: DataFrame, node_col: str, labels: Lookup) -> DataFrame:
    joined = join_lookup(df, labels.renamed(node=node_col), [node_col], "inner")
    return joined.drop(node_col).withColumnRenamed("community", node_col)


def _move_nodes(
    edges: DataFrame, edge_count: int, total_weight: int, min_gain: float
) -> tuple[Lookup, float]:
    """Run local moving from singleton communities and return the best ``(node, community)`` lookup and modularity."""
    nodes = materialize(
        edges.groupBy(F.col("sender").alias("node")).agg(
            F.expr("sum(weight) AS strength"),
            F.expr("sum(if(sender = receiver, weight, 0)) AS loop"),
        )
    )
    strengths = nodes.selectExpr("node AS receiver", "strength")
    modularity = F.expr(
        f"(sum(inside) - double(sum(by_chance)) / {total_weight}) / {total_weight}"
    )
    state = best_state = nodes.selectExpr("*", "node AS community")
    best_modularity = -1.0
    with routes(
        join_lookup(edges.filter("sender != receiver"), strengths, ["receiver"]),
        edge_count,
    ) as send_messages:
        for iteration in count():
            next_state = _run_sweep(state, send_messages, total_weight, iteration)
            next_state, metrics = run_with_metrics(
                materialize,
                next_state,
                modularity=modularity,
                restless=F.bool_or("restless"),
            )
            gain = metrics["modularity"] - best_modularity
            if gain > 0:
                best_state, best_modularity = state, metrics["modularity"]
            if gain <= min_gain * abs(best_modularity) or not metrics["restless"]:
                return (
                    prepare_lookup(best_state.select("node", "community")),
                    best_modularity,
                )
            state = next_state.select(*state.columns)


def _run_sweep(
    state: DataFrame, send_messages: Send, total_weight: int, iteration: int
) -> DataFrame:
    """Move nodes synchronously to their best neighbouring community and record their pre-move modularity terms.

    Synchronous updates can make two nodes swap communities indefinitely. To avoid this, a singleton only joins a
    higher-volume community (ties broken by ID), and a pseudo-random quarter of the other nodes skips each sweep.
    """
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    state_with_volume = join_lookup(state, volumes, ["community"])
    # One row per node and candidate community. ``loop`` is non-null only for the node's current community.
    candidates = (
        send_messages(state_with_volume.select("node", "community", "volume"))
        .unionByName(state_with_volume, allowMissingColumns=True)
        .groupBy("node", "strength", "community", "volume")
        .agg(F.expr("nvl(sum(weight), 0) AS weight"), F.expr("max(loop) AS loop"))
    )
    gain = f"weight - strength / {total_weight} * (volume - nvl2(loop, strength, 0))"
    best_candidates = candidates.groupBy("node", "strength").agg(
        F.expr(f"max(struct({gain}, loop IS NOT NULL, volume, community)) AS best"),
        F.expr("max(nvl2(loop, struct(volume, community, loop, weight), NULL)) AS own"),
    )
    target_is_larger = "(best.volume, best.community) > (own.volume, own.community)"
    can_move = f"if(own.volume = strength, {target_is_larger}, hash(node, {iteration}) & 3 != 0)"
    return best_candidates.selectExpr(
        "node",
        "strength",
        "own.loop",
        f"if({can_move}, best.community, own.community) AS community",
        "best.community != own.community AS restless",
        "own.weight + own.loop AS inside",
        "CAST(strength AS decimal(17)) * own.volume AS by_chance",
    )
