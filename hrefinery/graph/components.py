"""Connected and strongly connected components. Both run to convergence, with no iteration limit."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.graph.domain_graph import DomainGraph, routes
from hrefinery.operators.joins import lookup_from_row_count, join_lookup, prepare_lookup
from hrefinery.workspace import materialize_and_count, materialize, run_with_metrics

_MIN_CHANGES_PER_NODE = 0.02
_MIN_DEAD_ENDS_PER_EDGE = 0.1
# The fixed overhead of a step is about the cost of processing this many rows, so a smaller saving does not justify one.
_MIN_ROWS_PER_STEP = 5_000


def connected_components(graph: DomainGraph) -> DataFrame:
    """Return weakly connected components as ``(domain, component, component_size)``, named by their minimum domain."""
    return _assign_component_names(
        graph, compute_component_labels(graph.edges, graph.edge_count)
    ).drop("in_core")


def compute_component_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(node, label)``, labelling each endpoint of ``(sender, receiver)`` with the minimum id in its component.

    When a node's label decreases, the new label is sent to its neighbours and to the node that was its previous label.
    """
    undirected_edges = edges.selectExpr(
        "stack(2, sender, receiver, receiver, sender) AS (sender, receiver)"
    )
    state, metrics = _aggregate_min_labels(_initial_label_messages(undirected_edges))
    with routes(undirected_edges, 2 * edge_count) as send:
        while metrics["changes"]:
            changed = state.filter("label < former")
            messages = send(changed.drop("former")).unionByName(
                changed.selectExpr("former AS node", "label")
            )
            state, metrics = _run_propagation_step(state, metrics["nodes"], messages)
    return state.drop("former")


def strong_components(graph: DomainGraph) -> DataFrame:
    """Return strongly connected components (SCCs) as ``(domain, component, component_size, in_core)``.

    The core is the largest SCC. Each pass finds every node's minimum ancestor and minimum descendant.
    If they are equal, the node belongs to that ancestor's SCC. An edge whose endpoints differ in either
    value cannot be inside an SCC and is dropped, so the remaining graph decomposes quickly.
    """
    resolved_labels = [graph.nodes.selectExpr("node", "node AS label").limit(0)]
    edges, edge_count = _trim_dead_ends(graph.edges, graph.edge_count)
    while edge_count:
        min_labels = prepare_lookup(
            _find_min_ancestor_and_descendant(edges, edge_count)
        )
        resolved_labels.append(
            min_labels.rows.filter("ancestor = descendant").select("node", "ancestor")
        )
        unresolved_edges = join_lookup(
            edges, min_labels.renamed(node="sender"), ["sender"]
        ).filter("ancestor != descendant")
        join_keys = ["receiver", "ancestor", "descendant"]
        candidate_edges = join_lookup(
            unresolved_edges,
            min_labels.renamed(node="receiver"),
            join_keys,
            "left_semi",
        )
        edges, edge_count = _trim_dead_ends(
            *materialize_and_count(candidate_edges.select("sender", "receiver"))
        )
    return _assign_component_names(graph, reduce(DataFrame.union, resolved_labels))


def find_pivot_components(
    edges: DataFrame, edge_count: int, pivots: DataFrame
) -> DataFrame:
    """Return ``(node, layers)`` with the layers in which each node is confirmed to be in the pivot's SCC.

    ``layers`` is a bitmask with one bit per graph over the same nodes. ``edges`` is ``(sender, receiver, layers)`` and
    ``pivots`` is ``(node, layers)``, with one node per layer or several known to be mutually reachable in that layer.
    All layers are searched together using a single copy of the edges.

    This is a preprocessing step for :func:`strong_components`, which can treat these nodes as one contracted node.
    The search stops on diminishing returns and leaves distant members to that function, which is faster on long paths.
    """
    candidates = pivots.selectExpr(
        "explode(array(node, node + 1)) AS node", "layers AS reached", "0L AS former"
    )
    agg_exprs = F.bit_or("reached").alias("reached"), F.bit_or("former").alias("former")
    metric_exprs = {
        "changes": F.expr("count_if(reached != former)"),
        "nodes": F.count("*"),
    }
    with routes(add_reversed_edges(edges), 2 * edge_count) as send:
        for _ in range(1 + edge_count.bit_length()):
            state, metrics = run_with_metrics(
                materialize, candidates.groupBy("node").agg(*agg_exprs), **metric_exprs
            )
            if metrics["changes"] <= _MIN_CHANGES_PER_NODE * metrics["nodes"]:
                break
            changed = state.filter("reached != former").selectExpr(
                "node", "reached ^ former AS fresh"
            )
            messages = (
                send(changed)
                .selectExpr("node", "fresh & layers AS reached", "0L AS former")
                .filter("reached != 0")
            )
            candidates = state.selectExpr(
                "node", "reached", "reached AS former"
            ).unionByName(messages)
    bidirectional_layers = F.expr("if(count(*) = 2, bit_and(reached), 0) AS layers")
    return (
        state.groupBy(F.expr("node & -2 AS node"))
        .agg(bidirectional_layers)
        .filter("layers != 0")
    )


def add_reversed_edges(edges: DataFrame) -> DataFrame:
    """Add a reversed copy of the edges on odd node ids, so that one traversal covers both directions."""
    stack_expr = (
        "stack(2, sender, receiver, receiver + 1, sender + 1) AS (sender, receiver)"
    )
    return edges.selectExpr(stack_expr, *edges.drop("sender", "receiver").columns)


def _trim_dead_ends(edges: DataFrame, edge_count: int) -> tuple[DataFrame, int]:
    """Return the edges between nodes that have both incoming and outgoing edges, and their count.

    Trimming creates new dead ends, so it repeats until a pass removes too few edges to justify another.
    """
    while edge_count:
        transit_nodes = prepare_lookup(
            edges.selectExpr("stack(2, sender, true, receiver, false) AS (node, sends)")
            .groupBy("node")
            .agg(F.expr("any(sends) AND any(NOT sends) AS passable"))
            .filter("passable")
            .select("node")
        )
        for endpoint in ("sender", "receiver"):
            edges = join_lookup(
                edges, transit_nodes.renamed(node=endpoint), [endpoint], "left_semi"
            )
        previous_count = edge_count
        edges, edge_count = materialize_and_count(edges)
        if previous_count - edge_count < max(
            _MIN_DEAD_ENDS_PER_EDGE * previous_count, _MIN_ROWS_PER_STEP
        ):
            break
    return edges, edge_count


def _find_min_ancestor_and_descendant(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return each node's minimum ancestor and descendant ids as ``(node, ancestor, descendant)``."""
    return (
        _propagate_ancestor_labels(add_reversed_edges(edges), 2 * edge_count)
        .groupBy(F.expr("node & -2 AS node"))
        .agg(
            F.expr("min(label) FILTER (WHERE node & 1 = 0) AS ancestor"),
            F.expr("min(label) FILTER (WHERE node & 1 = 1) - 1 AS descendant"),
        )
    )


def _propagate_ancestor_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return a few ``(node, label)`` rows per node, whose minimum is the lowest id among the node and its ancestors.

    Most labels converge in a few steps, while the rest may need many more. Once rewriting unchanged labels has cost
    as much as repartitioning the edges, they are snapshotted and dropped from the state. Each edge stores its
    receiver's label as ``former`` and only propagates lower ones, so iteration continues with just the changing nodes.
    """
    state, metrics = _aggregate_min_labels(_initial_label_messages(edges))
    edges = edges.withColumn("former", F.col("receiver"))
    label_snapshots = []
    while True:
        unchanged_count = 0
        with routes(edges, edge_count) as send:
            while (
                metrics["changes"]
                and unchanged_count <= edge_count + _MIN_ROWS_PER_STEP
            ):
                messages = send(state.filter("label < former").drop("former")).filter(
                    "label < former"
                )
                state, metrics = _run_propagation_step(
                    state, metrics["nodes"], messages
                )
                if metrics["nodes"] > 8 * metrics["changes"]:
                    unchanged_count += metrics["nodes"] - metrics["changes"]
        label_snapshots.append(state.drop("former"))
        if not metrics["changes"]:
            return reduce(DataFrame.union, label_snapshots)
        edges, edge_count = materialize_and_count(
            _add_shortcut_edges(edges, label_snapshots[-1], metrics["nodes"])
        )
        state = state.filter("label < former")
        metrics = metrics | {"nodes": metrics["changes"]}


def _add_shortcut_edges(
    edges: DataFrame, labels: DataFrame, node_count: int
) -> DataFrame:
    """Store receiver labels on the edges as ``former`` and add a shortcut edge from each label to its nodes."""
    receiver_labels = labels.filter("label < node").withColumnRenamed(
        "node", "receiver"
    )
    return (
        join_lookup(
            edges, lookup_from_row_count(receiver_labels, node_count), ["receiver"]
        )
        .selectExpr("sender", "receiver", "least(former, label) AS former")
        .union(receiver_labels.select("label", "receiver", "label"))
    )


def _initial_label_messages(edges: DataFrame) -> DataFrame:
    messages = edges.selectExpr(
        "stack(2, receiver, least(sender, receiver), sender, sender) AS (node, label)"
    )
    return messages.selectExpr("*", "node AS former")


def _aggregate_min_labels(candidates: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized state ``(node, label, former)`` and its ``nodes`` and ``changes`` counts."""
    min_labels = candidates.groupBy("node").agg(
        F.min("label").alias("label"), F.min("former").alias("former")
    )
    return run_with_metrics(
        materialize,
        min_labels,
        changes=F.expr("count_if(label < former)"),
        nodes=F.count("*"),
    )


def _run_propagation_step(
    state: DataFrame, node_count: int, messages: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Update labels from ``messages`` and apply pointer jumping, so that long chains converge in few steps."""
    candidates = state.selectExpr("node", "label", "label AS former")
    for updates in (messages, _jump_pointers(state, node_count)):
        candidates = candidates.unionByName(updates, allowMissingColumns=True)
    return _aggregate_min_labels(candidates)


def _jump_pointers(state: DataFrame, node_count: int) -> DataFrame:
    """Look up the label of each node's label. Most nodes soon share one label, so the join must handle key skew."""
    parent_labels = state.filter("label < node").selectExpr(
        "node AS label", "label AS better"
    )
    joined = join_lookup(
        state, lookup_from_row_count(parent_labels, node_count), ["label"], "inner"
    )
    return joined.selectExpr("node", "better AS label")


def _assign_component_names(graph: DomainGraph, labels: DataFrame) -> DataFrame:
    """Convert labels to component names and sizes. An unlabelled node becomes a singleton component."""
    members = graph.nodes.join(labels, "node", "left").selectExpr(
        "domain", "nvl(label, node) AS label"
    )
    components = prepare_lookup(
        members.groupBy("label").agg(
            F.min("domain").alias("component"), F.count("*").alias("component_size")
        ),
        core=F.expr("min(struct(-component_size, component)).component"),
    )
    domain_components = join_lookup(members, components, ["label"], "inner").drop(
        "label"
    )
    return domain_components.withColumn(
        "in_core", F.col("component") == F.lit(components.figures["core"])
    )
