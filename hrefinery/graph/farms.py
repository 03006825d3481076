"""Link farm signals, combined into a score that rankings can use to discount a domain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrefinery.graph.components import (
    find_pivot_components,
    add_reversed_edges,
    strong_components,
)
from hrefinery.graph.domain_graph import DomainGraph
from hrefinery.graph.similarity import LinkLists
from hrefinery.operators.domains import filter_cross_domain_links
from hrefinery.operators.joins import (
    Lookup,
    lookup_from_row_count,
    join_lookup,
    prepare_lookup,
)
from hrefinery.workspace import materialize_and_count, materialize

# The score that each signal produces on its own at full strength.
SIGNAL_WEIGHTS = {"ring": 0.7, "copied_list": 0.6, "exchange": 0.5, "burst": 0.5}

# Signal strength for a link list that is a near-duplicate, but not an exact copy, of another.
_NEAR_DUPLICATE_STRENGTH = 0.8
# Additive smoothing: ratios assume this many extra ordinary links, so that a couple of links is only weak evidence.
_SMOOTHING_COUNT = 3
# Maximum referrers per domain in the first ring searches. After these the limit doubles, and the
# last search includes every domain.
_INITIAL_REFERRER_LIMITS = (3, 8)
_NO_LIMIT = 2**31 - 1
# Within the core, a cycle above this ratio is treated as a core fragment. The signal decays beyond a typical ring size.
_MAX_RING_TO_CORE_RATIO = 0.25
_FULL_RING_SIZE = 100
_BURST_DAYS = 7
_CONTRACTED_NODE = "folded"
# The number of layers searched for a core first, and the fraction of nodes that core must exceed to seed the others.
_SPARSE_LAYERS = 4
_MIN_CORE_FRACTION = 0.1
_PIVOT_CANDIDATE_COUNT = 64
_PIVOT_TRIAL_STEPS = 3


def score_link_farms(links: DataFrame) -> DataFrame:
    """Return four signals from 0 to 1, their combined ``farm_score`` and the ``main_sign`` for each domain on an edge.

    ``ring``: the domain is in a cycle, other than the web's core, whose incoming links mostly come from its members.
    ``copied_list``: other domains link to the same, or nearly the same, set of domains.
    ``exchange``: the fraction of its neighbours with which it has reciprocal links.
    ``burst``: the fraction of its referrers that added their link within one seven-day window.

    The signals are treated as independent (noisy-OR): the score is 1 minus the product of ``1 - weight * signal``.
    """
    pairs = materialize(_pairs(links))
    domain_stats = materialize(_compute_neighbour_stats(pairs))
    signals = _score_rings(pairs)
    for signal in (
        _score_copied_lists(pairs),
        _score_link_exchanges(domain_stats),
        _score_link_bursts(pairs, domain_stats),
    ):
        signals = signals.join(signal, "domain", "left")
    weighted_signals = {
        name: f"{weight}D * {name}" for name, weight in SIGNAL_WEIGHTS.items()
    }
    complement_product = " * ".join(
        f"(1 - {strength})" for strength in weighted_signals.values()
    )
    signal_structs = ", ".join(
        f"struct({strength} AS strength, '{name}' AS sign)"
        for name, strength in weighted_signals.items()
    )
    return (
        signals.fillna(0.0)
        .selectExpr("*", f"1 - {complement_product} AS farm_score")
        .selectExpr(
            "*",
            f"if(farm_score > 0, greatest({signal_structs}).sign, NULL) AS main_sign",
        )
    )


def score_new_domains(known_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Run :func:`score_link_farms` on the union of both tables and return the domains found only in ``new_links``."""
    scores = score_link_farms(known_links.unionByName(new_links))
    known_domains = known_links.selectExpr(
        "explode(array(source_domain, target_domain)) AS domain"
    ).distinct()
    return scores.join(known_domains, "domain", "left_anti")


def _pairs(links: DataFrame) -> DataFrame:
    """Return distinct cross-domain pairs as ``(source_domain, target_domain, first_seen, mutual)``.

    A single shuffle both deduplicates links and matches reciprocal ones.
    """
    endpoint_cols = "source_domain", "target_domain"
    stack_expr = "stack(2, a, b, up, seen_up, b, a, down, seen_down) AS (source_domain, target_domain, found, first_seen)"
    return (
        filter_cross_domain_links(links)
        .groupBy(
            F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
        )
        .agg(
            F.expr("any(source_domain < target_domain) AS up"),
            F.expr("any(source_domain > target_domain) AS down"),
            F.expr(
                "min(if(source_domain < target_domain, crawl_date, NULL)) AS seen_up"
            ),
            F.expr(
                "min(if(source_domain > target_domain, crawl_date, NULL)) AS seen_down"
            ),
        )
        .selectExpr(stack_expr, "up AND down AS mutual")
        .filter("found")
        .drop("found")
    )


def _compute_neighbour_stats(pairs: DataFrame) -> DataFrame:
    """Return each domain's ``neighbours``, ``referrers`` and reciprocal ``partners`` counts, and ``first_visit``."""
    stack_expr = "stack(2, source_domain, false, first_seen, target_domain, true, NULL) AS (domain, is_target, visit)"
    return (
        pairs.selectExpr(stack_expr, "mutual")
        .groupBy("domain")
        .agg(
            F.expr("count_if(is_target OR NOT mutual) AS neighbours"),
            F.expr("count_if(is_target) AS referrers"),
            F.expr("count_if(is_target AND mutual) AS partners"),
            F.min("visit").alias("first_visit"),
        )
    )


def _score_rings(pairs: DataFrame) -> DataFrame:
    """Score domains by the fraction of their cycle's incoming links that are internal, discounting very short cycles.

    A ring with links from and to the core is part of the core's SCC. Cycles are therefore also searched in subgraphs of
    domains with few referrers, where the core disconnects but such a ring does not. Each limit is a layer of one graph.
    A ring member may have more referrers than the core's own domains, so the layer with limit 1 includes all links from
    and to domains with a single referrer, regardless of the other endpoint's in-degree.

    Most layers contain most of the core, so it is first contracted to one node per layer and only the links outside it
    are replicated per layer. A link is also excluded from layers in which either endpoint is a dead end.
    """
    graph = DomainGraph.from_pairs(pairs)
    limits = _get_referrer_limits(graph)
    transit_nodes = graph.nodes.filter("in_degree > 0 AND out_degree > 0")
    edges = materialize(_with_layers(graph.edges, transit_nodes, limits))
    nodes, node_count = materialize_and_count(
        transit_nodes.join(_find_active_layers(edges), "node")
    )
    nodes = materialize(
        nodes.join(
            _compute_core_membership(edges, nodes, node_count, len(limits)),
            "node",
            "left",
        )
    )
    node_masks = lookup_from_row_count(
        nodes.select("node", "node_folds", "open"), node_count
    )
    for endpoint in ("sender", "receiver"):
        edges = join_lookup(
            edges,
            node_masks.renamed(node=endpoint, node_folds=f"{endpoint}_folds"),
            [endpoint],
            "inner",
        )
        edges = edges.withColumn("layers", F.expr("layers & open")).drop("open")
    layered_edges = materialize(
        _explode_layers(edges, "layers", range(len(limits)))
        .groupBy(
            "layer",
            _null_if_contracted("sender").alias("sender"),
            _null_if_contracted("receiver").alias("receiver"),
        )
        .count()
        .select(
            _layer_node_key(F.col("sender")).alias("source_domain"),
            _layer_node_key(F.col("receiver")).alias("target_domain"),
            "count",
        )
    )
    cycles = strong_components(
        DomainGraph.from_pairs(filter_cross_domain_links(layered_edges))
    ).filter("component_size > 1")
    members = prepare_lookup(cycles.selectExpr("domain AS name", "component"))
    member_out_edges = _filter_cycle_members(
        layered_edges, members, F.col("source_domain")
    ).withColumnRenamed("component", "origin")
    internal_edges = _filter_cycle_members(
        member_out_edges, members, F.col("target_domain")
    ).filter("component = origin")

    layered_nodes = _explode_layers(nodes, "open", range(len(limits)))
    cycle_nodes = _filter_cycle_members(
        layered_nodes, members, _layer_node_key(_null_if_contracted("node"))
    )
    agg_exprs = F.count("*").alias("size"), F.sum("in_degree").alias("incoming")
    component_stats = prepare_lookup(
        cycle_nodes.groupBy("component").agg(*agg_exprs).filter("size > 1"),
        largest=F.max("size"),
    )
    core_size = component_stats.figures["largest"] or 0
    is_outside_core = F.col("component").startswith(f"{len(limits) - 1} ") & (
        F.col("size") < core_size
    )
    rings = (
        component_stats.rows.filter(
            is_outside_core | (F.col("size") <= _MAX_RING_TO_CORE_RATIO * core_size)
        )
        .join(
            internal_edges.groupBy("component").agg(F.sum("count").alias("count")),
            "component",
        )
        .selectExpr(
            "component",
            f"(1 - 1 / size) * count / incoming * least(1, {_FULL_RING_SIZE} / size) AS ring",
        )
    )
    default_scores = graph.nodes.selectExpr("domain", "0D AS ring")
    member_scores = join_lookup(cycle_nodes, rings, ["component"], "inner").select(
        "domain", "ring"
    )
    return (
        default_scores.unionByName(member_scores)
        .groupBy("domain")
        .agg(F.max("ring").alias("ring"))
    )


def _get_referrer_limits(graph: DomainGraph) -> list[int]:
    bit_lengths = (
        graph.nodes.filter("in_degree > 0")
        .selectExpr("collect_set(length(bin(in_degree - 1)))")
        .first()[0]
    )
    powers_of_two = sorted(
        2**bits for bits in bit_lengths if 2**bits > _INITIAL_REFERRER_LIMITS[-1]
    )
    return [1, *_INITIAL_REFERRER_LIMITS, *powers_of_two[:-1], _NO_LIMIT]


def _with_layers(edges: DataFrame, nodes: DataFrame, limits: list[int]) -> DataFrame:
    """Return the edges between ``nodes``, with a ``layers`` bitmask of the referrer limits that each edge satisfies."""
    in_degrees = prepare_lookup(nodes.select("node", "in_degree"))
    for endpoint in ("sender", "receiver"):
        edges = join_lookup(
            edges,
            in_degrees.renamed(node=endpoint, in_degree=f"to_{endpoint}"),
            [endpoint],
            "inner",
        )
    bit_exprs = (
        f"if({'least' if limit == 1 else 'greatest'}(to_sender, to_receiver) <= {limit}, {1 << layer}L, 0L)"
        for layer, limit in enumerate(limits)
    )
    return edges.selectExpr("sender", "receiver", f"{' | '.join(bit_exprs)} AS layers")


def _find_active_layers(edges: DataFrame) -> DataFrame:
    """Return ``(node, open)``, with a bitmask of the layers in which the node has both incoming and outgoing edges."""
    return (
        edges.selectExpr(
            "stack(2, sender, layers, 0L, receiver, 0L, layers) AS (node, outgoing, incoming)"
        )
        .groupBy("node")
        .agg(F.expr("bit_or(outgoing) & bit_or(incoming) AS open"))
    )


def _explode_layers(df: DataFrame, mask_col: str, layers: range) -> DataFrame:
    """Explode each row into one row per ``layer`` whose bit is set in ``mask_col``."""
    return df.withColumn("layer", F.explode(F.lit(list(layers)))).filter(
        f"getbit({mask_col}, layer) = 1"
    )


def _compute_core_membership(
    edges: DataFrame, nodes: DataFrame, node_count: int, layer_count: int
) -> DataFrame:
    """Return ``(node, node_folds)``, with a bitmask of the layers in which the node is confirmed to be in the core.

    A higher limit only adds edges, so the core of the last sparse layer stays strongly connected in all denser ones.
    Seeding the search with that whole core traverses most of their edges once, rather than at a different step per
    layer. The choice of pivots does not affect the result, only how much work is left for cycle detection.
    """
    sparse_edges, sparse_count = materialize_and_count(
        edges.filter(f"layers & {2**_SPARSE_LAYERS - 1} != 0")
    )
    core_nodes = materialize(
        find_pivot_components(
            sparse_edges,
            sparse_count,
            _select_pivots_by_reach(sparse_edges, nodes, range(_SPARSE_LAYERS)),
        )
    )
    if dense_mask := 2**layer_count - 2**_SPARSE_LAYERS:
        pivots = core_nodes.filter(
            f"getbit(layers, {_SPARSE_LAYERS - 1}) = 1"
        ).selectExpr("node", f"{dense_mask}L AS layers")
        if pivots.count() <= _MIN_CORE_FRACTION * node_count:
            pivots = _select_pivots_by_degree(nodes, range(_SPARSE_LAYERS, layer_count))
        core_nodes = core_nodes.union(
            find_pivot_components(edges, edges.count(), pivots)
        )
    return core_nodes.groupBy("node").agg(F.bit_or("layers").alias("node_folds"))


def _select_pivots_by_reach(
    edges: DataFrame, nodes: DataFrame, layers: range
) -> DataFrame:
    """Select a pivot per sparse layer: the sampled node with the greatest reach in both directions after a few steps.

    Degree is misleading here, since most of a node's neighbours are outside the layer. Ids are in random order, so
    the lowest ids form a random sample.
    """
    frontier = (
        _explode_layers(nodes, "open", layers)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("layer").orderBy("node"))
        )
        .filter(F.col("place") <= _PIVOT_CANDIDATE_COUNT)
        .selectExpr("layer", "node", "explode(array(node, node + 1)) AS sender")
    )
    for _ in range(_PIVOT_TRIAL_STEPS):
        frontier_edges = join_lookup(
            add_reversed_edges(edges), frontier, ["sender"], "inner"
        ).filter("getbit(layers, layer) = 1")
        frontier = frontier_edges.selectExpr(
            "layer", "node", "receiver AS sender"
        ).distinct()
    reach_score = F.expr(
        "least(count_if(sender & 1 = 0), count_if(sender & 1 = 1)) AS merit"
    )
    return _select_top_pivots(frontier.groupBy("layer", "node").agg(reach_score))


def _select_pivots_by_degree(nodes: DataFrame, layers: range) -> DataFrame:
    return _select_top_pivots(
        _explode_layers(nodes, "open", layers).withColumn(
            "merit", F.expr("double(in_degree) * out_degree")
        )
    )


def _select_top_pivots(candidates: DataFrame) -> DataFrame:
    pivots = candidates.groupBy("layer").agg(F.expr("max_by(node, merit) AS node"))
    return pivots.selectExpr("node", "shiftleft(1L, layer) AS layers")


def _null_if_contracted(node_col: str) -> Column:
    return F.expr(f"if(getbit({node_col}_folds, layer) = 1, NULL, {node_col})")


def _layer_node_key(node: Column) -> Column:
    """Build a composite key from the layer and node id. Contracted nodes, passed as null, share one key per layer."""
    return F.concat_ws(
        " ",
        F.col("layer").cast("string"),
        F.coalesce(node.cast("string"), F.lit(_CONTRACTED_NODE)),
    )


def _filter_cycle_members(
    df: DataFrame, members: Lookup, node_key: Column
) -> DataFrame:
    """Keep rows whose ``node_key`` is in a cycle and add its ``component``. A contracted node is a cycle on its own."""
    joined = join_lookup(df.withColumn("name", node_key), members, ["name"])
    fallback_component = F.when(F.col("name").endswith(_CONTRACTED_NODE), F.col("name"))
    return (
        joined.withColumn("component", F.coalesce("component", fallback_component))
        .dropna(subset="component")
        .drop("name")
    )


def _score_copied_lists(pairs: DataFrame) -> DataFrame:
    link_lists = LinkLists.from_pairs(pairs)
    near_duplicates = link_lists.lists_with_a_twin().withColumn(
        "strength", F.lit(_NEAR_DUPLICATE_STRENGTH)
    )
    members = link_lists.members.join(near_duplicates, "list", "left")
    return members.selectExpr("domain", "if(copies > 1, 1, strength) AS copied_list")


def _score_link_exchanges(domain_stats: DataFrame) -> DataFrame:
    return domain_stats.selectExpr(
        "domain", f"partners / (neighbours + {_SMOOTHING_COUNT}) AS exchange"
    )


def _score_link_bursts(pairs: DataFrame, domain_stats: DataFrame) -> DataFrame:
    """Score each domain by the largest fraction of its referrers added within a rolling seven-day window.

    A link counts as added only if its source had been crawled before, and the first link in a window is not counted.
    Links are pre-aggregated, so the window processes one row per day regardless of the domain's referrer count.
    """
    burst_window = (
        Window.partitionBy("domain").orderBy("day").rangeBetween(1 - _BURST_DAYS, 0)
    )
    first_visits = domain_stats.selectExpr(
        "domain AS source_domain", "first_visit"
    ).dropna()
    return (
        join_lookup(pairs, first_visits, ["source_domain"], "inner")
        .filter("first_seen > first_visit")
        .groupBy(
            F.col("target_domain").alias("domain"),
            F.unix_date("first_seen").alias("day"),
        )
        .count()
        .withColumn("added", F.sum("count").over(burst_window))
        .groupBy("domain")
        .agg(F.max("added").alias("added"))
        .join(domain_stats, "domain")
        .selectExpr(
            "domain", f"(added - 1) / (referrers + {_SMOOTHING_COUNT}) AS burst"
        )
    )
