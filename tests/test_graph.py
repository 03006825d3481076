import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from hrefinery.graph import communities, components, distances, domain_graph
from hrefinery.graph.domain_graph import DomainGraph, routes
from hrefinery.graph.similarity import LinkLists
from hrefinery.plans import graph as queries
from hrefinery.plans.shared_sql import AD_SITES, with_site
from tests.brute_force import Graph
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import raw_links


def make_cycle_edges(*names):
    return list(pairwise([*names, names[0]]))


def make_edge_case_graph() -> list[tuple[str, str]]:
    """Return edges for a sparse random core, a hub, connected cycles, a chain, isolated components and unusual names."""
    rng = random.Random(4)
    core = [f"n{i}" for i in range(60)]
    return [
        *((rng.choice(core), rng.choice(core)) for _ in range(110)),
        *((name, "hub") for name in core[::2]),
        *make_cycle_edges("r1", "r2", "r3"),
        *make_cycle_edges("s1", "s2", "s3", "s4", "s5"),
        *pairwise(["n1", "r1", "c1", "c2", "c3", "c4", "s1"]),
        *make_cycle_edges(
            "",
            "Z",
            "é",
            "\N{SLIGHTLY SMILING FACE}",
            "\N{FULLWIDTH LATIN SMALL LETTER A}",
        ),
        *[("island", "Island")] * 3,
        ("alone", "alone"),
    ]


@pytest.fixture(scope="module", params=["built", "table"])
def web(request, spark, frame, tables, tmp_path_factory) -> tuple[str, Graph]:
    """Return a directory containing a crawl_links table and the equivalent in-memory graph."""
    tables_dir = tables
    if request.param == "built":
        tables_dir = str(tmp_path_factory.mktemp("web"))
        frame(raw_links(*make_edge_case_graph()), "crawl_links").write.parquet(
            f"{tables_dir}/crawl_links.parquet"
        )
    return tables_dir, Graph(
        to_sorted_rows(
            run_sql("SELECT source_domain, target_domain FROM crawl_links", tables_dir)
        )
    )


@pytest.fixture
def graph_of(frame):
    return lambda edges: DomainGraph.from_links(frame(raw_links(*edges), "crawl_links"))


def expected_strong_components(graph: Graph) -> list[tuple]:
    scc_by_node = graph.strong_components()
    largest_scc = min(scc_by_node.values(), key=lambda scc: (-len(scc), min(scc)))
    return [
        (node, min(scc), len(scc), scc == largest_scc)
        for node, scc in scc_by_node.items()
    ]


def expected_hops(graph: Graph, goals: set[str]) -> list[tuple]:
    def find_nearest_goal(node):
        return min(
            (
                (hops, goal)
                for goal, hops in graph.distances_from(node).items()
                if goal in goals
            ),
            default=None,
        )

    return [(node, *(find_nearest_goal(node) or (None, None))) for node in graph.nodes]


def test_pagerank_matches_reference_within_tolerance(spark, web):
    tables_dir, graph = web
    assert dict(
        to_sorted_rows(queries.domain_pagerank(spark, tables_dir))
    ) == pytest.approx(graph.pagerank(), rel=0.001)


def test_hubs_and_authorities(spark, web):
    tables_dir, graph = web
    assert_same_rows(
        queries.domain_hubs_authorities(spark, tables_dir),
        graph.hubs_and_authorities(10),
    )


def test_connected_components(spark, web):
    tables_dir, graph = web
    expected = [row[:3] for row in expected_strong_components(graph.undirected())]
    assert_same_rows(queries.domain_components(spark, tables_dir), expected)


def test_strong_components(spark, web):
    tables_dir, graph = web
    assert_same_rows(
        queries.domain_strong_components(spark, tables_dir),
        expected_strong_components(graph),
    )


def test_harmonic_centrality_matches_reference_within_tolerance(spark, web):
    tables_dir, graph = web
    estimates = dict(
        to_sorted_rows(queries.approx_harmonic_centrality(spark, tables_dir))
    )
    exact = graph.harmonic_centrality()
    assert estimates == pytest.approx(exact, rel=0.1)


def test_hops_to_ad_domains(spark, tables):
    graph = Graph(
        to_sorted_rows(
            run_sql("SELECT source_domain, target_domain FROM crawl_links", tables)
        )
    )
    ad_domains = run_sql(
        f"SELECT target_domain FROM {with_site('crawl_links')} WHERE site IN {AD_SITES}",
        tables,
    )
    assert_same_rows(
        queries.hops_to_ad_domains(spark, tables),
        expected_hops(graph, set(ad_domains[0].to_pylist())),
    )


@pytest.mark.parametrize("goals", [{"s3", "n7", "n8", "absent"}, set()])
def test_hops_break_ties_by_name_and_allow_unreachable_goals(frame, graph_of, goals):
    hops_df = distances.compute_hop_distances(
        graph_of(make_edge_case_graph()),
        frame([(goal,) for goal in goals], "domain string"),
    )
    assert_same_rows(hops_df, expected_hops(Graph(make_edge_case_graph()), goals))


@pytest.mark.parametrize("measure", ["hops", "centrality"])
def test_chain_attached_to_large_core_writes_only_frontier_rows(
    frame, graph_of, monkeypatch, measure
):
    chain = [f"c{i}" for i in range(10)]
    stage_row_counts = []
    write_stage = distances.write_stage

    def write_stage_spy(df):
        stage = write_stage(df)
        stage_row_counts.append(stage.rows.count())
        return stage

    monkeypatch.setattr(distances, "write_stage", write_stage_spy)
    graph = graph_of(
        [*((f"core{i}", "goal") for i in range(2000)), *pairwise([*chain, "goal"])]
    )
    if measure == "hops":
        assert (
            distances.compute_hop_distances(graph, frame([("goal",)], "domain string"))
            .agg(F.max("hops"))
            .first()[0]
            == 10
        )
    else:
        assert (
            distances.harmonic_centrality(graph)
            .filter("domain = 'c2'")
            .first()
            .centrality
            == 1.5
        )
    assert len(stage_row_counts) > len(chain) and sum(stage_row_counts) < 2 * 2000 + 200


def test_dense_graph_keeps_one_sketch_per_domain_and_splits_hub(
    spark, graph_of, monkeypatch
):
    names = [f"n{i}" for i in range(40)]
    input_row_counts = []
    union = distances._union
    edges = [
        (name, names[(i + offset) % 40])
        for i, name in enumerate(names)
        for offset in range(1, 14)
    ]
    edges += [(name, "hub") for name in names]

    def union_spy(runs):
        input_row_counts.append(sum(size for _, size in runs))
        return union(runs)

    monkeypatch.setattr(distances, "_union", union_spy)
    monkeypatch.setattr(distances, "_SKETCHES_PER_TASK", 5, raising=False)
    monkeypatch.setattr(distances, "_RECEIVERS_PER_ROW", 4, raising=False)
    conf_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    original_value = spark.conf.get(conf_key)
    centralities = dict(to_sorted_rows(distances.harmonic_centrality(graph_of(edges))))
    assert centralities == pytest.approx(Graph(edges).harmonic_centrality())
    assert max(input_row_counts) == len(centralities)
    assert spark.conf.get(conf_key) == original_value


def test_components_converge_quickly_on_long_chains_and_cycles(spark, graph_of):
    edges = [
        *pairwise(f"c{i}" for i in range(300)),
        *make_cycle_edges(*(f"r{i}" for i in range(500))),
    ]
    graph = graph_of(edges)
    spark.sparkContext.setJobGroup("long chains", "")
    components_df = components.connected_components(graph)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chains")) < 250
    )
    assert_same_rows(
        components_df,
        [row[:3] for row in expected_strong_components(Graph(edges).undirected())],
    )
    assert_same_rows(
        components.strong_components(graph), expected_strong_components(Graph(edges))
    )


def test_node_id_collision_retries_with_new_seed(graph_of, monkeypatch):
    hash_node = domain_graph._node
    monkeypatch.setattr(
        domain_graph,
        "_node",
        lambda domain, seed: hash_node(domain if seed else F.length(domain), seed),
    )
    assert graph_of([("a", "b"), ("b", "c")]).nodes.count() == 3


def test_hub_node_does_not_skew_partitions(spark):
    edge_count = 120_000
    edges_df = spark.range(edge_count).selectExpr(
        "if(id % 2 = 0, 0, id) AS sender", "id AS receiver"
    )
    with routes(edges_df, edge_count) as send:
        messages_df = send(
            spark.range(edge_count).selectExpr("id AS node", "id AS value")
        )
        assert (
            messages_df.filter("value = if(node % 2 = 0, 0, node)").distinct().count()
            == edge_count
        )
        partition_sizes = [
            row["count"]
            for row in messages_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == edge_count
    assert max(partition_sizes) < 1.75 * edge_count / len(partition_sizes)


def test_detects_planted_communities_despite_hub(graph_of):
    rng = random.Random(5)
    groups = [[f"{letter}{i}" for i in range(25)] for letter in "abcd"]
    all_nodes = [name for group in groups for name in group]
    edges = [
        (name, target)
        for group in groups
        for name in group
        for target in rng.sample(group, 7)
    ]
    edges += [
        (name, target)
        for name in all_nodes
        for target in ("hub", rng.choice(all_nodes))
    ]
    edges += [("x0", "x1")]
    actual = to_sorted_rows(communities.detect_communities(graph_of(edges)))
    group_community_pairs = {
        (domain[0], community) for domain, community, _, _ in actual if domain != "hub"
    }
    assert (
        len(group_community_pairs)
        == len({community for _, community in group_community_pairs})
        == 5
    )
    assert actual[-1] == ("x1", "x0", 2, 1.0)
    assert (
        to_sorted_rows(communities.detect_communities(graph_of(edges[::-1]))) == actual
    )


def test_link_table_communities_exceed_modularity_threshold(spark, tables):
    graph = Graph(
        to_sorted_rows(
            run_sql("SELECT source_domain, target_domain FROM crawl_links", tables)
        )
    )
    actual = to_sorted_rows(queries.domain_communities(spark, tables))
    community_by_domain = {domain: name for domain, name, _, _ in actual}
    assert [row[0] for row in actual] == graph.nodes
    assert {name: size for _, name, size, _ in actual} == Counter(
        community_by_domain.values()
    )
    assert graph.modularity(community_by_domain) > 0.3


@pytest.mark.parametrize("percent", [70, 40])
def test_similar_domains_match_brute_force(frame, monkeypatch, percent):
    monkeypatch.setattr("hrefinery.graph.similarity._ROWS_PER_SLICE", 3)
    rng = random.Random(6)
    targets = [f"t{i}" for i in range(40)]
    templates = [rng.sample(targets, size) for size in (3, 4, 5, 7, 9, 12, 20)]
    target_sets = {
        f"d{i:03}": {"hub", *(t for t in rng.choice(templates) if rng.random() < 0.9)}
        | set(rng.sample(targets, rng.randrange(3)))
        for i in range(150)
    }
    expected = [
        (
            a,
            b,
            len(target_sets[a] & target_sets[b]),
            len(target_sets[a] & target_sets[b]) / len(target_sets[a] | target_sets[b]),
        )
        for a, b in combinations(
            [name for name in target_sets if len(target_sets[name]) >= 5], 2
        )
        if 100 * len(target_sets[a] & target_sets[b])
        >= percent * len(target_sets[a] | target_sets[b])
    ]
    links_df = frame(
        raw_links(
            *(
                (name, target)
                for name in target_sets
                for target in [*target_sets[name], "hub"]
            )
        ),
        "crawl_links",
    )
    assert {percent / 100, 1.0} <= {row[3] for row in expected}
    link_lists = LinkLists.from_links(links_df)
    assert_same_rows(link_lists.similar_domains(percent), expected)
    near_duplicates = {
        name for a, b, _, jaccard in expected if jaccard < 1 for name in (a, b)
    }
    representatives = {
        (
            min(
                other
                for other in target_sets
                if target_sets[other] == target_sets[name]
            ),
        )
        for name in near_duplicates
    }
    assert_same_rows(link_lists.lists_with_a_twin(percent), representatives)


def test_large_near_duplicate_groups_avoid_pairwise_comparison(spark):
    """One group just meets the similarity threshold and one just misses it. Comparing all pairs would take billions of rows."""
    target_expr = "if(id % 10 <= id div 10 % 2, -id, id % 20)"
    links_df = spark.range(400_000).selectExpr(
        "id div 10 AS source_domain", f"{target_expr} AS target_domain"
    )
    assert LinkLists.from_links(links_df).lists_with_a_twin().count() == 20_000


def test_planted_link_farms_score_highest_and_have_pagerank_discounted(
    spark, frame, tmp_path
):
    rng = random.Random(7)
    start_date = date(2024, 1, 1)
    organic_domains = [f"site{i}" for i in range(80)]
    links = [(name, "portal", start_date) for name in organic_domains]
    for name in organic_domains:
        links += [
            (name, target, start_date + timedelta(rng.randrange(200)))
            for target in rng.sample(organic_domains, 6)
        ]
    expected_signals = {
        **dict.fromkeys(["ring1", "ring2", "ring3", "ring4"], "ring"),
        **dict.fromkeys(attached_ring := [f"attached{i}" for i in range(8)], "ring"),
        **dict.fromkeys(["copy1", "copy2", "copy3"], "copied_list"),
        **dict.fromkeys([f"trader{i}" for i in range(3)], "exchange"),
        "bought": "burst",
    }
    links += make_cycle_edges("ring1", "ring2", "ring3", "ring4")
    links += [
        *make_cycle_edges(*attached_ring),
        (organic_domains[1], attached_ring[0]),
        (attached_ring[4], organic_domains[2]),
    ]
    links += [
        (source, target)
        for source in ("copy1", "copy2", "copy3")
        for target in organic_domains[:8]
    ]
    for i in range(3):
        links += [
            edge
            for partner in organic_domains[i::6]
            for edge in permutations([f"trader{i}", partner])
        ]
    links += [(name, "bought", date(2024, 5, 7)) for name in organic_domains[:20]]
    frame(raw_links(*links), "crawl_links").write.parquet(
        f"{tmp_path}/crawl_links.parquet"
    )
    scores = (
        queries.link_farm_detection(spark, str(tmp_path))
        .orderBy(F.desc("farm_score"))
        .collect()
    )
    assert {
        row.domain: row.main_sign for row in scores[: len(expected_signals)]
    } == expected_signals
    assert len(scores) == len(organic_domains) + len(expected_signals) + 1
    assert all(0 <= row.farm_score <= 1 for row in scores)

    graph = Graph(link[:2] for link in links)
    ranks = dict(to_sorted_rows(queries.discounted_pagerank(spark, str(tmp_path))))
    assert ranks == pytest.approx(
        graph.pagerank({row.domain: row.farm_score for row in scores}), rel=0.001
    )
    assert ranks["ring1"] < graph.pagerank()["ring1"] / 2


def test_detects_rings_connected_to_core_regardless_of_referrer_count(
    spark, frame, tmp_path
):
    core, simple_ring, dense_ring = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in [("c", 40), ("s", 6), ("d", 10)]
    )
    links = [
        *permutations(core, 2),
        *make_cycle_edges(*simple_ring),
        *permutations(dense_ring, 2),
    ]
    links += [(name, simple_ring[0]) for name in core] + [
        (simple_ring[0], core[0]),
        (core[1], dense_ring[0]),
        (dense_ring[1], core[2]),
    ]
    frame(raw_links(*links), "crawl_links").write.parquet(
        f"{tmp_path}/crawl_links.parquet"
    )
    ring_scores_df = (
        queries.link_farm_detection(spark, str(tmp_path))
        .filter("ring > 0")
        .select("domain", "ring")
    )
    expected = dict.fromkeys(simple_ring, 5 / 46) | dict.fromkeys(
        dense_ring, 0.9 * 90 / 91
    )
    assert dict(ring_scores_df.collect()) == pytest.approx(expected)


def test_new_domains_are_scored_on_combined_graph_and_bursts_can_span_weekends(
    spark, frame, tmp_path
):
    known_domains = [f"site{i}" for i in range(12)]
    friday = date(2024, 5, 3)
    new_links = [
        (name, "sudden", friday + timedelta(i % 6))
        for i, name in enumerate(known_domains)
    ]
    new_links += [
        (name, "steady", friday - timedelta(7 * i))
        for i, name in enumerate(known_domains)
    ]
    tables = {
        "crawl_links": [(name, "portal", date(2024, 1, 1)) for name in known_domains],
        "newcomer_links": new_links,
    }
    for name, links in tables.items():
        frame(raw_links(*links), name).write.parquet(f"{tmp_path}/{name}.parquet")
    scores_df = queries.newcomer_farm_scores(spark, str(tmp_path)).select(
        "domain", "burst", "main_sign"
    )
    assert_same_rows(scores_df, [("sudden", 11 / 15, "burst"), ("steady", 0.0, None)])
