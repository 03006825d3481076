"""Queries on the domain graph."""

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.graph import communities, components, distances, farms, ranks
from hrefinery.graph.domain_graph import DomainGraph
from hrefinery.graph.similarity import LinkLists
from hrefinery.operators import domains
from hrefinery.workspace import new_folder


def domain_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate links into weighted domain edges, write them to Parquet and read them back."""
    path = new_folder(spark, "domain-edges")
    edges = domains.edges(Crawl(spark, tables).links)
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def domain_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Count each domain's inbound and outbound links and its distinct referring and linked domains."""
    return domains.compute_degrees(Crawl(spark, tables).links)


def reciprocal_domain_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of domains that link to each other."""
    return domains.find_reciprocal_pairs(Crawl(spark, tables).links)


def similar_linking_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of domains whose sets of five or more targets have a Jaccard similarity of at least 0.7."""
    return LinkLists.from_links(Crawl(spark, tables).links).similar_domains()


def mirror_domain_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of domains with identical sets of five or more target domains, one row per member."""
    return LinkLists.from_links(Crawl(spark, tables).links).mirrors()


def domain_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each domain's PageRank to within 0.1%."""
    return ranks.pagerank(_build_graph(spark, tables))


def domain_hubs_authorities(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each domain's HITS hub and authority scores using ten iterations."""
    return ranks.hubs_and_authorities(_build_graph(spark, tables))


def domain_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find weakly connected components: groups of domains connected by links in either direction."""
    return components.connected_components(_build_graph(spark, tables))


def domain_strong_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find strongly connected components: groups of domains that can all reach each other."""
    return components.strong_components(_build_graph(spark, tables))


def hops_to_ad_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hop distance from each domain to the nearest advertising domain."""
    crawl = Crawl(spark, tables)
    ad_domains = domains.find_ad_domains(crawl.links, crawl.suffixes, crawl.ad_sites)
    return distances.compute_hop_distances(
        _build_graph(spark, tables), ad_domains
    ).withColumnRenamed("nearest", "nearest_ad_domain")


def approx_harmonic_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each domain's harmonic centrality."""
    return distances.harmonic_centrality(_build_graph(spark, tables))


def domain_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of domains that link mostly to each other."""
    return communities.detect_communities(_build_graph(spark, tables))


def link_farm_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Score each domain on link farm signals: link rings, duplicated link lists, reciprocal links and bursts."""
    return farms.score_link_farms(Crawl(spark, tables).links)


def newcomer_farm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute link farm scores for newly seen domains, so they can be vetted before they are ranked."""
    crawl = Crawl(spark, tables)
    return farms.score_new_domains(crawl.links, crawl.table("newcomer_links"))


def discounted_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank with each domain's links down-weighted by its link farm score."""
    discounts = link_farm_detection(spark, tables).selectExpr(
        "domain", "farm_score AS discount"
    )
    return ranks.pagerank(_build_graph(spark, tables), discounts=discounts)


def _build_graph(spark: SparkSession, tables: str) -> DomainGraph:
    return DomainGraph.from_links(Crawl(spark, tables).links)
