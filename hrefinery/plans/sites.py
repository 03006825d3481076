"""Queries that enrich link targets with URL features, lookups and predicted attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.functions import urls
from hrefinery.jobs.registers import build_site_dimension
from hrefinery.learning.sites import predict_categories, score_ad_sites
from hrefinery.operators import categories, domains, enrichment, flows, geolocation
from hrefinery.sources.tables import repartition_small_scan
from hrefinery.workspace import new_folder


def url_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each link's target path, plus its homepage flag and subsection under the strict and loose rules."""
    path = F.col("path")
    paths = Crawl(spark, tables).links.select(
        "link_id", urls.path("target_url").alias("path")
    )
    return paths.select(
        "*",
        urls.is_homepage(path, "strict").alias("homepage_strict"),
        urls.is_homepage(path, "loose").alias("homepage_loose"),
        urls.extract_subsection(path, "strict").alias("subsection_strict"),
        urls.extract_subsection(path, "loose").alias("subsection_loose"),
    )


def ad_list_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the user-provided list of ad sites, falling back to the built-in list."""
    return Crawl(spark, tables).ad_sites


def category_rules_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the user-defined patterns and their categories in priority order."""
    return Crawl(spark, tables).category_rules


def site_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return each resolved site's IP address and the country of the most specific matching IP range."""
    crawl = Crawl(spark, tables)
    return geolocation.with_country(
        geolocation.get_site_addresses(crawl.table("host_ips")),
        crawl.table("ip_ranges"),
    )


def site_category(spark: SparkSession, tables: str) -> DataFrame:
    """Categorize each linked site by directory lookup, falling back to user-defined patterns, then name heuristics."""
    crawl = Crawl(spark, tables)
    sites = crawl.suffixes.sites(crawl.links, "target_url")
    return categories.categorize_sites(
        sites, crawl.table("site_directory"), crawl.category_rules
    )


def site_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Build the site dimension with the country, category and ad flag of every linked site."""
    return build_site_dimension(
        Crawl(spark, tables), new_folder(spark, "site-dimension")
    )


def enrich_links(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each link with the attributes of its target site."""
    crawl = Crawl(spark, tables)
    links = crawl.links.select("link_id", "target_domain", "target_url")
    return enrichment.enrich_links(links, crawl.suffixes, crawl.lookups).drop(
        "target_url"
    )


def first_url_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first URL seen for each distinct target domain."""
    return domains.get_first_urls(Crawl(spark, tables).links)


def enrich_domains_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each target domain's attributes under two lookup keys: the site of its first URL and its bare label."""
    crawl = Crawl(spark, tables)
    return enrichment.compare_site_and_label(
        domains.get_first_urls(crawl.links), crawl.suffixes, crawl.lookups
    )


def enrichment_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the links and sites enriched with a country, a category or an ad flag, per month."""
    crawl = Crawl(spark, tables)
    return enrichment.compute_monthly_coverage(
        crawl.links, crawl.suffixes, crawl.lookups
    )


def ad_exposure_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each source domain's links that point to ad sites."""
    crawl = Crawl(spark, tables)
    return domains.compute_ad_exposure(crawl.links, crawl.suffixes, crawl.ad_sites)


def country_link_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count links by source and target hosting country."""
    crawl = Crawl(spark, tables)
    return flows.compute_country_flows(
        crawl.links, crawl.suffixes, crawl.table("host_ips"), crawl.table("ip_ranges")
    )


def category_link_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Count links by source and target site category and compute the lift of each pair."""
    crawl = Crawl(spark, tables)
    return flows.compute_category_flows(
        crawl.links, crawl.suffixes, crawl.table("site_directory"), crawl.category_rules
    )


def ambiguous_domain_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find domain labels that map to multiple sites and therefore combine the link counts of different owners."""
    crawl = Crawl(spark, tables)
    return domains.find_ambiguous_labels(crawl.links, crawl.suffixes)


def learn_site_category(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a category for every linked site, using the site directory as training labels."""
    crawl = Crawl(spark, tables)
    return predict_categories(
        repartition_small_scan(crawl.links, "link_id"),
        crawl.suffixes,
        crawl.table("site_directory"),
    )


def learn_ad_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Score every linked site by its similarity to the known ad sites."""
    crawl = Crawl(spark, tables)
    return score_ad_sites(
        repartition_small_scan(crawl.links, "link_id"), crawl.suffixes, crawl.ad_sites
    )
