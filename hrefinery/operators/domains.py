"""Link metrics per domain and per domain pair.

Domain comparisons are exact and case-sensitive, and duplicate links are counted. Every operator starts
with a partial aggregation before the shuffle, so a heavily skewed domain adds no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.features import with_url_features
from hrefinery.operators.joins import join_lookup
from hrefinery.operators.ranking import top_n_with_link_share
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import checkpoint, run_with_metrics


def top_domains(links: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` domains by link count, with the share of their links that point to a homepage."""
    ranked = (
        with_url_features(links)
        .groupBy("target_domain")
        .agg(
            F.count("*").alias("links"),
            F.count_if("is_homepage").alias("homepage_links"),
        )
        .orderBy(F.desc("links"), "target_domain")
        .limit(n)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-links, target_domain, links, homepage_links))) AS leaders"
            )
        )
    )
    return ranked.select(F.posexplode("leaders")).selectExpr(
        "pos + 1 AS place",
        "col.target_domain",
        "col.links",
        "col.homepage_links",
        "col.homepage_links / col.links AS homepage_ratio",
    )


def top_domains_per_category(links: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` domains per category by link count. A domain is ranked in every category it appears in."""
    categorized_links = links.dropna(subset=["category", "target_domain"])
    return top_n_with_link_share(
        categorized_links, "category", "target_domain", "category_share", n
    )


def top_subsections(links: DataFrame, n: int = 10) -> DataFrame:
    """Return each domain's top ``n`` subsections by number of deep (non-homepage) links."""
    deep_links = with_url_features(links).filter(
        "NOT is_homepage AND subsection IS NOT NULL"
    )
    return top_n_with_link_share(
        deep_links, "target_domain", "subsection", "domain_share", n
    )


def get_first_urls(links: DataFrame) -> DataFrame:
    """Return the link with the lowest ``link_id`` and the link count for each target domain."""
    return links.groupBy("target_domain").agg(
        F.min("link_id").alias("first_link_id"),
        F.min_by("target_url", "link_id").alias("first_url"),
        F.min_by("crawl_date", "link_id").alias("first_crawl_date"),
        F.count("*").alias("links"),
    )


def build_domain_profiles(links: DataFrame) -> DataFrame:
    """Compute each target domain's homepage ratio, subsection count, ad ratio and country."""
    return (
        links.filter("target_domain IS NOT NULL")
        .groupBy("target_domain", "subsection", "country")
        .agg(
            F.expr("count(*) AS links"),
            F.expr("count_if(is_homepage) AS homepage_links"),
            F.expr("count(is_homepage) AS homepage_known"),
            F.expr("count_if(is_ad_based) AS ad_links"),
            F.expr("count(is_ad_based) AS ad_known"),
        )
        .groupBy("target_domain")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr(
                "try_divide(sum(homepage_links), sum(homepage_known)) AS homepage_ratio"
            ),
            F.expr("count(DISTINCT subsection) AS subsections"),
            F.expr("try_divide(sum(ad_links), sum(ad_known)) AS ad_based_ratio"),
            F.expr("min(country) AS country_code"),
        )
    )


def category_country_breakdown(links: DataFrame) -> DataFrame:
    """Count links and distinct domains by category, country, both and overall. ``*`` marks a rolled-up dimension."""
    counts = links.groupBy("category", "country", "target_domain").agg(
        F.count("*").alias("links"),
        F.count_if("is_ad_based").alias("ad_links"),
        F.count("is_ad_based").alias("ad_known"),
    )
    # A zero-count row ensures the grand total is emitted even for empty input.
    zero_row = links.sparkSession.range(1, numPartitions=1).selectExpr("0L AS links")
    levels = "'both', category, country, 'category', category, '*', 'country', '*', country, 'total', '*', '*'"
    breakdown = (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .selectExpr(
            *counts.columns[2:], f"stack(4, {levels}) AS (level, category, country)"
        )
        .dropna(subset=["category", "country"])
        .groupBy("level", "category", "country")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("count(DISTINCT target_domain) AS domains"),
            F.expr("try_divide(sum(ad_links), sum(ad_known)) AS ad_based_ratio"),
        )
    )
    breakdown, metrics = run_with_metrics(checkpoint, breakdown, total=F.max("links"))
    link_share = F.try_divide("links", F.lit(metrics["total"])).alias("link_share")
    return breakdown.select(
        "level", "category", "country", "links", "domains", link_share, "ad_based_ratio"
    )


def find_ambiguous_labels(links: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return the target domains that map to multiple sites, each with its most linked site."""
    return (
        suffixes.links_per_site(links, "target_url", "target_domain")
        .filter("site IS NOT NULL")
        .groupBy("target_domain")
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("sum(links) AS links"),
            F.expr("min(struct(-links, site)).site AS main_site"),
            F.expr("max(links) / sum(links) AS main_site_share"),
        )
        .filter("sites > 1")
    )


def find_ad_domains(
    links: DataFrame, suffixes: SuffixList, ad_sites: DataFrame
) -> DataFrame:
    """Return the target domains that map to at least one ad site, in a ``domain`` column."""
    sites = suffixes.links_per_site(links, "target_url", "target_domain")
    return sites.join(ad_sites, F.expr("site = ad_site"), "left_semi").selectExpr(
        "target_domain AS domain"
    )


def compute_ad_exposure(
    links: DataFrame, suffixes: SuffixList, ad_sites: DataFrame
) -> DataFrame:
    """Count the links and pages that point to ad sites for each source domain."""
    targets = suffixes.split(links, "target_url", site="site").select(
        "link_id", "source_domain", "source_url", "site"
    )
    return (
        join_lookup(
            targets, ad_sites.selectExpr("ad_site AS site", "ad_site"), ["site"]
        )
        .groupBy("source_domain", "source_url", "ad_site")
        .count()
        .groupBy("source_domain")
        .agg(
            F.expr("sum(count) AS links"),
            F.expr("sum(nvl2(ad_site, count, 0)) AS ad_links"),
            F.expr("sum(nvl2(ad_site, count, 0)) / sum(count) AS ad_ratio"),
            F.expr("count(DISTINCT source_url) AS source_pages"),
            F.expr(
                "count(DISTINCT source_url) FILTER (WHERE ad_site IS NOT NULL) AS pages_with_ads"
            ),
            F.expr("count(DISTINCT ad_site) AS ad_sites"),
        )
    )


def edges(links: DataFrame) -> DataFrame:
    """Build the weighted edge list of the domain graph, with one row per directed edge and no self-loops."""
    return (
        filter_cross_domain_links(links)
        .groupBy("source_domain", "target_domain")
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("source_url").alias("source_pages"),
            F.count_distinct("target_url").alias("target_pages"),
            F.min("crawl_date").alias("first_seen"),
            F.max("crawl_date").alias("last_seen"),
        )
    )


def compute_degrees(links: DataFrame) -> DataFrame:
    """Compute each domain's in-degree and out-degree, as both link counts and distinct domain counts."""
    return (
        filter_cross_domain_links(links)
        .groupBy("source_domain", "target_domain")
        .count()
        .selectExpr(
            "stack(2, target_domain, count, 0L, source_domain, 0L, count) AS (domain, inbound, outbound)"
        )
        .groupBy("domain")
        .agg(
            F.expr("sum(inbound) AS inbound_links"),
            F.expr("count_if(inbound > 0) AS referring_domains"),
            F.expr("sum(outbound) AS outbound_links"),
            F.expr("count_if(outbound > 0) AS linked_domains"),
        )
    )


def find_reciprocal_pairs(links: DataFrame) -> DataFrame:
    """Find domain pairs that link to each other. Aggregating both directions together avoids a self-join."""
    return (
        filter_cross_domain_links(links)
        .selectExpr(
            "least(source_domain, target_domain) AS domain_a",
            "greatest(source_domain, target_domain) AS domain_b",
            "if(source_domain < target_domain, crawl_date, NULL) AS forth",
            "if(source_domain > target_domain, crawl_date, NULL) AS back",
        )
        .groupBy("domain_a", "domain_b")
        .agg(
            F.count("forth").alias("links_a_to_b"),
            F.count("back").alias("links_b_to_a"),
            F.greatest(F.min("forth"), F.min("back")).alias("mutual_since"),
        )
        .filter("links_a_to_b > 0 AND links_b_to_a > 0")
    )


def filter_cross_domain_links(links: DataFrame) -> DataFrame:
    """Return the links whose source and target domains differ."""
    return links.filter("source_domain != target_domain")
