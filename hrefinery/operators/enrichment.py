"""Enrich links with site attributes: country, category and ad flag."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions.dates import month_start
from hrefinery.operators.categories import categorize_sites
from hrefinery.operators.geolocation import geolocate_sites
from hrefinery.operators.joins import join_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import checkpoint

ATTRIBUTES = ("country", "category", "is_ad_based")
IS_BLANK = "country IS NULL AND category IS NULL"


@dataclass(frozen=True)
class SiteLookups:
    """Lookup tables for site attributes. Entries are matched without normalization."""

    host_ips: DataFrame
    ip_ranges: DataFrame
    directory: DataFrame
    category_rules: DataFrame
    ad_sites: DataFrame

    def attributes(self, sites: DataFrame) -> DataFrame:
        """Return ``(site, country, category, is_ad_based)``. ``sites`` should be distinct and cheap to rescan."""
        categories = categorize_sites(sites, self.directory, self.category_rules)
        enriched = categories.join(
            geolocate_sites(sites, self.host_ips, self.ip_ranges), "site", "left"
        )
        return with_ad_flag(enriched, self.ad_sites).select("site", *ATTRIBUTES)


def with_ad_flag(sites: DataFrame, ad_sites: DataFrame) -> DataFrame:
    """Add a non-null ``is_ad_based`` column to a DataFrame with one row per ``site``."""
    joined = sites.join(ad_sites, F.expr("site = ad_site"), "left")
    return joined.withColumn("is_ad_based", F.isnotnull("ad_site")).drop("ad_site")


def enrich_links(
    links: DataFrame,
    suffixes: SuffixList,
    lookups: SiteLookups,
    url: str = "target_url",
) -> DataFrame:
    """Add ``target_site`` and its attributes to every link, looking up each distinct site once.

    The row count is preserved. Links without a site get a null country and category and a false ad flag.
    """
    counts = checkpoint(
        suffixes.links_per_site(links, url).withColumnRenamed("site", "target_site")
    )
    attributes = lookups.attributes(
        counts.selectExpr("target_site AS site").dropna()
    ).toDF("target_site", *ATTRIBUTES)
    enriched = join_lookup(
        suffixes.split(links, url, site="target_site"),
        attributes,
        ["target_site"],
        counts=counts,
    )
    return enriched.select(*links.columns, "target_site", *ATTRIBUTES).fillna(
        {"is_ad_based": False}
    )


def fill_blank_attributes(
    links: DataFrame, suffixes: SuffixList, lookups: SiteLookups
) -> DataFrame:
    """Backfill target site attributes where both country and category are null, flagging rows as ``backfilled``."""
    staged = links.withColumns(
        {
            "old": F.struct(*ATTRIBUTES),
            "url": F.when(F.expr(IS_BLANK), F.col("target_url")),
        }
    )
    enriched = enrich_links(staged.drop(*ATTRIBUTES), suffixes, lookups, url="url")
    filled = enriched.withColumns(
        {name: F.expr(f"nvl2(target_site, {name}, old.{name})") for name in ATTRIBUTES}
    )
    return filled.select(*links.columns, F.isnotnull("target_site").alias("backfilled"))


def compare_site_and_label(
    first_urls: DataFrame, suffixes: SuffixList, lookups: SiteLookups
) -> DataFrame:
    """Look up each domain's attributes by the site of its ``first_url`` and by its bare label (``label_*``)."""
    sampled = suffixes.split(first_urls, "first_url", site="sample_site")
    domains = checkpoint(sampled.select("target_domain", "sample_site"))
    lookup_keys = (
        domains.selectExpr("explode(array(target_domain, sample_site)) AS site")
        .dropna()
        .distinct()
    )
    attributes = checkpoint(lookups.attributes(lookup_keys))
    label_cols = [f"label_{name}" for name in ATTRIBUTES]
    return (
        domains.join(attributes.toDF("sample_site", *ATTRIBUTES), "sample_site", "left")
        .join(attributes.toDF("target_domain", *label_cols), "target_domain", "left")
        .select("target_domain", "sample_site", *ATTRIBUTES, *label_cols)
        .fillna({"is_ad_based": False, "label_is_ad_based": False})
    )


def compute_monthly_coverage(
    links: DataFrame, suffixes: SuffixList, lookups: SiteLookups
) -> DataFrame:
    """Count the links and sites covered by the lookups per month. Links are aggregated before the join."""
    counts = checkpoint(
        suffixes.links_per_site(
            links, "target_url", month_start("crawl_date").alias("crawl_month")
        )
    )
    return (
        counts.join(
            lookups.attributes(counts.select("site").dropna().distinct()),
            "site",
            "left",
        )
        .groupBy("crawl_month")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("sum(nvl2(country, links, 0)) AS links_with_country"),
            F.expr("sum(nvl2(category, links, 0)) AS links_with_category"),
            F.expr("sum(if(is_ad_based, links, 0)) AS ad_links"),
            F.expr("count(site) AS sites"),
            F.expr("count(country) AS sites_with_country"),
            F.expr("count(category) AS sites_with_category"),
            F.expr("count_if(is_ad_based) AS ad_sites"),
        )
    )
