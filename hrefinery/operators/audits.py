"""Data quality audits that show when to fix the ad list, reload files or recompute daily counts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.functions.dates import month_start, to_utc_date
from hrefinery.operators.enrichment import (
    ATTRIBUTES,
    IS_BLANK,
    SiteLookups,
    enrich_links,
)
from hrefinery.operators.features import with_url_features
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import checkpoint


def audit_ad_list(
    ad_sites: DataFrame, links: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Return each ad list entry with its normalized site, flagged and unflagged link counts, and a ``verdict``.

    Entries are matched exactly. An entry that equals a target site is ``linked``. An entry with uppercase letters,
    spaces or a subdomain flags nothing: it is ``redundant`` if its site is also listed, otherwise ``miswritten``, which
    leaves the site's links unflagged. ``no_suffix`` marks bare labels, and ``unlinked`` marks valid entries with no
    matching links.
    """
    verdict = """CASE WHEN flagged_links IS NOT NULL THEN 'linked'
                      WHEN site IS NULL OR site NOT LIKE '%.%' AND links IS NULL THEN 'no_suffix'
                      WHEN site = ad_site THEN 'unlinked'
                      WHEN is_listed THEN 'redundant'
                      ELSE 'miswritten' END AS verdict"""
    link_counts = checkpoint(suffixes.links_per_site(links, "target_url"))
    return (
        suffixes.split(ad_sites, "ad_site", site="site")
        .join(
            link_counts.selectExpr("site AS ad_site", "links AS flagged_links"),
            "ad_site",
            "left",
        )
        .join(link_counts, "site", "left")
        .join(
            ad_sites.selectExpr("ad_site AS site", "true AS is_listed"), "site", "left"
        )
        .selectExpr(
            "ad_site",
            "site AS intended_site",
            "nvl(flagged_links, 0) AS flagged_links",
            "if(is_listed, 0, nvl(links, 0)) AS unflagged_links",
            verdict,
        )
    )


def detect_drift_per_file(
    stored_links: DataFrame,
    suffixes: SuffixList,
    lookups: SiteLookups,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare stored values with the current rules and lookups, and recommend an ``action`` for each loaded file.

    ``never_enriched`` links have blank attributes that the lookups could fill, and ``loose_rules`` links have features
    computed with the rules for scheduled loads. Neither counts as drift. ``stale_features`` match neither rule set,
    and ``stale_attributes`` were populated but have since changed. The first check to exceed ``tolerance``, as a
    fraction of the file's links, sets the action: ``reload`` for stale features, ``enrich_again`` for stale
    attributes, then ``backfill`` for links that were never enriched.
    Rows with a null target URL are excluded, and an empty subsection is treated as null.
    """
    stored = (
        stored_links.filter("target_url IS NOT NULL")
        .withColumns(
            {
                "subsection": F.expr("nullif(subsection, '')"),
                "is_blank": F.expr(IS_BLANK),
            }
        )
        .withColumn("stored", F.struct("is_homepage", "subsection", *ATTRIBUTES))
        .drop("is_homepage", "subsection", *ATTRIBUTES)
    )
    homepage_mismatch = F.expr("nvl(stored.is_homepage != is_homepage, false)")
    is_loose = homepage_mismatch & (
        F.col("stored.is_homepage")
        == urls.is_homepage(urls.path("target_url"), "loose")
    )
    checks = {
        "never_enriched": F.expr(
            f"is_blank AND (NOT ({IS_BLANK}) OR is_ad_based AND stored.is_ad_based IS NOT TRUE)"
        ),
        "loose_rules": is_loose,
        "stale_features": homepage_mismatch & ~is_loose | _has_changed("subsection"),
        "stale_attributes": ~F.col("is_blank")
        & reduce(or_, map(_has_changed, ATTRIBUTES)),
    }
    action = f"""CASE WHEN stale_features > {tolerance} * links THEN 'reload'
                      WHEN stale_attributes > {tolerance} * links THEN 'enrich_again'
                      WHEN never_enriched > {tolerance} * links THEN 'backfill' ELSE 'none' END AS action"""
    return (
        with_url_features(enrich_links(stored, suffixes, lookups))
        .withColumns(checks)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("links"),
            *(F.count_if(name).alias(name) for name in checks),
            F.expr("count_if(stale_features OR stale_attributes) AS stale_links"),
        )
        .selectExpr("*", action)
    )


def compute_load_delays(links: DataFrame) -> DataFrame:
    """Summarize crawl-to-load delays in days by crawl month. Recomputing counts requires a lookback this long."""
    return (
        links.withColumn("delay", F.datediff(to_utc_date("created_at"), "crawl_date"))
        .groupBy(month_start("crawl_date").alias("crawl_month"))
        .agg(
            F.expr("count(*) AS links"),
            F.expr("count_if(delay IS NULL) AS undated"),
            F.expr("count_if(delay > 1) AS later_than_a_day"),
            F.expr("count_if(delay > 7) AS later_than_a_week"),
            F.expr("count_if(delay > 30) AS later_than_a_month"),
            F.expr("max(delay) AS longest_delay_days"),
        )
    )


def _has_changed(name: str) -> Column:
    """Check whether the stored value differs from the current one. A stored null does not count as drift."""
    return F.expr(
        f"stored.{name} IS NOT NULL AND stored.{name} IS DISTINCT FROM {name}"
    )
