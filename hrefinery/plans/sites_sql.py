"""DuckDB SQL equivalents of the exact queries in :mod:`hrefinery.plans.sites`."""

from hrefinery.plans import shared_sql
from hrefinery.plans.shared_sql import (
    site_attributes,
    site_lookup_results,
    with_attributes,
    with_site,
    with_url_features,
)

_LINKED_SITES = f"SELECT site FROM {with_site('crawl_links')}"

URL_FEATURES = f"""
SELECT link_id, path, homepage_strict, homepage_loose, subsection_strict, subsection_loose
FROM {with_url_features("crawl_links")}
"""

AD_SITES = f"SELECT * FROM {shared_sql.AD_SITES}"

CATEGORY_RULES = f"SELECT * FROM {shared_sql.CATEGORY_RULES}"

SITE_COUNTRIES = f"SELECT * FROM {shared_sql.SITE_COUNTRIES}"

SITE_CATEGORIES = f"""
SELECT site, directory_category, pattern_category, heuristic_category,
       coalesce(directory_category, pattern_category, heuristic_category) AS category
FROM {site_lookup_results(_LINKED_SITES)}
"""

SITE_ATTRIBUTES = f"SELECT * FROM {site_attributes(_LINKED_SITES)}"

ENRICHED_LINKS = f"""
SELECT link_id, target_domain, site AS target_site, country, category, is_ad_based FROM {with_attributes("crawl_links")}
"""

FIRST_URLS = """
SELECT target_domain, link_id AS first_link_id, target_url AS first_url, crawl_date AS first_crawl_date,
       count(*) OVER (PARTITION BY target_domain) AS links
FROM crawl_links QUALIFY link_id = min(link_id) OVER (PARTITION BY target_domain)
"""

ATTRIBUTES_BY_SITE_AND_LABEL = f"""
SELECT target_domain, sampled.site AS sample_site, sampled.country, sampled.category, sampled.is_ad_based,
       bare.country AS label_country, bare.category AS label_category, bare.is_ad_based AS label_is_ad_based
FROM {with_attributes(f"(SELECT target_domain, first_url AS target_url FROM ({FIRST_URLS}))")} AS sampled
JOIN {site_attributes("SELECT target_domain FROM crawl_links")} AS bare ON bare.site = target_domain
"""

MONTHLY_COVERAGE = f"""
SELECT date_trunc('month', crawl_date)::DATE AS crawl_month, count(*) AS links, count(country) AS links_with_country,
       count(category) AS links_with_category, count(*) FILTER (is_ad_based) AS ad_links, count(DISTINCT site) AS sites,
       count(DISTINCT site) FILTER (country IS NOT NULL) AS sites_with_country,
       count(DISTINCT site) FILTER (category IS NOT NULL) AS sites_with_category,
       count(DISTINCT site) FILTER (is_ad_based) AS ad_sites
FROM {with_attributes("crawl_links")} GROUP BY ALL
"""

AD_EXPOSURE = f"""
SELECT source_domain, count(*) AS links, count(ad_site) AS ad_links, count(ad_site) / count(*) AS ad_ratio,
       count(DISTINCT source_url) AS source_pages,
       count(DISTINCT source_url) FILTER (ad_site IS NOT NULL) AS pages_with_ads, count(DISTINCT ad_site) AS ad_sites
FROM {with_site("crawl_links")} LEFT JOIN {shared_sql.AD_SITES} ON site = ad_site GROUP BY source_domain
"""

AMBIGUOUS_LABELS = f"""
SELECT target_domain, count(*) AS sites, sum(n)::BIGINT AS links, first(site ORDER BY n DESC, site) AS main_site,
       max(n) / sum(n) AS main_site_share
FROM (SELECT target_domain, site, count(*) AS n FROM {with_site("crawl_links")} WHERE site IS NOT NULL GROUP BY ALL)
GROUP BY target_domain HAVING sites > 1
"""


def _build_flows_sql(attribute: str) -> str:
    return f"""(
    WITH ends AS MATERIALIZED {with_site(with_site("crawl_links"), "source_url", "source_site")},
    known AS MATERIALIZED {site_attributes("SELECT site FROM ends UNION SELECT source_site FROM ends")}
    SELECT coalesce(origin.{attribute}, 'unknown') AS source_{attribute},
           coalesce(goal.{attribute}, 'unknown') AS target_{attribute}, count(*) AS links
    FROM ends LEFT JOIN known origin ON origin.site = source_site LEFT JOIN known goal ON goal.site = ends.site
    GROUP BY ALL
    )"""


COUNTRY_FLOWS = f"""
SELECT *, links / sum(links) OVER (PARTITION BY source_country) AS source_share FROM {_build_flows_sql("country")}
"""

CATEGORY_FLOWS = f"""
SELECT *, links * sum(links) OVER ()
          / (sum(links) OVER (PARTITION BY source_category) * sum(links) OVER (PARTITION BY target_category)) AS lift
FROM {_build_flows_sql("category")}
"""
