"""DuckDB reference queries for :mod:`hrefinery.plans.audits`."""

from hrefinery.plans.shared_sql import (
    AD_SITES,
    url_parts,
    with_attributes,
    with_site,
    with_url_features,
)

AD_LIST_AUDIT = f"""
WITH listed AS (SELECT ad_site FROM {AD_SITES}),
     counts AS (SELECT site, count(*) AS links FROM {with_site("crawl_links")} GROUP BY site)
SELECT url AS ad_site, entry.site AS intended_site, coalesce(exact.links, 0) AS flagged_links,
       if(listed.ad_site IS NULL, coalesce(meant.links, 0), 0) AS unflagged_links,
       CASE WHEN exact.links > 0 THEN 'linked'
            WHEN entry.site IS NULL OR NOT contains(entry.site, '.') AND meant.links IS NULL THEN 'no_suffix'
            WHEN entry.site = url THEN 'unlinked' WHEN listed.ad_site IS NOT NULL THEN 'redundant'
            ELSE 'miswritten' END AS verdict
FROM {url_parts(f"SELECT ad_site FROM {AD_SITES}")} AS entry
LEFT JOIN counts AS exact ON exact.site = url LEFT JOIN counts AS meant ON meant.site = entry.site
LEFT JOIN listed ON listed.ad_site = entry.site
"""

_STORED_URLS = (
    "(SELECT link_id, target_url FROM stored_links WHERE target_url IS NOT NULL)"
)

DRIFT_PER_FILE = f"""
SELECT file_name, count(*) AS links, count(*) FILTER (blank AND known_today) AS never_enriched,
       count(*) FILTER (loose) AS loose_rules, count(*) FILTER (features) AS stale_features,
       count(*) FILTER (attributes AND NOT blank) AS stale_attributes,
       count(*) FILTER (features OR attributes AND NOT blank) AS stale_links,
       CASE WHEN 20 * stale_features > links THEN 'reload' WHEN 20 * stale_attributes > links THEN 'enrich_again'
            WHEN 20 * never_enriched > links THEN 'backfill' ELSE 'none' END AS action
FROM (
    SELECT file_name, coalesce(kept.country, kept.category) IS NULL AS blank,
           coalesce(today.country, today.category) IS NOT NULL
               OR today.is_ad_based AND NOT coalesce(kept.is_ad_based, false) AS known_today,
           is_homepage <> homepage_strict AND is_homepage = homepage_loose AS loose,
           is_homepage NOT IN (homepage_strict, homepage_loose) OR subsection NOT IN ('', subsection_loose) AS features,
           kept.country IS NOT NULL AND kept.country IS DISTINCT FROM today.country
               OR kept.category IS NOT NULL AND kept.category IS DISTINCT FROM today.category
               OR kept.is_ad_based <> today.is_ad_based AS attributes
    FROM stored_links AS kept JOIN {with_url_features(with_attributes(_STORED_URLS))} AS today USING (link_id)
) GROUP BY file_name
"""

LOAD_DELAYS = """
SELECT date_trunc('month', crawl_date)::DATE AS crawl_month, count(*) AS links, count(*) - count(delay) AS undated,
       count(*) FILTER (delay > 1) AS later_than_a_day, count(*) FILTER (delay > 7) AS later_than_a_week,
       count(*) FILTER (delay > 30) AS later_than_a_month, max(delay)::INT AS longest_delay_days
FROM (SELECT crawl_date, (created_at AT TIME ZONE 'UTC')::DATE - crawl_date AS delay FROM crawl_links) GROUP BY ALL
"""
