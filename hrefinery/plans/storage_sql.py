"""DuckDB SQL equivalents of the queries in :mod:`hrefinery.plans.storage`."""

from hrefinery.plans.metrics_sql import DAILY_COUNTS, DOMAIN_PROFILES
from hrefinery.plans.shared_sql import with_attributes

STORED_LINKS = "SELECT * EXCLUDE (file_name, created_at) FROM stored_links"

SOURCE_BUCKETS = """
SELECT source_domain, (('0x' || md5(source_domain)[:8])::BIGINT % 100)::INT AS domain_bucket, count(*) AS links,
       count(DISTINCT target_url) AS target_urls
FROM crawl_links GROUP BY source_domain
"""

MONTHLY_PARTITIONS = """
SELECT strftime(start, 'links_%Y_%m') AS partition_name, start::DATE AS range_start,
       (start + INTERVAL 1 MONTH)::DATE AS range_end, count(link_id) AS links,
       min(crawl_date) AS first_date, max(crawl_date) AS last_date
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months(start)
LEFT JOIN crawl_links ON date_trunc('month', crawl_date) = start GROUP BY start
UNION ALL
SELECT 'rejected', NULL, NULL, count(*), min(crawl_date), max(crawl_date)
FROM crawl_links WHERE year(crawl_date) <> 2024
"""

BUSIEST_DAY_LINKS = """
WITH ends AS (
    SELECT *, unnest(['outbound', 'inbound']) AS direction, unnest([source_domain, target_domain]) AS domain
    FROM crawl_links
), chosen AS (
    SELECT * FROM ends
    WHERE domain = (SELECT target_domain FROM crawl_links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
SELECT link_id, direction, crawl_date, source_domain, target_domain, source_url, target_url FROM chosen
WHERE crawl_date = (SELECT crawl_date FROM chosen GROUP BY 1 ORDER BY count(DISTINCT link_id) DESC, 1 LIMIT 1)
"""

RETENTION_BY_MONTH = """
SELECT date_trunc('month', crawl_date)::DATE AS crawl_month, count(*) AS links_before,
       count(*) FILTER (age < 90) AS links_kept, count(*) FILTER (age >= 90) AS links_removed
FROM (SELECT crawl_date, max(crawl_date) OVER () - crawl_date AS age FROM crawl_links) GROUP BY ALL
"""

DATABASE_ROWS = """
SELECT source_url, target_url, target_domain, is_homepage, subsection, country, category, is_ad_based FROM stored_links
"""

ORPHAN_LINKS = """
SELECT link_id, source_domain, target_url, crawl_date FROM crawl_links
WHERE source_domain NOT IN (SELECT domain FROM known_domains)
"""

FIRST_LOADS = """
SELECT link_id, file_name, source_url, target_url, created_at AT TIME ZONE 'UTC' AS created_at
FROM stored_links AS links
QUALIFY file_name IS NULL OR links.created_at IS NULL
        OR links.created_at = min(links.created_at) OVER (PARTITION BY file_name)
"""

_BLANK_LINKS = "(SELECT link_id, target_url FROM stored_links WHERE country IS NULL AND category IS NULL)"

BACKFILLED_ATTRIBUTES = f"""
WITH filled AS MATERIALIZED (
    SELECT link_id, country, category, is_ad_based FROM {with_attributes(_BLANK_LINKS)} WHERE site IS NOT NULL
)
SELECT *, true AS backfilled FROM filled
UNION ALL
SELECT link_id, country, category, is_ad_based, false FROM stored_links ANTI JOIN filled USING (link_id)
"""

MERGED_DOMAIN_METRICS = f"""
SELECT domain, metric_name, crawl_date, coalesce(fresh.metric_value, stale.metric_value) AS metric_value,
       metric_id AS old_metric_id,
       CASE WHEN metric_id IS NULL THEN 'inserted' WHEN fresh.metric_value IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM ({DAILY_COUNTS}) AS fresh FULL JOIN (
    SELECT * FROM domain_metrics QUALIFY metric_id = max(metric_id) OVER (PARTITION BY domain, metric_name, crawl_date)
) AS stale USING (domain, metric_name, crawl_date)
"""

REFRESHED_REGISTER = f"""
SELECT target_domain AS domain, domain_id AS old_domain_id, fresh.homepage_ratio,
       subsections::DOUBLE AS avg_subsections, fresh.ad_based_ratio, fresh.country_code,
       if(domain_id IS NULL, 'inserted', 'updated') AS outcome
FROM ({DOMAIN_PROFILES}) AS fresh LEFT JOIN known_domains ON known_domains.domain = target_domain
UNION ALL
SELECT domain, domain_id, homepage_ratio, avg_subsections, ad_based_ratio, country_code, 'kept'
FROM known_domains ANTI JOIN stored_links ON domain = target_domain
"""
