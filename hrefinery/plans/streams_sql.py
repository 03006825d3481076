"""DuckDB SQL for the final states of :mod:`hrefinery.plans.streams` not already covered by a batch query."""

from hrefinery.plans.shared_sql import with_attributes, with_url_features
from hrefinery.plans.wat_sql import EXTERNAL_LINKS

INGESTED_LINKS = f"""
SELECT file_name, line_no, link_pos, crawl_date, source_url, source_domain, target_url, target_domain,
       homepage_loose AS is_homepage, subsection_loose AS subsection
FROM {with_url_features(f"({EXTERNAL_LINKS})")}
"""

SITE_SIGHTINGS = f"""
SELECT site, country, category, is_ad_based, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen,
       count(*) AS links
FROM {with_attributes("crawl_links")} WHERE site IS NOT NULL GROUP BY ALL
"""

LATEST_PAGE_LINKS = """
SELECT source_url, target_url, crawl_date, count(*) AS links
FROM crawl_links GROUP BY source_url, target_url, crawl_date
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY source_url)
"""
