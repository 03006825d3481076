"""DuckDB SQL equivalents of the WAT jobs in :mod:`hrefinery.plans.runs`."""

from hrefinery.plans.metrics_sql import build_report_sql
from hrefinery.plans.shared_sql import (
    LISTED_WAT_FILES,
    MANIFEST_ENTRIES,
    summary_metrics,
    with_attributes,
    with_url_features,
)
from hrefinery.plans.wat_sql import EXTERNAL_LINKS

_LISTED_LINKS = f"({EXTERNAL_LINKS}) SEMI JOIN {LISTED_WAT_FILES} USING (file_name)"

_LINKS_CTES = f"""
WITH listed_links AS MATERIALIZED {with_url_features(_LISTED_LINKS)},
enriched AS (
    SELECT file_name, line_no, link_pos, source_url, source_domain, target_url, target_domain,
           homepage_strict AS is_homepage, subsection_strict AS subsection, country, category, is_ad_based
    FROM {with_attributes("listed_links")}
), unenriched AS (
    SELECT file_name, target_domain, homepage_loose AS is_homepage, subsection_loose AS subsection,
           NULL::VARCHAR AS country, NULL::VARCHAR AS category, false AS is_ad_based
    FROM listed_links
)
"""

LISTED_FILES_SUMMARY = f"{_LINKS_CTES} SELECT * FROM {summary_metrics('enriched')}"

LISTED_FILES_LINKS = f"{_LINKS_CTES} SELECT * FROM enriched"

METRICS_PER_LISTED_FILE = f"""{_LINKS_CTES}
SELECT file_name, 'loaded' AS status, count(target_domain) AS links,
       count(DISTINCT target_domain) AS total_unique_domains, coalesce(100 * avg(is_homepage::INT), 0) AS homepage_pct,
       coalesce(count(DISTINCT (target_domain, subsection)) / nullif(total_unique_domains, 0), 0)
           AS avg_subsections_per_domain
FROM {LISTED_WAT_FILES} SEMI JOIN wat_lines USING (file_name) LEFT JOIN unenriched USING (file_name) GROUP BY file_name
UNION ALL
SELECT file_name, 'missing', NULL, NULL, NULL, NULL FROM {LISTED_WAT_FILES} ANTI JOIN wat_lines USING (file_name)
"""

DAILY_REPORT = f"{_LINKS_CTES} SELECT * FROM ({build_report_sql('unenriched')})"

SNAPSHOTS_OF_TWO_DAYS = f"""{_LINKS_CTES}, first_day AS (
    SELECT file_name FROM {MANIFEST_ENTRIES} WHERE archive_kind = 'wat' QUALIFY pos <= ceil(count(*) OVER () / 2)
), snapshots AS MATERIALIZED (
    SELECT step, target_domain, homepage_loose AS is_homepage, subsection_loose AS subsection,
           if(step > loaded_in, country, NULL) AS country, if(step > loaded_in, category, NULL) AS category,
           step > loaded_in AND is_ad_based AS is_ad_based
    FROM (
        SELECT *, if(file_name IN (FROM first_day), 0, 2) AS loaded_in, unnest([0, 1, 2, 3]) AS step
        FROM {with_attributes("listed_links")}
    ) WHERE step >= loaded_in
)
SELECT step // 2 + 1 AS day_no, if(step % 2 = 0, 'loaded', 'enriched') AS stage, * EXCLUDE (step)
FROM {summary_metrics("snapshots", by="step")}
"""
