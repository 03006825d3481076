"""DuckDB SQL equivalents of the exact queries in :mod:`hrefinery.plans.metrics`."""

from hrefinery.plans.shared_sql import summary_metrics, with_url_features

FULL_SUMMARY = f"SELECT * FROM {summary_metrics('stored_links')}"

COMPACT_SUMMARY = f"SELECT * FROM {summary_metrics('stored_links', compact=True)}"

SUMMARY_PER_FILE = f"""
SELECT * FROM {summary_metrics("stored_links", compact=True, by="file_name")} WHERE file_name IS NOT NULL
"""

SUMMARY_PER_FORMAT = (
    f"SELECT unnest(['parquet', 'csv']) AS file_format, * FROM ({FULL_SUMMARY})"
)


def build_report_sql(links: str) -> str:
    return rf"""
    WITH figures AS MATERIALIZED {summary_metrics(links)},
    lists(section, metric, title) AS (
        VALUES (2, 'top_domains', 'Top Domains:'), (3, 'top_categories', 'Top Categories:'),
               (4, 'geographic_distribution', 'Geographic Distribution:')
    ), singles(section, place, metric, template, factor) AS (
        VALUES (1, 5, 'total_unique_domains', '- Total unique domains: %.0f', 1),
               (1, 6, 'homepage_ratio', '- Homepage ratio: %.2f%%', 100),
               (1, 7, 'avg_subsections_per_domain', '- Average subsections per domain: %.2f', 1),
               (5, 1, 'ad_based_ratio', 'Ad-based domains ratio: %.2f%%', 100)
    ), lines(section, place, line) AS (
        VALUES (1, 1, 'Crawl Metrics Report'), (1, 2, repeat('=', 25)), (1, 3, ''), (1, 4, 'Basic Metrics:'), (1, 8, '')
        UNION ALL SELECT section, singles.place, printf(template, coalesce(amount * factor, 'nan'::DOUBLE))
                  FROM singles JOIN figures USING (metric)
        UNION ALL SELECT section, place, printf('- %s: %.0f links', translate(item, E'\r\n', '  '), amount)
                  FROM lists JOIN figures USING (metric)
        UNION ALL SELECT section, unnest([0, NULL]), unnest([title, ''])
                  FROM lists WHERE metric = 'top_domains' OR metric IN (SELECT metric FROM figures)
    )
    SELECT row_number() OVER (ORDER BY section, place NULLS LAST)::INT AS line_no, line FROM lines
    """


REPORT = build_report_sql("stored_links")

TOP_DOMAINS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, target_domain)::INT AS place, target_domain, count(*) AS links,
       count(*) FILTER (homepage_strict) AS homepage_links, avg(homepage_strict::INT) AS homepage_ratio
FROM {with_url_features("crawl_links")} GROUP BY target_domain QUALIFY place <= 10
"""

TOP_DOMAINS_PER_CATEGORY = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, target_domain)::INT AS place,
       target_domain, count(*) AS links, count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM stored_links WHERE category IS NOT NULL AND target_domain IS NOT NULL
GROUP BY category, target_domain QUALIFY place <= 10
"""

TOP_SUBSECTIONS = f"""
SELECT target_domain,
       row_number() OVER (PARTITION BY target_domain ORDER BY count(*) DESC, subsection_strict)::INT AS place,
       subsection_strict AS subsection, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY target_domain) AS domain_share
FROM {with_url_features("crawl_links")} WHERE NOT homepage_strict AND subsection_strict IS NOT NULL
GROUP BY target_domain, subsection_strict QUALIFY place <= 10
"""

DOMAIN_PROFILES = """
SELECT target_domain, count(*) AS links, avg(is_homepage::INT) AS homepage_ratio,
       count(DISTINCT subsection) AS subsections, avg(is_ad_based::INT) AS ad_based_ratio, min(country) AS country_code
FROM stored_links WHERE target_domain IS NOT NULL GROUP BY target_domain
"""

CATEGORY_COUNTRY_BREAKDOWN = """
SELECT ['both', 'category', 'country', 'total'][unused + 1] AS level, coalesce(category, '*') AS category,
       coalesce(country, '*') AS country, links, domains,
       links / nullif((SELECT count(*) FROM stored_links), 0) AS link_share, ad_based_ratio
FROM (
    SELECT grouping(category, country) AS unused, category, country, count(*) AS links,
           count(DISTINCT target_domain) AS domains, avg(is_ad_based::INT) AS ad_based_ratio
    FROM stored_links GROUP BY CUBE (category, country)
) AS cells WHERE unused = 2 * (cells.category IS NULL)::INT + (cells.country IS NULL)::INT
"""

DAILY_COUNTS = """
SELECT source_domain AS domain, crawl_date, 'outbound_links_count' AS metric_name, count(*) AS metric_value
FROM crawl_links GROUP BY source_domain, crawl_date
UNION ALL
SELECT target_domain, crawl_date, 'inbound_links_count', count(*) FROM crawl_links GROUP BY target_domain, crawl_date
"""

MONTHLY_METRICS = f"""
WITH months AS (
    SELECT date_trunc('month', crawl_date)::DATE AS crawl_month, count(*) AS links,
           count(DISTINCT source_domain) AS source_domains, count(DISTINCT target_domain) AS target_domains,
           avg(homepage_strict::INT) AS homepage_ratio,
           count(DISTINCT (target_domain, subsection_strict)) FILTER (subsection_strict IS NOT NULL) / target_domains
               AS avg_subsections_per_domain
    FROM {with_url_features("crawl_links")} GROUP BY crawl_month
)
SELECT months.*, months.links - earlier.links AS links_change
FROM months LEFT JOIN months AS earlier ON earlier.crawl_month + INTERVAL 1 MONTH = months.crawl_month
"""

REFERRER_CHURN = """
WITH later AS (
    SELECT DISTINCT source_domain, target_domain, date_trunc('month', crawl_date)::DATE AS crawl_month, true AS in_later
    FROM crawl_links
), earlier AS (
    SELECT source_domain, target_domain, (crawl_month + INTERVAL 1 MONTH)::DATE AS crawl_month, true AS in_earlier
    FROM later
)
SELECT target_domain, crawl_month, count(*) FILTER (in_earlier IS NULL) AS gained,
       count(*) FILTER (in_earlier AND in_later) AS kept, count(*) FILTER (in_later IS NULL) AS lost
FROM (SELECT * FROM later FULL JOIN earlier USING (source_domain, target_domain, crawl_month))
SEMI JOIN later USING (source_domain, crawl_month) SEMI JOIN earlier USING (source_domain, crawl_month)
GROUP BY ALL
"""

INBOUND_TREND = """
WITH days AS (SELECT target_domain, crawl_date, count(*) AS n FROM crawl_links GROUP BY ALL)
SELECT target_domain, days.crawl_date, days.n AS links,
       sum(if(days.crawl_date - past.crawl_date <= 6, past.n, 0))::BIGINT AS links_7d,
       sum(if(days.crawl_date - past.crawl_date BETWEEN 7 AND 13, past.n, 0))::BIGINT AS links_prior_7d,
       sum(past.n)::BIGINT AS links_to_date
FROM days JOIN days AS past USING (target_domain) WHERE past.crawl_date <= days.crawl_date GROUP BY 1, 2, 3
"""
