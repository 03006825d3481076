"""DuckDB reference queries for the non-iterative queries in :mod:`hrefinery.plans.graph`."""

EDGES = """
SELECT source_domain, target_domain, count(*) AS links, count(DISTINCT source_url) AS source_pages,
       count(DISTINCT target_url) AS target_pages, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen
FROM crawl_links WHERE source_domain <> target_domain GROUP BY ALL
"""

DEGREES = f"""
WITH edges AS ({EDGES})
SELECT domain, coalesce(inbound.links, 0) AS inbound_links, coalesce(inbound.ends, 0) AS referring_domains,
       coalesce(outbound.links, 0) AS outbound_links, coalesce(outbound.ends, 0) AS linked_domains
FROM (SELECT target_domain AS domain, sum(links)::BIGINT AS links, count(*) AS ends FROM edges GROUP BY 1) AS inbound
FULL JOIN (SELECT source_domain AS domain, sum(links)::BIGINT AS links, count(*) AS ends FROM edges GROUP BY 1)
AS outbound USING (domain)
"""

RECIPROCAL_PAIRS = f"""
WITH edges AS ({EDGES})
SELECT forth.source_domain AS domain_a, forth.target_domain AS domain_b, forth.links AS links_a_to_b,
       back.links AS links_b_to_a, greatest(forth.first_seen, back.first_seen) AS mutual_since
FROM edges forth
JOIN edges back ON forth.source_domain = back.target_domain AND forth.target_domain = back.source_domain
WHERE forth.source_domain < forth.target_domain
"""

SIMILAR_PAIRS = """
WITH members AS (
    SELECT source_domain, target_domain, count(*) OVER (PARTITION BY source_domain) AS size
    FROM crawl_links GROUP BY source_domain, target_domain QUALIFY size >= 5
)
SELECT a.source_domain AS domain_a, b.source_domain AS domain_b, count(*) AS shared_targets,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (target_domain) WHERE a.source_domain < b.source_domain
GROUP BY domain_a, domain_b, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
"""

MIRROR_GROUPS = """
SELECT source_domain AS domain, min(source_domain) OVER same_set AS mirror_group, count(*) OVER same_set AS group_size,
       len(target_set) AS targets
FROM (SELECT source_domain, list_sort(list(DISTINCT target_domain)) AS target_set FROM crawl_links GROUP BY 1)
WHERE len(target_set) >= 5 WINDOW same_set AS (PARTITION BY target_set) QUALIFY group_size > 1
"""
