"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each is a parenthesized subquery."""

from hrefinery.functions.text import WHITESPACE
from hrefinery.sources.lookups import DEFAULT_AD_SITES


def url_parts(urls_query: str) -> str:
    """Build SQL that parses each distinct URL of a single-column query into ``(url, host, suffix, label, site)``."""
    return rf"""(
    WITH authorities AS (
        SELECT DISTINCT url, regexp_extract(regexp_replace(url, '^([A-Za-z0-9+.-]+:)?//', ''), '^[^/?#]*') AS authority,
               string_split(authority, '@')[-1] AS address
        FROM ({urls_query}) AS urls(url) WHERE url IS NOT NULL
    ), hosts AS (
        SELECT url, coalesce(nullif(regexp_extract(address, '^\[[^\]]*\]'), ''), split_part(address, ':', 1)) AS raw,
               rtrim(trim(raw, '{WHITESPACE}'), '.') AS host, string_split(host, '.') AS names
        FROM authorities
    ), endings AS (
        SELECT DISTINCT host, n, names[-n:] AS ending FROM hosts, unnest(range(1, len(names) + 1)) AS lengths(n)
    ), spellings AS (
        SELECT host, n, lower(unnest([array_to_string(ending, '.'), '!' || array_to_string(ending, '.'),
                                      array_to_string(['*'] || ending[2:], '.')])) AS spelling
        FROM endings
    ), matches AS (
        SELECT host, coalesce(max(n - 1) FILTER (spelling LIKE '!%'), max(n)) AS n
        FROM spellings JOIN suffix_rules ON spelling = lower(suffix_rule) AND list_section = 'icann' GROUP BY host
    ), parts AS (
        SELECT url, host, if(n > 0, array_to_string(names[-n:], '.'), '') AS suffix,
               CASE WHEN n > 0 THEN coalesce(names[-n - 1], '')
                    WHEN len(names) = 4 AND names = [TRY_CAST(part AS UTINYINT)::VARCHAR FOR part IN names] THEN host
                    ELSE names[-1] END AS label
        FROM hosts LEFT JOIN matches USING (host)
    )
    SELECT *, if(label = '', NULL, lower(label || if(suffix = '', '', '.' || suffix))) AS site FROM parts
    )"""


def with_site(links: str, url_col: str = "target_url", output_col: str = "site") -> str:
    return f"""(
    SELECT links.*, parts.site AS {output_col}
    FROM {links} AS links LEFT JOIN {url_parts(f"SELECT {url_col} FROM {links}")} AS parts ON parts.url = links.{url_col}
    )"""


def with_url_features(links: str) -> str:
    """Build SQL that adds ``path`` and the strict and loose variants of the homepage flag and subsection."""
    return rf"""(
    SELECT *, path IN ('', '/', '/index.html', '/index.htm') AS homepage_strict,
           trim(path, '/') IN ('', 'index.html', 'index.htm', 'index.php') AS homepage_loose,
           nullif(regexp_extract(path, '[^/]+'), '') AS subsection_strict,
           regexp_extract(path, '[^/]+') AS subsection_loose
    FROM (
        SELECT *, target_url.regexp_replace('[\t\r\n]', '', 'g').regexp_extract('^[^?#]*')
                  .regexp_extract('^[A-Za-z0-9+.-]+://[^/]*(/.*)', 1).regexp_replace(';[^/]*$', '') AS path
        FROM {links}
    ))"""


MANIFEST_ENTRIES = r"""(
    SELECT archive_kind, row_number() OVER (PARTITION BY archive_kind ORDER BY entry_no) AS pos, trimmed AS path,
           'https://archive.example/' || trimmed AS url, string_split(trimmed, '/')[-1] AS file_name
    FROM (SELECT *, trim(path, E' \t\r\n') AS trimmed FROM crawl_manifest) WHERE trimmed <> ''
)"""

LISTED_WAT_FILES = (
    f"(SELECT DISTINCT file_name FROM {MANIFEST_ENTRIES} WHERE archive_kind = 'wat')"
)

AD_SITES = f"""(
    SELECT element ->> '$' AS ad_site
    FROM (SELECT unnest(json_extract(content, '$[*]')) AS element FROM lookup_files WHERE file_name = 'ad_domains.json')
    WHERE json_type(element) = 'VARCHAR'
    UNION SELECT unnest({list(DEFAULT_AD_SITES)}) WHERE 'ad_domains.json' NOT IN (SELECT file_name FROM lookup_files)
)"""

CATEGORY_RULES = """(
    SELECT row_number() OVER (ORDER BY min(member.id))::INT AS priority, member.key AS pattern,
           arg_max(member.value, member.id) ->> '$' AS category
    FROM lookup_files, json_each(content) AS member WHERE file_name = 'content_categories.json'
    GROUP BY member.key HAVING arg_max(member.type, member.id) = 'VARCHAR'
)"""

SITE_COUNTRIES = """(
    SELECT site, ip, min(nullif(country, '')) AS country FROM (
        SELECT * FROM (SELECT site, min(ip) AS ip FROM host_ips GROUP BY site)
        LEFT JOIN ip_ranges ON ip BETWEEN ip_start AND ip_end
        QUALIFY rank() OVER (PARTITION BY site ORDER BY ip_end - ip_start) = 1
    ) GROUP BY site, ip
)"""


def site_lookup_results(sites_query: str) -> str:
    """Build SQL that looks up the candidate categories, country and ad flag of each distinct non-null site.

    ``sites_query`` must return a single column.
    """
    return f"""(
    SELECT site,
           (SELECT min(nullif(d.category, '')) FROM site_directory d WHERE d.site = sites.site) AS directory_category,
           (SELECT arg_min(r.category, priority) FROM {CATEGORY_RULES} r WHERE contains(sites.site, pattern))
               AS pattern_category,
           CASE WHEN site LIKE '%.edu' THEN 'Education' WHEN site LIKE '%.gov' THEN 'Government'
                WHEN site LIKE '%.org' THEN 'Non-Profit'
                WHEN site LIKE '%shop%' OR site LIKE '%store%' THEN 'E-Commerce'
                WHEN site LIKE '%blog%' THEN 'Blog' WHEN site LIKE '%news%' THEN 'News' END AS heuristic_category,
           country, site IN {AD_SITES} AS is_ad_based
    FROM (SELECT DISTINCT * FROM ({sites_query}) AS given(site) WHERE site IS NOT NULL) AS sites
    LEFT JOIN {SITE_COUNTRIES} USING (site)
    )"""


def site_attributes(sites_query: str) -> str:
    return f"""(
    SELECT site, country, coalesce(directory_category, pattern_category, heuristic_category) AS category, is_ad_based
    FROM {site_lookup_results(sites_query)}
    )"""


def with_attributes(links: str) -> str:
    """Build SQL that enriches each link with its target's ``site``, ``country``, ``category`` and ``is_ad_based``."""
    return f"""(
    WITH located AS MATERIALIZED {with_site(links)}
    SELECT located.*, country, category, coalesce(is_ad_based, false) AS is_ad_based
    FROM located LEFT JOIN {site_attributes("SELECT site FROM located")} USING (site)
    )"""


def summary_metrics(links: str, compact: bool = False, by: str | None = None) -> str:
    """Build SQL for the full or compact summary as ``(metric, place, item, amount)``, optionally grouped by a column."""
    select_key, group_by_clause = (f"{by},", f"GROUP BY {by}") if by else ("", "")
    avg_subsections_expr = """count(DISTINCT (target_domain, subsection)) FILTER (target_domain || subsection IS NOT NULL)
                     / nullif(count(DISTINCT target_domain), 0)"""

    def build_scalar_sql(metric: str, agg_expr: str) -> str:
        return f"""SELECT {select_key} '{metric}' AS metric, 0 AS place, NULL::VARCHAR AS item, ({agg_expr})::DOUBLE AS amount
                   FROM summarised {group_by_clause}"""

    def build_top_n_sql(metric: str, column: str, max_rank: str = "10") -> str:
        counts_query = f"SELECT {select_key} {column} AS item, count(*) AS n FROM summarised WHERE item IS NOT NULL GROUP BY ALL"
        rank_expr = f"row_number() OVER (PARTITION BY {by or 'NULL'} ORDER BY n DESC, item)::INT"
        return f"SELECT {select_key} '{metric}', {rank_expr} AS place, item, n FROM ({counts_query}) QUALIFY place <= {max_rank}"

    queries = [
        build_scalar_sql("total_unique_domains", "count(DISTINCT target_domain)"),
        build_top_n_sql("top_categories", "category"),
    ]
    if compact:
        queries += [
            build_scalar_sql(
                "homepage_pct",
                "coalesce(100 * avg(coalesce(is_homepage, false)::INT), 0)",
            ),
            build_scalar_sql(
                "avg_subsections_per_domain", f"coalesce({avg_subsections_expr}, 0)"
            ),
            build_top_n_sql("geographic_distribution", "country"),
        ]
    else:
        queries += [
            build_scalar_sql("homepage_ratio", "avg(is_homepage::INT)"),
            build_scalar_sql("avg_subsections_per_domain", avg_subsections_expr),
            build_scalar_sql("ad_based_ratio", "avg(is_ad_based::INT)")
            + " HAVING amount IS NOT NULL",
            build_top_n_sql("top_domains", "target_domain"),
            build_top_n_sql("geographic_distribution", "country", max_rank="place"),
        ]
    return f"(WITH summarised AS MATERIALIZED (SELECT * FROM {links}) {' UNION ALL '.join(queries)})"
