"""DuckDB SQL equivalents of the queries in :mod:`hrefinery.plans.wat`."""

from hrefinery.functions.text import WHITESPACE
from hrefinery.plans.shared_sql import LISTED_WAT_FILES, url_parts

_HEADER_PATH = "/Envelope/WARC-Header-Metadata"
_RESPONSE_PATH = "/Envelope/Payload-Metadata/HTTP-Response-Metadata"

_PARSING_CTES = f"""
WITH documents AS MATERIALIZED (
    SELECT DISTINCT file_name, line_no, line, if(json_valid(line), line, NULL) AS doc FROM wat_lines
), fields AS MATERIALIZED (
    SELECT *, doc ->> '{_HEADER_PATH}/WARC-Target-URI' AS source_url, doc ->> '{_HEADER_PATH}/WARC-Date' AS stamp,
           json_extract(doc -> '{_RESPONSE_PATH}/HTML-Metadata/Links', '$[*]') AS elements
    FROM documents
), verdicts AS MATERIALIZED (
    SELECT fields.*, label AS source_domain, CASE
        WHEN trim(line, '{WHITESPACE}') = '' THEN 'blank'
        WHEN doc IS NULL THEN 'json'
        WHEN json_type(doc) <> 'OBJECT' OR json_type(doc, '/Envelope') <> 'OBJECT'
             OR json_type(doc, '{_HEADER_PATH}') <> 'OBJECT'
             OR json_type(doc, '/Envelope/Payload-Metadata') <> 'OBJECT' OR json_type(doc, '{_RESPONSE_PATH}') <> 'OBJECT'
             THEN 'other'
        WHEN coalesce(source_url, '') = '' THEN 'no_source'
        WHEN json_type(doc, '{_HEADER_PATH}/WARC-Target-URI') <> 'VARCHAR' OR label = '' THEN 'domain'
        WHEN json_type(doc, '{_RESPONSE_PATH}/HTML-Metadata') <> 'OBJECT'
             OR json_type(doc, '{_RESPONSE_PATH}/HTML-Metadata/Links') <> 'ARRAY' THEN 'other'
        ELSE 'ok' END AS status
    FROM fields LEFT JOIN {url_parts("SELECT source_url FROM fields")} ON url = source_url
), link_elements AS MATERIALIZED (
    SELECT *, coalesce(json_type(element, '/href'), 'NULL') AS href_type, CASE
        WHEN href_type = 'VARCHAR' THEN element ->> '/href'
        WHEN href_type = 'NULL' AND (element ->> '/path') = 'A@/href' AND json_type(element, '/url') = 'VARCHAR'
        THEN element ->> '/url' END AS href
    FROM (
        SELECT file_name, line_no, generate_subscripts(elements, 1)::INT AS link_pos, unnest(elements) AS element
        FROM verdicts WHERE status = 'ok'
    )
), captures AS (
    SELECT file_name, line_no, source_url, source_domain,
           if(json_type(doc, '{_HEADER_PATH}/WARC-Type') = 'VARCHAR', doc ->> '{_HEADER_PATH}/WARC-Type', NULL) AS record_type,
           if(strftime(try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = stamp,
              TRY_CAST(stamp[:10] AS DATE), NULL) AS crawl_date,
           coalesce(len(elements), 0)::INT AS link_elements
    FROM verdicts WHERE status = 'ok'
), anchors AS MATERIALIZED (
    SELECT file_name, line_no, link_pos, crawl_date, source_url, source_domain, href, label AS target_domain,
           regexp_extract(href, '//[^/?#]*') AS authority, CASE
        WHEN NOT regexp_matches(href, '^https?://') THEN 'not_absolute'
        WHEN label = '' THEN 'no_label'
        WHEN label = source_domain THEN 'same_domain'
        WHEN contains(authority, '[') <> contains(authority, ']') THEN 'malformed'
        ELSE 'kept' END AS outcome
    FROM link_elements JOIN captures USING (file_name, line_no)
    JOIN {url_parts("SELECT href FROM link_elements")} ON url = href
)
"""

LINE_STATUSES = f"{_PARSING_CTES} SELECT file_name, line_no, status FROM verdicts"

PAGES = f"{_PARSING_CTES} SELECT * FROM captures"

ANCHORS = f"{_PARSING_CTES} SELECT file_name, line_no, link_pos, source_url, href FROM anchors"

EXTERNAL_LINKS = f"""{_PARSING_CTES}
SELECT file_name, line_no, link_pos, crawl_date, source_url, source_domain, href AS target_url, target_domain
FROM anchors WHERE outcome = 'kept'
"""

FILE_QUALITY = f"""{_PARSING_CTES}, facts AS (
    SELECT file_name, line_no, status AS fact FROM verdicts
    UNION ALL SELECT file_name, line_no, outcome FROM anchors
    UNION ALL SELECT file_name, line_no, 'malformed' FROM link_elements
              WHERE json_type(element) IS DISTINCT FROM 'OBJECT' OR href_type NOT IN ('VARCHAR', 'NULL')
)
SELECT file_name, count(DISTINCT line_no) AS lines_read,
       count(DISTINCT line_no) FILTER (fact = 'kept') AS records_with_links, count(*) FILTER (fact = 'kept') AS links,
       count(*) FILTER (fact = 'json') AS json_errors, count(*) FILTER (fact = 'domain') AS domain_errors,
       count(*) FILTER (fact = 'malformed') AS link_errors, count(*) FILTER (fact = 'other') AS other_errors
FROM facts GROUP BY file_name
"""

LINKS_PER_FILE = f"""{_PARSING_CTES}
SELECT file_name, file_name IN {LISTED_WAT_FILES} AS listed, file_name IN (SELECT file_name FROM wat_lines) AS landed,
       (SELECT count(*) FROM anchors WHERE outcome = 'kept' AND anchors.file_name = files.file_name) AS links,
       (SELECT count(*) FROM anchors WHERE outcome = 'kept') AS total_links
FROM (SELECT file_name FROM wat_lines UNION {LISTED_WAT_FILES}) AS files
"""

ANCHOR_OUTCOMES = f"""{_PARSING_CTES}
SELECT source_domain, count(*) AS anchors, count(*) FILTER (outcome = 'not_absolute') AS not_absolute,
       count(*) FILTER (outcome = 'no_label') AS no_label, count(*) FILTER (outcome = 'same_domain') AS same_domain,
       count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'kept') AS kept
FROM anchors GROUP BY source_domain
"""

ANCHOR_TEXTS = rf"""{_PARSING_CTES}
SELECT target_domain, trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' ') AS anchor_text, count(*) AS links,
       count(DISTINCT source_domain) AS referring_domains,
       count(*) / sum(count(*)) OVER (PARTITION BY target_domain) AS domain_share
FROM (SELECT *, if(json_type(element, '/text') = 'VARCHAR', element ->> '/text', '') AS text FROM link_elements)
JOIN anchors USING (file_name, line_no, link_pos) WHERE outcome = 'kept' GROUP BY target_domain, anchor_text
"""

URL_PARTS = f"""{_PARSING_CTES} SELECT * FROM {url_parts("SELECT href FROM anchors WHERE outcome <> 'not_absolute'")}"""
