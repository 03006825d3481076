"""DuckDB reference queries for :mod:`hrefinery.plans.manifests`."""

from hrefinery.plans.shared_sql import MANIFEST_ENTRIES

ARCHIVE_URLS = f"""
SELECT archive_kind, pos, url, file_name, 'links_' || replace(file_name, '.warc.gz', '') AS output_name
FROM {MANIFEST_ENTRIES}
"""

CRAWL_SIZES = f"""
SELECT archive_kind, split_part(path, '/', 2) AS crawl_id, count(*) AS entries, count(DISTINCT file_name) AS files,
       min(pos) AS first_pos, min(pos) = 1 AS is_current
FROM {MANIFEST_ENTRIES} GROUP BY ALL
"""

PENDING_FILES = f"""
SELECT archive_kind, file_name, min(pos) AS pos, arg_min(url, pos) AS url, count(*) AS times_listed
FROM {MANIFEST_ENTRIES}
WHERE file_name NOT IN (SELECT file_name FROM wat_lines UNION SELECT file_name FROM warc_files) GROUP BY ALL
"""

FIRST_SEGMENTS = f"""
SELECT pos, url, count(*) OVER () AS total_segments FROM {MANIFEST_ENTRIES} WHERE archive_kind = 'wat' AND pos <= 3
"""
