"""Schemas of the input tables and of the datasets that the jobs write.

All reads use an explicit schema: inference needs an extra scan and would parse a domain such as ``007`` as a number.
"""

_RAW_LINKS_SCHEMA = (
    "link_id bigint, source_domain string, target_domain string, source_url string, target_url string, "
    "crawl_date date, created_at timestamp"
)

TABLE_SCHEMAS = {
    "crawl_manifest": "entry_no bigint, archive_kind string, path string",
    "wat_lines": "file_name string, line_no bigint, line string, landed_at timestamp",
    "warc_files": "file_name string, landed_at timestamp, content binary",
    "pages": "page_id bigint, url string, html string",
    "crawl_links": _RAW_LINKS_SCHEMA,
    "newcomer_links": _RAW_LINKS_SCHEMA,
    "stored_links": (
        "link_id bigint, file_name string, source_url string, source_domain string, target_url string, "
        "target_domain string, is_homepage boolean, subsection string, country string, category string, "
        "is_ad_based boolean, created_at timestamp"
    ),
    "known_domains": (
        "domain_id bigint, domain string, homepage_ratio double, avg_subsections double, ad_based_ratio double, "
        "country_code string, created_at timestamp, updated_at timestamp"
    ),
    "domain_metrics": (
        "metric_id bigint, metric_name string, metric_value bigint, domain string, crawl_date date, "
        "created_at timestamp"
    ),
    "host_ips": "site string, ip bigint",
    "site_directory": "site string, category string",
    "ip_ranges": "ip_start bigint, ip_end bigint, country string",
    "suffix_rules": "suffix_rule string, list_section string",
    "lookup_files": "file_name string, content string",
}

_LINK_FIELDS = "link_pos int, crawl_date date, source_url string, source_domain string, target_url string, target_domain string"
_ATTRIBUTE_FIELDS = "country string, category string, is_ad_based boolean"

WARC_LINKS = f"file_name string, record_pos bigint, {_LINK_FIELDS}"
ENRICHED_WAT_LINKS = f"file_name string, line_no bigint, {_LINK_FIELDS}, is_homepage boolean, subsection string, {_ATTRIBUTE_FIELDS}"
SUMMARY_INPUT = (
    f"target_domain string, is_homepage boolean, subsection string, {_ATTRIBUTE_FIELDS}"
)
SITES = f"site string, {_ATTRIBUTE_FIELDS}"

# Composite keys that identify a link by its archive file and position within that file.
WAT_LINK_KEY = ("file_name", "line_no", "link_pos")
WARC_LINK_KEY = ("file_name", "record_pos", "link_pos")
