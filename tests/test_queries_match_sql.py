"""Check that every query expressible in SQL returns the same rows, columns and types as its reference SQL."""

import pytest

from hrefinery.plans import (
    audits,
    audits_sql,
    graph,
    graph_sql,
    manifests,
    manifests_sql,
    metrics,
    metrics_sql,
    runs,
    runs_sql,
    sites,
    sites_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    wat,
    wat_sql,
)
from hrefinery.sources.tables import table_path
from tests.helpers import assert_matches_sql, session_setting
from tests.odd_crawl import make_edge_case_crawl

CASES = {
    manifests.manifest_scan: manifests_sql.ARCHIVE_URLS,
    manifests.manifest_crawls: manifests_sql.CRAWL_SIZES,
    manifests.pending_segments: manifests_sql.PENDING_FILES,
    manifests.collect_segments: manifests_sql.FIRST_SEGMENTS,
    wat.wat_line_validation: wat_sql.LINE_STATUSES,
    wat.wat_pages: wat_sql.PAGES,
    wat.wat_anchors: wat_sql.ANCHORS,
    wat.wat_external_links: wat_sql.EXTERNAL_LINKS,
    wat.wat_file_quality: wat_sql.FILE_QUALITY,
    wat.links_per_segment: wat_sql.LINKS_PER_FILE,
    wat.anchor_outcomes_by_source: wat_sql.ANCHOR_OUTCOMES,
    wat.anchor_text_index: wat_sql.ANCHOR_TEXTS,
    wat.url_domain_parts: wat_sql.URL_PARTS,
    sites.url_features: sites_sql.URL_FEATURES,
    sites.ad_list_load: sites_sql.AD_SITES,
    sites.category_rules_load: sites_sql.CATEGORY_RULES,
    sites.site_country: sites_sql.SITE_COUNTRIES,
    sites.site_category: sites_sql.SITE_CATEGORIES,
    sites.site_attributes: sites_sql.SITE_ATTRIBUTES,
    sites.enrich_links: sites_sql.ENRICHED_LINKS,
    sites.first_url_per_domain: sites_sql.FIRST_URLS,
    sites.enrich_domains_by_label: sites_sql.ATTRIBUTES_BY_SITE_AND_LABEL,
    sites.enrichment_coverage: sites_sql.MONTHLY_COVERAGE,
    sites.ad_exposure_by_source: sites_sql.AD_EXPOSURE,
    sites.country_link_flows: sites_sql.COUNTRY_FLOWS,
    sites.category_link_flows: sites_sql.CATEGORY_FLOWS,
    sites.ambiguous_domain_labels: sites_sql.AMBIGUOUS_LABELS,
    metrics.recompute_stored_metrics: metrics_sql.FULL_SUMMARY,
    metrics.metrics_summary_compact: metrics_sql.COMPACT_SUMMARY,
    metrics.metrics_per_stored_file: metrics_sql.SUMMARY_PER_FILE,
    metrics.metrics_report: metrics_sql.REPORT,
    metrics.metrics_save_and_load: metrics_sql.SUMMARY_PER_FORMAT,
    metrics.top_domains: metrics_sql.TOP_DOMAINS,
    metrics.top_domains_per_category: metrics_sql.TOP_DOMAINS_PER_CATEGORY,
    metrics.top_subsections_per_domain: metrics_sql.TOP_SUBSECTIONS,
    metrics.domain_profiles: metrics_sql.DOMAIN_PROFILES,
    metrics.category_country_breakdown: metrics_sql.CATEGORY_COUNTRY_BREAKDOWN,
    metrics.domain_daily_counts: metrics_sql.DAILY_COUNTS,
    metrics.monthly_link_metrics: metrics_sql.MONTHLY_METRICS,
    metrics.monthly_referrer_churn: metrics_sql.REFERRER_CHURN,
    metrics.inbound_link_trend: metrics_sql.INBOUND_TREND,
    storage.write_links_by_target: storage_sql.STORED_LINKS,
    storage.write_links_bucketed: storage_sql.SOURCE_BUCKETS,
    storage.write_links_monthly: storage_sql.MONTHLY_PARTITIONS,
    storage.domain_day_links: storage_sql.BUSIEST_DAY_LINKS,
    storage.expire_old_links: storage_sql.RETENTION_BY_MONTH,
    storage.load_links_to_database: storage_sql.DATABASE_ROWS,
    storage.orphan_links: storage_sql.ORPHAN_LINKS,
    storage.drop_repeated_loads: storage_sql.FIRST_LOADS,
    storage.backfill_stored_enrichment: storage_sql.BACKFILLED_ATTRIBUTES,
    storage.upsert_domain_metrics: storage_sql.MERGED_DOMAIN_METRICS,
    storage.refresh_domain_profiles: storage_sql.REFRESHED_REGISTER,
    runs.full_crawl_run: runs_sql.LISTED_FILES_SUMMARY,
    runs.listed_segments_run: runs_sql.LISTED_FILES_LINKS,
    runs.per_segment_run: runs_sql.METRICS_PER_LISTED_FILE,
    runs.daily_scheduled_run: runs_sql.DAILY_REPORT,
    runs.shared_store_cycle: runs_sql.SNAPSHOTS_OF_TWO_DAYS,
    streams.incremental_wat_ingest: streams_sql.INGESTED_LINKS,
    streams.stream_domain_daily_counts: metrics_sql.DAILY_COUNTS,
    streams.stream_crawl_summary: metrics_sql.FULL_SUMMARY,
    streams.stream_new_sites: streams_sql.SITE_SIGHTINGS,
    streams.stream_latest_page_links: streams_sql.LATEST_PAGE_LINKS,
    graph.domain_edges: graph_sql.EDGES,
    graph.domain_degrees: graph_sql.DEGREES,
    graph.reciprocal_domain_pairs: graph_sql.RECIPROCAL_PAIRS,
    graph.similar_linking_domains: graph_sql.SIMILAR_PAIRS,
    graph.mirror_domain_groups: graph_sql.MIRROR_GROUPS,
    audits.ad_list_audit: audits_sql.AD_LIST_AUDIT,
    audits.stored_link_drift: audits_sql.DRIFT_PER_FILE,
    audits.load_delay_by_month: audits_sql.LOAD_DELAYS,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, frame, tables, tmp_path_factory) -> str:
    if request.param == "sample":
        return tables
    path = str(tmp_path_factory.mktemp("odd"))
    with session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        for name, rows in make_edge_case_crawl(seed=1).items():
            frame(rows, name).coalesce(2).write.parquet(table_path(path, name))
    return path


@pytest.fixture(scope="module")
def results(start_queries, folder):
    return start_queries(folder)


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(results, folder, query):
    assert_matches_sql(results[query].result(), CASES[query], folder)
