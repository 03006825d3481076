"""Empty input is valid: every query must run on empty tables without producing spurious rows."""

import pytest

from hrefinery.cli import get_named_queries
from hrefinery.schemas import TABLE_SCHEMAS
from hrefinery.sources.tables import table_path

# Row counts for the queries that return rows even when the input is empty.
EXPECTED_ROW_COUNTS = {
    "ad_list_audit": 9,
    "ad_list_load": 9,
    "approx_unique_targets": 1,
    "category_country_breakdown": 1,
    "daily_scheduled_run": 10,
    "full_crawl_run": 3,
    "metrics_report": 10,
    "metrics_save_and_load": 6,
    "metrics_summary_compact": 3,
    "recompute_stored_metrics": 3,
    "shared_store_cycle": 12,
    "stream_crawl_summary": 3,
    "write_links_monthly": 13,
}


@pytest.fixture(scope="module")
def results(start_queries, frame, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        frame([], name).write.parquet(table_path(tables_dir, name))
    return start_queries(tables_dir)


@pytest.mark.parametrize("query", list(get_named_queries().values()))
def test_query_on_empty_tables(results, query):
    assert results[query].result().num_rows == EXPECTED_ROW_COUNTS.get(
        query.__name__, 0
    )
