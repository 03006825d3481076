"""Check that streaming results match batch results across micro-batches, out-of-order data and failure recovery."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.operators import summary
from hrefinery.operators.enrichment import SiteLookups
from hrefinery.plans import metrics_sql, streams_sql
from hrefinery.sinks.database import LINKS_TABLE, create_temp_database
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.tables import read_table, stream_table, table_path
from hrefinery.streaming import maintained
from hrefinery.streaming.ingest import ingest_wat_lines
from tests.helpers import Interrupted, assert_matches_sql, interrupted, to_sorted_rows
from tests.samples import TINY_CRAWL, make_wat_file_rows, make_wat_record


@pytest.fixture
def run_in_batches(spark, tables, tmp_path, monkeypatch):
    """Stream a table in three hash-split batches, failing after the second is merged but before Spark commits it."""

    def run(table_name, job):
        def write_batch(batch_index):
            batch_df = read_table(spark, tables, table_name).filter(
                F.pmod(F.hash("link_id"), F.lit(3)) == batch_index
            )
            batch_df.coalesce(1).write.parquet(
                table_path(str(tmp_path), table_name), mode="append"
            )

        def run_stream():
            return job(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1),
                f"{tmp_path}/state",
            )

        def merge_then_fail(*args, original_merge=maintained.merge_batch):
            original_merge(*args)
            raise Interrupted

        write_batch(0)
        run_stream()
        write_batch(1)
        with monkeypatch.context() as patches, pytest.raises(
            Exception, match="Interrupted"
        ):
            patches.setattr(maintained, "merge_batch", merge_then_fail)
            run_stream()
        write_batch(2)
        run_stream()
        return run_stream()

    return run


def test_daily_counts_match_batch_result(run_in_batches, tables):
    daily_counts = run_in_batches("crawl_links", maintained.maintain_daily_counts)
    assert_matches_sql(daily_counts, metrics_sql.DAILY_COUNTS, tables)


def test_page_links_match_batch_result(run_in_batches, tables):
    page_links = run_in_batches("crawl_links", maintained.maintain_page_links)
    assert_matches_sql(page_links, streams_sql.LATEST_PAGE_LINKS, tables)


def test_summary_has_one_snapshot_per_batch(run_in_batches, tables):
    snapshots = run_in_batches("stored_links", maintained.maintain_summary)
    assert to_sorted_rows(snapshots.select("batch_id", "metric_name")) == [
        (batch_id, "crawl_metrics") for batch_id in range(3)
    ]
    latest_summary = summary.from_json(
        snapshots.filter("batch_id = 2"), summary.FULL_SCHEMA
    )
    assert_matches_sql(
        summary.figures(latest_summary), metrics_sql.FULL_SUMMARY, tables
    )


def test_each_site_is_looked_up_once(spark, run_in_batches, tables, monkeypatch):
    crawl = Crawl(spark, tables)
    looked_up_sites = []
    original_attributes = SiteLookups.attributes

    def spy_attributes(lookups, sites):
        looked_up_sites.extend(row.site for row in sites.collect())
        return original_attributes(lookups, sites)

    monkeypatch.setattr(SiteLookups, "attributes", spy_attributes)
    sites = run_in_batches(
        "crawl_links",
        lambda *args: maintained.update_site_dimension(
            *args, crawl.suffixes, crawl.lookups
        ),
    )
    assert_matches_sql(sites, streams_sql.SITE_SIGHTINGS, tables)
    assert len(looked_up_sites) == len(set(looked_up_sites)) == sites.count()


@pytest.mark.parametrize("table", ["page links", "sites", "summary"])
def test_small_batch_does_not_rewrite_full_table(spark, tables, tmp_path, table):
    crawl = Crawl(spark, tables)
    source_table, job = {
        "page links": ("crawl_links", maintained.maintain_page_links),
        "sites": (
            "crawl_links",
            lambda *args: maintained.update_site_dimension(
                *args, crawl.suffixes, crawl.lookups
            ),
        ),
        "summary": ("stored_links", maintained.maintain_summary),
    }[table]

    def ingest_and_count_written_rows(links) -> int:
        links.write.parquet(table_path(str(tmp_path), source_table), mode="append")
        job(stream_table(spark, str(tmp_path), source_table), f"{tmp_path}/state")
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "state").rglob("write=*/*.parquet")
        )

    initial_count = ingest_and_count_written_rows(crawl.table(source_table))
    assert (
        100
        < initial_count
        < ingest_and_count_written_rows(crawl.table(source_table).limit(100))
        <= initial_count + 100
    )


@pytest.fixture
def landing(spark, frame, tmp_path):
    return Crawl(
        spark,
        str(tmp_path),
        suffix_rules=frame(TINY_CRAWL["suffix_rules"], "suffix_rules"),
    )


def test_multipart_wat_file_is_fully_ingested_and_late_lines_raise(
    spark, frame, landing, tmp_path
):
    store = IngestStore(spark, f"{tmp_path}/store")
    lines = make_wat_file_rows("f", *[make_wat_record(links=["http://b.com"])] * 12)

    def write_part(rows):
        frame(rows, "wat_lines").coalesce(1).write.parquet(
            table_path(str(tmp_path), "wat_lines"), mode="append"
        )

    write_part(lines[:5])
    write_part(lines[5:10])
    ingest_wat_lines(landing, store, files_per_batch=1)
    assert store.links().count() == 10
    write_part(lines[10:])
    with pytest.raises(Exception, match="more lines of f arrived"):
        ingest_wat_lines(landing, store)


def test_wat_ingest_is_idempotent_across_redelivery_and_restart(
    spark, frame, landing, tmp_path
):
    lines = frame(TINY_CRAWL["wat_lines"], "wat_lines")
    database = create_temp_database(spark)
    store = IngestStore(spark, f"{tmp_path}/store")

    def write_and_ingest(*file_names):
        batch_df = lines.filter(F.col("file_name").isin(*file_names))
        batch_df.write.parquet(table_path(str(tmp_path), "wat_lines"), mode="append")
        ingest_wat_lines(landing, store, database)

    write_and_ingest("two")
    with interrupted(database, "add_metrics"):
        write_and_ingest("one", "two")
    write_and_ingest("one", "bare")

    assert to_sorted_rows(
        store.links().select(
            "target_domain", F.isnull("crawl_date"), "is_homepage", "subsection"
        )
    ) == [
        ("007", False, False, "a"),
        ("news", True, True, "index.php"),
        *[("shop", False, True, "")] * 2,
    ]
    assert database.read(LINKS_TABLE).count() == 4
    metrics = to_sorted_rows(database.summaries().select("file_name", "metric_value"))
    domain_counts = [
        (name, json.loads(metric_json)["total_unique_domains"])
        for name, metric_json in metrics
    ]
    assert domain_counts == [("bare", 0), ("one", 2), ("two", 1)]
