"""Queries that run a job end to end, from archives to stored links and metrics, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.jobs import runs, schedule
from hrefinery.operators import summary
from hrefinery.schemas import WARC_LINK_KEY
from hrefinery.sinks.database import FolderDatabase, create_temp_database
from hrefinery.sinks.datasets import BUCKET
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sinks.summary_files import load_summary, read_report
from hrefinery.sources.manifest import get_first_segments
from hrefinery.workspace import new_folder


def full_crawl_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the main job on every WAT file in the manifest and return the saved summary."""
    output_path = new_folder(spark, "full-run")
    runs.run_full_crawl(Crawl(spark, tables), output_path, create_temp_database(spark))
    return summary.figures(load_summary(spark, output_path))


def listed_segments_run(spark: SparkSession, tables: str) -> DataFrame:
    """Process an explicit list of WAT files (here, all in the manifest) and return the stored enriched links."""
    crawl = Crawl(spark, tables)
    output_path = new_folder(spark, "listed-run")
    runs.run_listed_segments(
        crawl,
        get_first_segments(crawl.manifest, "wat"),
        output_path,
        create_temp_database(spark),
    )
    return (
        runs.get_listed_links_dataset(spark, output_path)
        .read()
        .drop("crawl_date", "load_id", BUCKET)
    )


def per_segment_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run a scheduled load and return the status and stored metrics of each listed WAT file."""
    crawl = Crawl(spark, tables)
    store = IngestStore(spark, new_folder(spark, "segment-run"))
    files = schedule.load_segments(
        crawl,
        get_first_segments(crawl.manifest, "wat"),
        store,
        create_temp_database(spark),
    )
    metrics = summary.from_json(
        files, summary.COMPACT_SCHEMA, keep=["file_name", "status", "links"]
    )
    return metrics.drop(*summary.get_list_columns(metrics))


def daily_scheduled_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job on the first three files, then on all files, and return the final report."""
    crawl = Crawl(spark, tables)
    store = IngestStore(spark, new_folder(spark, "daily-run"))
    schedule.run_daily(crawl, store, count=3)
    schedule.run_daily(crawl, store, count=None)
    return read_report(spark, store.path)


def shared_store_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize a shared store after each load and enrichment step: half the files on day 1, all files on day 2."""
    crawl = Crawl(spark, tables)
    store = IngestStore(spark, new_folder(spark, "cycle"))
    database = FolderDatabase(spark, f"{store.path}/snapshots")
    half_count = -(-get_first_segments(crawl.manifest, "wat").count() // 2)
    snapshots = []
    for day_no, file_count in enumerate((half_count, None), 1):
        schedule.load_segments(
            crawl, get_first_segments(crawl.manifest, "wat", file_count), store
        )
        snapshots.append(
            (runs.append_summary(store.links(), database), day_no, "loaded")
        )
        schedule.backfill_store(store, crawl.suffixes, crawl.lookups)
        snapshots.append(
            (runs.append_summary(store.links(), database), day_no, "enriched")
        )
    stages = spark.createDataFrame(
        snapshots, "load_id string, day_no int, stage string"
    )
    keys = ["day_no", "stage"]
    return summary.figures(
        summary.from_json(
            database.summaries().join(stages, "load_id"), summary.FULL_SCHEMA, keys
        ),
        keys,
    )


def warc_segment_run(spark: SparkSession, tables: str) -> DataFrame:
    """Process the WARC files in the manifest and return the stored raw links."""
    crawl = Crawl(spark, tables)
    output_path = new_folder(spark, "warc-run")
    runs.run_warc_segments(
        crawl,
        get_first_segments(crawl.manifest, "warc"),
        output_path,
        create_temp_database(spark),
    )
    link_cols = "source_url", "source_domain", "target_url", "target_domain"
    return (
        runs.get_warc_links_dataset(spark, output_path)
        .read()
        .select(*WARC_LINK_KEY, "output_name", *link_cols, BUCKET)
    )


def union_archive_links(spark: SparkSession, tables: str) -> DataFrame:
    """Union all WAT and WARC links into one stored table and return each link with its origin and a stable key."""
    return runs.store_all_links(
        Crawl(spark, tables), new_folder(spark, "archive-links")
    ).drop("created_at")
