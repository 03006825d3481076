"""Queries on the manifests that list a crawl's archive files."""

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.jobs import schedule
from hrefinery.sources import manifest
from hrefinery.workspace import new_folder


def manifest_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each manifest's archive URLs with their positions, file names and output names."""
    entries = manifest.parse_numbered_entries(Crawl(spark, tables).manifest)
    output_name = manifest.output_name("file_name").alias("output_name")
    return entries.select("archive_kind", "pos", "url", "file_name", output_name)


def manifest_crawls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crawls in each manifest with their sizes, flagging the manifest's current crawl."""
    return manifest.summarize_crawls(Crawl(spark, tables).manifest)


def pending_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the archive files in the manifest that have not been downloaded yet."""
    crawl = Crawl(spark, tables)
    downloaded_files = (
        crawl.table("wat_lines")
        .select("file_name")
        .union(crawl.table("warc_files").select("file_name"))
    )
    return manifest.find_pending_files(crawl.manifest, downloaded_files)


def collect_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the manifest's first three WAT entries for daily processing and return them."""
    return schedule.collect_segments(
        Crawl(spark, tables).manifest, new_folder(spark, "collector")
    ).drop("collected_at")
