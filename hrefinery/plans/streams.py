"""Streaming queries that process all available data in a table and return the final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.operators import summary
from hrefinery.operators.enrichment import ATTRIBUTES
from hrefinery.sinks.datasets import BUCKET
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.tables import stream_table
from hrefinery.streaming import maintained
from hrefinery.streaming.ingest import ingest_wat_lines
from hrefinery.workspace import new_folder


def incremental_wat_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest each available WAT file exactly once and return the stored links."""
    store = IngestStore(spark, new_folder(spark, "ingest"))
    ingest_wat_lines(Crawl(spark, tables), store)
    return store.links().drop(*ATTRIBUTES, "load_no", BUCKET)


def stream_domain_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update each domain's daily inbound and outbound counts from a stream of links."""
    links = stream_table(spark, tables, "crawl_links")
    return maintained.maintain_daily_counts(links, new_folder(spark, "daily-counts"))


def stream_crawl_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the full summary from a stream of stored links and return the latest snapshot."""
    snapshots = maintained.maintain_summary(
        stream_table(spark, tables, "stored_links"), new_folder(spark, "summary")
    )
    return summary.figures(
        summary.from_json(
            snapshots.orderBy(F.desc("batch_id")).limit(1), summary.FULL_SCHEMA
        )
    )


def stream_new_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the site dimension from a stream of links, looking up each new site once."""
    crawl = Crawl(spark, tables)
    links = stream_table(spark, tables, "crawl_links")
    return maintained.update_site_dimension(
        links, new_folder(spark, "sites"), crawl.suffixes, crawl.lookups
    )


def stream_latest_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update each page's latest outbound links, handling out-of-order recrawls."""
    return maintained.maintain_page_links(
        stream_table(spark, tables, "crawl_links"), new_folder(spark, "page-links")
    )
