"""Audit queries that identify the maintenance needed on lookup tables and link stores."""

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.operators import audits


def ad_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report which ad list entries match links, and how many links the malformed entries fail to flag."""
    crawl = Crawl(spark, tables)
    return audits.audit_ad_list(crawl.ad_sites, crawl.links, crawl.suffixes)


def stored_link_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report the drift in each loaded file's stored values, and whether the file needs a reload or a backfill."""
    crawl = Crawl(spark, tables)
    return audits.detect_drift_per_file(
        crawl.stored_links, crawl.suffixes, crawl.lookups
    )


def load_delay_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Report the delay between crawling and loading links, per crawl month."""
    return audits.compute_load_delays(Crawl(spark, tables).links)
