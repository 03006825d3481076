"""Definitions of the persistent tables updated by the maintenance jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.functions.dates import format_month, to_utc_date
from hrefinery.functions.keys import hash_bucket
from hrefinery.schemas import TABLE_SCHEMAS
from hrefinery.sinks.datasets import BUCKET, TARGET_BUCKETS
from hrefinery.sinks.versioned import Partitioning, VersionedTable


def month_partition(day: date) -> str:
    """Return a date's ``YYYY-MM`` partition value for tables partitioned by month."""
    return f"{day.year:04d}-{day.month:02d}"


def raw_link_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the raw links table, partitioned by crawl month and sorted so date and domain lookups avoid a full scan."""
    partitioning = Partitioning(
        "crawl_month", format_month("crawl_date"), ["crawl_date", "source_domain"]
    )
    return VersionedTable(spark, path, TABLE_SCHEMAS["crawl_links"], partitioning)


def loaded_link_store(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Open the stored links table, partitioned by UTC load month so backfills rewrite only the affected months."""
    load_month = F.coalesce(format_month(to_utc_date("created_at")), F.lit("undated"))
    partitioning = Partitioning("load_month", load_month, ["target_domain"])
    return VersionedTable(
        spark,
        path,
        f"{TABLE_SCHEMAS['stored_links']}, backfilled_at timestamp",
        partitioning,
        initial,
    )


def target_link_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the stored links table, bucketed and sorted by target domain for fast single-domain lookups."""
    partitioning = Partitioning(
        BUCKET, hash_bucket("target_domain", TARGET_BUCKETS), ["target_domain"]
    )
    return VersionedTable(spark, path, TABLE_SCHEMAS["stored_links"], partitioning)


def domain_metrics_store(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Open the daily domain metrics table, partitioned by crawl month so recomputing rewrites only affected months."""
    partitioning = Partitioning("crawl_month", format_month("crawl_date"), ["domain"])
    return VersionedTable(
        spark,
        path,
        TABLE_SCHEMAS["domain_metrics"],
        partitioning,
        initial,
        serial="metric_id",
    )


def domain_register(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Open the known domains table, which has one row per domain with its link profile."""
    return VersionedTable(
        spark, path, TABLE_SCHEMAS["known_domains"], initial=initial, serial="domain_id"
    )


def open_segment_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of archive URLs most recently selected for processing."""
    return VersionedTable(
        spark,
        path,
        "pos bigint, url string, total_segments bigint, collected_at timestamp",
    )
