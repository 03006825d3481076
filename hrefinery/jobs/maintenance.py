"""Load, deduplication, backfill and retention jobs for the link stores.

Each job rewrites only the affected partitions and commits them at the end, so an interrupted run
leaves the store unchanged.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions.dates import month_start, current_timestamp_literal
from hrefinery.jobs.selection import write_rejects
from hrefinery.operators import trends
from hrefinery.operators.enrichment import IS_BLANK, SiteLookups, fill_blank_attributes
from hrefinery.operators.joins import join_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.sinks.stores import month_partition
from hrefinery.sinks.versioned import VersionedTable
from hrefinery.workspace import checkpoint

DEFAULT_RETENTION_DAYS = 90


def store_by_month(
    links: DataFrame, store: VersionedTable, first_month: date, month_count: int = 12
) -> DataFrame:
    """Append raw links to a range of monthly partitions, writing out-of-range rows to ``<store>/rejected``.

    Returns the stored row count and date range for each partition, plus a row named ``rejected``.
    """
    start = F.lit(first_month.replace(day=1))
    in_range = (F.col("crawl_date") >= start) & (
        F.col("crawl_date") < F.add_months(start, month_count)
    )
    store.append(links.filter(in_range), rejected=links.filter(~in_range))

    aggregates = (
        F.count("*").alias("links"),
        F.min("crawl_date").alias("first_date"),
        F.max("crawl_date").alias("last_date"),
    )
    monthly_stats = (
        store.read()
        .groupBy(month_start("crawl_date").alias("range_start"))
        .agg(*aggregates)
    )
    partition_stats = (
        links.sparkSession.range(month_count, numPartitions=1)
        .select(F.add_months(start, F.col("id").cast("int")).alias("range_start"))
        .join(monthly_stats, "range_start", "left")
        .selectExpr(
            "concat('links_', date_format(range_start, 'yyyy_MM')) AS partition_name",
            "range_start",
            "add_months(range_start, 1) AS range_end",
            "nvl(links, 0) AS links",
            "first_date",
            "last_date",
        )
    )
    rejected_stats = store.read_rejected().agg(
        F.lit("rejected").alias("partition_name"), *aggregates
    )
    return partition_stats.unionByName(rejected_stats, allowMissingColumns=True)


def fetch_domain_day(store: VersionedTable, domain: str, day: date) -> DataFrame:
    """Return a domain's inbound and outbound links for one day, reading only that month's partition."""
    return trends.get_domain_links_for_day(
        store.read([month_partition(day)]), domain, day
    )


def expire_links(
    store: VersionedTable, today: date, retention_days: int = DEFAULT_RETENTION_DAYS
) -> None:
    """Delete raw links crawled ``retention_days`` or more days before ``today``.

    Older partitions are dropped without being read; only the cutoff month is rewritten.
    """
    cutoff_date = today - timedelta(days=retention_days)
    cutoff_month = month_partition(cutoff_date)
    boundary_links = store.read([cutoff_month])
    is_expired = F.col("crawl_date") <= cutoff_date
    older_months = [month for month in store.version().folders if month < cutoff_month]
    if older_months or not boundary_links.filter(is_expired).isEmpty():
        store.replace(boundary_links.filter(~is_expired), [*older_months, cutoff_month])


def deduplicate_loads(store: VersionedTable) -> DataFrame:
    """Keep only each file's earliest load, and return ``(file_name, rows_removed)``.

    A load is identified by ``(file_name, created_at)``. Rows with a null in either column are always kept.
    The report is also written to ``<store>/removed_loads``.
    """
    load_key = ["file_name", "created_at"]
    loads = store.read().dropna(subset=load_key).groupBy(*load_key).count()
    earliest_loads = loads.groupBy("file_name").agg(
        F.min("created_at").alias("created_at")
    )
    duplicate_loads = checkpoint(loads.join(earliest_loads, load_key, "left_anti"))
    months = store.partitions_to_rewrite(duplicate_loads)
    store.replace(
        join_lookup(
            store.read(months), duplicate_loads.select(*load_key), load_key, "left_anti"
        ),
        months,
    )
    removed_counts = duplicate_loads.groupBy("file_name").agg(
        F.sum("count").alias("rows_removed")
    )
    return write_rejects(
        removed_counts,
        f"{store.path}/removed_loads",
        "files that had been loaded again",
    )


def backfill_attributes(
    store: VersionedTable, suffixes: SuffixList, lookups: SiteLookups
) -> None:
    """Backfill target site attributes for links that have neither a country nor a category.

    ``backfilled_at`` is set on a row's first backfill. All other rows and columns are unchanged.
    """
    months = store.partitions_to_rewrite(store.read().filter(IS_BLANK))
    enriched = fill_blank_attributes(store.read(months), suffixes, lookups)
    backfilled_at = F.coalesce(
        "backfilled_at", F.when(F.col("backfilled"), current_timestamp_literal())
    )
    store.replace(
        enriched.withColumn("backfilled_at", backfilled_at).drop("backfilled"), months
    )
