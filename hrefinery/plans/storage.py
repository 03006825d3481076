"""Queries that write, merge and repair tables, then read back the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.functions.dates import month_start
from hrefinery.jobs import maintenance, registers
from hrefinery.jobs.validation import separate_orphan_links
from hrefinery.operators.enrichment import ATTRIBUTES
from hrefinery.operators.summary import compact_summary, to_json
from hrefinery.operators.trends import find_busiest_domain_day
from hrefinery.schemas import TABLE_SCHEMAS
from hrefinery.sinks import stores
from hrefinery.sinks.database import new_load_id, create_temp_database
from hrefinery.sinks.datasets import (
    BUCKET,
    SOURCE_BUCKETS,
    TARGET_BUCKETS,
    BucketedLinks,
)
from hrefinery.workspace import new_folder


def write_links_by_target(spark: SparkSession, tables: str) -> DataFrame:
    """Append homepage links, then all other links, to a dataset bucketed by target domain and read it back."""
    links = Crawl(spark, tables).stored_links
    path = new_folder(spark, "by-target")
    dataset = BucketedLinks(
        spark, path, TABLE_SCHEMAS["stored_links"], "target_domain", TARGET_BUCKETS
    )
    is_homepage = F.col("is_homepage").eqNullSafe(True)
    dataset.append(links.filter(is_homepage))
    dataset.append(links.filter(~is_homepage))
    return dataset.read().drop("file_name", "created_at", BUCKET)


def write_links_bucketed(spark: SparkSession, tables: str) -> DataFrame:
    """Write the raw links to 100 buckets and return each source domain's bucket with its link and target URL counts."""
    path = new_folder(spark, "by-source")
    dataset = BucketedLinks(
        spark, path, TABLE_SCHEMAS["crawl_links"], "source_domain", SOURCE_BUCKETS
    )
    dataset.append(Crawl(spark, tables).links)
    agg_exprs = F.count("*").alias("links"), F.count_distinct("target_url").alias(
        "target_urls"
    )
    return dataset.read().groupBy("source_domain", BUCKET).agg(*agg_exprs)


def write_links_monthly(
    spark: SparkSession, tables: str, first_month: date = date(2024, 1, 1)
) -> DataFrame:
    """Write the raw links to twelve monthly partitions and summarize each partition and the out-of-range rows."""
    store = stores.raw_link_store(spark, new_folder(spark, "by-month"))
    return maintenance.store_by_month(Crawl(spark, tables).links, store, first_month)


def domain_day_links(spark: SparkSession, tables: str) -> DataFrame:
    """Read the most linked domain's inbound and outbound links on its busiest day from a month-partitioned store."""
    links = Crawl(spark, tables).links
    store = stores.raw_link_store(spark, new_folder(spark, "by-month"))
    store.append(links)
    domain, day = find_busiest_domain_day(links) or ("", date.today())
    return maintenance.fetch_domain_day(store, domain, day)


def expire_old_links(spark: SparkSession, tables: str) -> DataFrame:
    """Apply 90-day retention relative to the latest crawl date and return monthly link counts before and after."""
    links = Crawl(spark, tables).links
    store = stores.raw_link_store(spark, new_folder(spark, "by-month"))
    store.append(links)
    maintenance.expire_links(
        store, today=links.agg(F.max("crawl_date")).first()[0] or date.today()
    )
    return (
        links.selectExpr("crawl_date", "false AS after")
        .union(store.read().selectExpr("crawl_date", "true"))
        .groupBy(month_start("crawl_date").alias("crawl_month"))
        .agg(
            F.expr("count_if(NOT after) AS links_before"),
            F.expr("count_if(after) AS links_kept"),
        )
        .selectExpr("*", "links_before - links_kept AS links_removed")
    )


def load_links_to_database(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stored links into the database, retry the same load, and return the rows of completed loads."""
    links = Crawl(spark, tables).stored_links
    database = create_temp_database(spark)
    load_id = new_load_id()
    metrics = to_json(compact_summary(links))
    for _attempt in range(2):
        database.load(load_id, links, ["link_id"], metrics)
    return database.loaded_links().drop("id", "load_id", "created_at")


def orphan_links(spark: SparkSession, tables: str) -> DataFrame:
    """Return the links quarantined because their source domain is missing from ``known_domains``."""
    crawl = Crawl(spark, tables)
    orphans = separate_orphan_links(
        crawl.links, crawl.table("known_domains"), new_folder(spark, "registered-links")
    )
    return orphans.select("link_id", "source_domain", "target_url", "crawl_date")


def drop_repeated_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the stored links by keeping only each file's first load, and return the remaining rows."""
    store = stores.loaded_link_store(
        spark, new_folder(spark, "link-store"), Crawl(spark, tables).stored_links
    )
    maintenance.deduplicate_loads(store)
    return store.read().select(
        "link_id", "file_name", "source_url", "target_url", "created_at"
    )


def backfill_stored_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the unenriched links and return the attributes of all stored links."""
    crawl = Crawl(spark, tables)
    store = stores.loaded_link_store(
        spark, new_folder(spark, "link-store"), crawl.stored_links
    )
    maintenance.backfill_attributes(store, crawl.suffixes, crawl.lookups)
    return store.read().select(
        "link_id", *ATTRIBUTES, F.isnotnull("backfilled_at").alias("backfilled")
    )


def upsert_domain_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert recomputed daily domain metrics and return the table with the merge outcome for each key."""
    crawl = Crawl(spark, tables)
    table = stores.domain_metrics_store(
        spark, new_folder(spark, "domain-metrics"), crawl.table("domain_metrics")
    )
    merged = registers.upsert_domain_metrics(crawl.links, table)
    old_id_expr = "if(outcome = 'inserted', NULL, metric_id) AS old_metric_id"
    return merged.selectExpr(
        "domain", "metric_name", "crawl_date", "metric_value", old_id_expr, "outcome"
    )


def refresh_domain_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert recomputed profiles into the domain table and return it with the merge outcome for each domain."""
    crawl = Crawl(spark, tables)
    table = stores.domain_register(
        spark, new_folder(spark, "domain-register"), crawl.table("known_domains")
    )
    merged = registers.refresh_domain_profiles(crawl.stored_links, table)
    old_id_expr = "if(outcome = 'inserted', NULL, domain_id) AS old_domain_id"
    profile_cols = "homepage_ratio", "avg_subsections", "ad_based_ratio", "country_code"
    return merged.selectExpr("domain", old_id_expr, *profile_cols, "outcome")
