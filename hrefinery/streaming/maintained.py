"""Tables maintained incrementally from a stream of links.

Each job processes the available data, stops and returns its table's rows. Results do not depend on batch boundaries
or input order. Each batch appends a delta instead of rewriting the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.operators import summary, trends
from hrefinery.operators.enrichment import ATTRIBUTES, SiteLookups
from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.schemas import SITES
from hrefinery.sinks.database import SUMMARY_METRIC
from hrefinery.sinks.datasets import read_dataset
from hrefinery.sinks.versioned import VersionedTable
from hrefinery.streaming.batches import (
    MergeFunction,
    process_available_batches,
    merge_batch,
    read_merged,
)
from hrefinery.workspace import checkpoint


def maintain_daily_counts(links: DataFrame, path: str) -> DataFrame:
    """Maintain daily inbound and outbound link counts for each domain."""
    schema = "domain string, crawl_date date, metric_name string, metric_value bigint"

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("domain", "crawl_date", "metric_name").agg(
            F.sum("metric_value").alias("metric_value")
        )

    return _update_incrementally(
        links,
        VersionedTable(links.sparkSession, path, schema),
        trends.daily_counts,
        sum_counts,
    )


def maintain_summary(links: DataFrame, path: str) -> DataFrame:
    """Write a snapshot of the exact full summary after each batch, as ``(batch_id, metric_name, metric_value)``.

    Snapshots are computed from running counters, so earlier links are never reprocessed.
    """
    counters_table = VersionedTable(
        links.sparkSession, f"{path}/tallies", summary.COUNTER_SCHEMA
    )

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            counters_table,
            lambda: summary.to_counters(batch_df),
            batch_id,
            summary.add_up,
        )
        snapshot = summary.to_json(
            summary.full_summary_from_counters(counters_table.read())
        )
        output_df = snapshot.withColumns(
            {"metric_name": F.lit(SUMMARY_METRIC), "created_at": F.current_timestamp()}
        )
        output_df.write.parquet(
            f"{path}/snapshots/batch_id={batch_id}", mode="overwrite"
        )

    process_available_batches(links, path, publish_snapshot)
    schema = (
        "metric_name string, metric_value string, created_at timestamp, batch_id bigint"
    )
    return read_dataset(links.sparkSession, f"{path}/snapshots", schema)


def update_site_dimension(
    links: DataFrame, path: str, suffixes: SuffixList, lookups: SiteLookups
) -> DataFrame:
    """Update the site dimension with first-seen and last-seen dates. Attributes are looked up only for new sites."""
    table = VersionedTable(
        links.sparkSession,
        path,
        f"{SITES}, first_seen date, last_seen date, links bigint",
    )
    activity_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("links").alias("links"),
    )

    def compute_site_updates(batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch by site. Attributes are populated only the first time a site appears."""
        link_activity = batch_df.selectExpr(
            "target_url",
            "crawl_date AS first_seen",
            "crawl_date AS last_seen",
            "1 AS links",
        )
        hosts = link_activity.groupBy(
            urls.extract_raw_host("target_url").alias("host")
        ).agg(*activity_aggs)
        sites = suffixes.split(hosts, "host", site="site").filter("site IS NOT NULL")
        batch_sites = prepare_lookup(sites.groupBy("site").agg(*activity_aggs))
        existing_sites = join_lookup(
            table.read().select("site"), batch_sites, ["site"], "left_semi"
        )
        new_sites = checkpoint(
            batch_sites.rows.select("site").join(existing_sites, "site", "left_anti")
        )
        return batch_sites.rows.join(lookups.attributes(new_sites), "site", "left")

    def merge_site_updates(df: DataFrame) -> DataFrame:
        return df.groupBy("site").agg(
            *(F.max(name).alias(name) for name in ATTRIBUTES), *activity_aggs
        )

    return _update_incrementally(links, table, compute_site_updates, merge_site_updates)


def maintain_page_links(links: DataFrame, path: str) -> DataFrame:
    """Maintain each page's links as of its latest crawl date."""
    join_keys = ["source_url", "crawl_date"]
    schema = "source_url string, target_url string, crawl_date date, links bigint"

    def select_page_links(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(*join_keys, "target_url", "1L AS links")

    def count_latest_links(df: DataFrame) -> DataFrame:
        latest_dates = df.groupBy("source_url").agg(
            F.max("crawl_date").alias("crawl_date")
        )
        latest_links = join_lookup(df, latest_dates, join_keys, "left_semi")
        return latest_links.groupBy("source_url", "target_url", "crawl_date").agg(
            F.sum("links").alias("links")
        )

    return _update_incrementally(
        links,
        VersionedTable(links.sparkSession, path, schema),
        select_page_links,
        count_latest_links,
    )


def _update_incrementally(
    links: DataFrame,
    table: VersionedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
) -> DataFrame:
    process_available_batches(
        links,
        table.path,
        lambda batch_df, batch_id: merge_batch(
            table, lambda: compute_changes(batch_df), batch_id, merge
        ),
    )
    return read_merged(table, merge)
