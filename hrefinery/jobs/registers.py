"""Keep the per-domain and per-site tables in sync with the link data."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.functions.dates import current_timestamp_literal
from hrefinery.operators import domains, trends
from hrefinery.operators.merge import upsert
from hrefinery.schemas import SITES
from hrefinery.sinks.datasets import read_dataset
from hrefinery.sinks.versioned import VersionedTable
from hrefinery.workspace import checkpoint


def upsert_domain_metrics(
    links: DataFrame,
    table: VersionedTable,
    domain: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Recompute and upsert daily inbound and outbound link counts, optionally for a single domain or day.

    New counts overwrite stored values. Existing rows are deduplicated by key, keeping the highest ``metric_id``.
    Only the affected months are read and rewritten. Returns their rows with an ``outcome`` column.
    """
    if day is not None:
        links = links.filter(F.col("crawl_date") == day)
    if domain is not None:
        links = links.filter(trends.involves_domain(domain))
    counts = trends.daily_counts(links)
    if domain is not None:
        counts = counts.filter(F.col("domain") == domain)
    months = table.partitions_to_rewrite(links)
    deduplicated = (
        table.read(months)
        .groupBy(*trends.DAILY_COUNT_KEY)
        .agg(
            *(
                F.max_by(name, "metric_id").alias(name)
                for name in ("metric_id", "metric_value", "created_at")
            )
        )
    )
    merged = upsert(
        deduplicated,
        counts,
        trends.DAILY_COUNT_KEY,
        "metric_id",
        table.last_serial(),
        current_timestamp_literal(),
    )
    table.replace(merged, months)
    return _read_merge_outcomes(table, months)


def refresh_domain_profiles(links: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert each target domain's profile into the table, and return all rows with their ``outcome``."""
    profiles = domains.build_domain_profiles(links).selectExpr(
        "target_domain AS domain",
        "homepage_ratio",
        "double(subsections) AS avg_subsections",
        "ad_based_ratio",
        "country_code",
    )
    existing = table.read()
    now = current_timestamp_literal()
    merged = upsert(
        existing, profiles, ["domain"], "domain_id", table.last_serial(), now
    )
    updated_at = F.when(F.col("outcome") == "kept", F.col("updated_at")).otherwise(now)
    table.replace(merged.withColumn("updated_at", updated_at))
    return _read_merge_outcomes(table)


def build_site_dimension(crawl: Crawl, output: str) -> DataFrame:
    """Overwrite ``<output>/sites`` with the attributes of every linked site, and return it."""
    attributes = crawl.lookups.attributes(
        checkpoint(crawl.suffixes.sites(crawl.links, "target_url"))
    )
    attributes.write.parquet(f"{output}/sites", mode="overwrite")
    return read_dataset(crawl.spark, f"{output}/sites", SITES)


def _read_merge_outcomes(
    table: VersionedTable, partitions: list[str] | None = None
) -> DataFrame:
    """Read the table with the ``outcome`` column, which upserts write to the data files but normal reads omit."""
    return replace(table, schema=f"{table.schema}, outcome string").read(partitions)
