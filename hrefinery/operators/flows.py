"""Aggregate link flows between countries and between categories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.operators.categories import categorize_sites
from hrefinery.operators.geolocation import geolocate_sites
from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import checkpoint, materialize, run_with_metrics

UNKNOWN = "unknown"


def compute_country_flows(
    links: DataFrame, suffixes: SuffixList, host_ips: DataFrame, ip_ranges: DataFrame
) -> DataFrame:
    """Count links per pair of hosting countries, with each pair's share of the source country's links."""
    flows, _ = _aggregate_flows(
        links,
        suffixes,
        lambda sites: geolocate_sites(sites, host_ips, ip_ranges),
        "country",
    )
    source_total = F.sum("links").over(Window.partitionBy("source_country"))
    return flows.withColumn("source_share", F.col("links") / source_total)


def compute_category_flows(
    links: DataFrame, suffixes: SuffixList, directory: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count links per category pair. ``lift`` is the ratio of observed to expected links under independence."""
    flows, total = _aggregate_flows(
        links,
        suffixes,
        lambda sites: categorize_sites(sites, directory, rules),
        "category",
    )
    source_total = F.sum("links").over(Window.partitionBy("source_category"))
    target_total = F.sum("links").over(Window.partitionBy("target_category"))
    return flows.withColumn(
        "lift", (F.col("links") / source_total) * (F.lit(total) / target_total)
    )


def _aggregate_flows(
    links: DataFrame,
    suffixes: SuffixList,
    enrich_sites: Callable[[DataFrame], DataFrame],
    attribute: str,
) -> tuple[DataFrame, int]:
    """Return link counts by source and target ``attribute``, and their total. Pre-aggregates by host pair."""
    sides = ("source", "target")
    pair_counts = links.groupBy(
        *(urls.extract_raw_host(f"{side}_url").alias(side) for side in sides)
    ).count()
    pairs, metrics = run_with_metrics(materialize, pair_counts, total=F.sum("count"))
    hosts = pairs.select(F.explode(F.array(*sides)).alias("host")).distinct()
    hosts = checkpoint(suffixes.split(hosts, "host", site="site").dropna())
    lookup = prepare_lookup(
        hosts.join(enrich_sites(hosts.select("site").distinct()), "site").select(
            "host", attribute
        )
    )
    for side in sides:
        pairs = join_lookup(pairs.withColumnRenamed(side, "host"), lookup, ["host"])
        pairs = pairs.withColumnsRenamed(
            {"host": side, attribute: f"{side}_{attribute}"}
        )
    grouped = pairs.fillna(UNKNOWN).groupBy(*(f"{side}_{attribute}" for side in sides))
    return grouped.agg(F.sum("count").alias("links")), metrics["total"] or 0
