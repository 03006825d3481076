"""Approximate aggregations using fixed-size, mergeable sketches, for metrics too costly to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions.dates import format_month, month_start

# Log2 of the HyperLogLog register count; the standard errors are 0.8% and 1.2%, respectively.
_DAILY_PRECISION = 14
_PER_DOMAIN_PRECISION = 13
# With _COUNTERS_PER_SHARE / min_share counters, a frequent-items sketch's error is below min_share / 4 of the rows.
_COUNTERS_PER_SHARE = 12
_MERGE_GROUPS = 256


def _distinct_sketch(column: str, precision: int) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), precision)


def build_daily_target_sketches(links: DataFrame) -> DataFrame:
    """Compute daily link counts and HyperLogLog sketches of target domains and URLs, at most 16 KB each."""
    return links.groupBy("crawl_date").agg(
        F.count("*").alias("links"),
        _distinct_sketch("target_domain", _DAILY_PRECISION).alias("domains"),
        _distinct_sketch("target_url", _DAILY_PRECISION).alias("urls"),
    )


def estimate_unique_targets_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct targets per month and overall (``all``) from :func:`build_daily_target_sketches` output."""
    metrics = (
        F.coalesce(F.sum("links"), F.lit(0)).alias("links"),
        F.hll_sketch_estimate(F.hll_union_agg("domains")).alias("unique_domains"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("unique_urls"),
    )
    monthly = daily_sketches.groupBy(format_month("crawl_date").alias("period")).agg(
        *metrics
    )
    return monthly.unionByName(
        daily_sketches.agg(F.lit("all").alias("period"), *metrics)
    )


def estimate_referrers_per_domain(links: DataFrame) -> DataFrame:
    """Estimate the number of distinct referring domains and pages for each target domain."""
    return links.groupBy("target_domain").agg(
        F.count("*").alias("links"),
        F.hll_sketch_estimate(
            _distinct_sketch("source_domain", _PER_DOMAIN_PRECISION)
        ).alias("referring_domains"),
        F.hll_sketch_estimate(
            _distinct_sketch("source_url", _PER_DOMAIN_PRECISION)
        ).alias("referring_pages"),
    )


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``(value, estimate)`` for every value that occurs in at least ``min_share`` of the rows.

    The result has at most ``2 / min_share`` values, none of them below half the threshold. Partial sketches
    are merged in two stages so that no single task receives all of them.
    """
    num_counters = int(_COUNTERS_PER_SHARE / min_share)
    max_results = int(2 / min_share)
    return (
        df.select(
            value.alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Without a grouping key Spark would also combine the empty partitions, which fails.
        .groupBy(F.expr(f"merge_group div {_MERGE_GROUPS}"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (value, estimate)",
        )
        .filter(F.col("estimate") >= F.col("total") * (0.75 * min_share))
        .drop("total")
    )


def estimate_links_per_page_quantiles(
    links: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of links per page visit, with a rank error of at most 0.01 percentage points."""
    quantiles = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        links.groupBy("source_url", "crawl_date")
        .count()
        .groupBy(month_start("crawl_date").alias("crawl_month"))
        .agg(F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("sizes"))
        .select("crawl_month", F.explode("sizes").alias("percentile", "links_per_page"))
    )
