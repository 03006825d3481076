"""Link metrics over time. Links are grouped by event date (``crawl_date``), regardless of when they were loaded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrefinery.functions.dates import month_start
from hrefinery.operators.features import with_url_features
from hrefinery.operators.joins import join_lookup

DAILY_COUNT_KEY = ("domain", "crawl_date", "metric_name")


def daily_counts(links: DataFrame) -> DataFrame:
    """Count outbound and inbound links per domain and day, in long format. Zero counts are omitted."""
    unpivot_expr = "stack(2, source_domain, 'outbound_links_count', target_domain, 'inbound_links_count')"
    return (
        links.selectExpr("crawl_date", f"{unpivot_expr} AS (domain, metric_name)")
        .groupBy(*DAILY_COUNT_KEY)
        .agg(F.count("*").alias("metric_value"))
    )


def involves_domain(domain: str) -> Column:
    """Return a predicate matching links whose source or target is ``domain``."""
    return (F.col("source_domain") == domain) | (F.col("target_domain") == domain)


def get_domain_links_for_day(links: DataFrame, domain: str, day: date) -> DataFrame:
    """Return one day's links from and to a domain, with their ``direction``. Self-links appear once per direction."""
    return (
        links.filter((F.col("crawl_date") == day) & involves_domain(domain))
        .selectExpr(
            "*",
            "stack(2, 'outbound', source_domain, 'inbound', target_domain) AS (direction, domain)",
        )
        .filter(F.col("domain") == domain)
        .select(
            "link_id",
            "direction",
            "crawl_date",
            "source_domain",
            "target_domain",
            "source_url",
            "target_url",
        )
    )


def find_busiest_domain_day(links: DataFrame) -> tuple[str, date] | None:
    """Return the most linked domain and the day with the most links from or to it, or None for empty input."""
    top_domain = (
        links.groupBy("target_domain")
        .count()
        .orderBy(F.desc("count"), "target_domain")
        .first()
    )
    if top_domain is None:
        return None
    counts_by_day = (
        links.filter(involves_domain(top_domain.target_domain))
        .groupBy("crawl_date")
        .count()
    )
    return (
        top_domain.target_domain,
        counts_by_day.orderBy(F.desc("count"), "crawl_date").first().crawl_date,
    )


def compute_inbound_trend(links: DataFrame) -> DataFrame:
    """Count daily inbound links per domain, with trailing 7-day, prior 7-day and running totals.

    The window runs over daily counts, so even the most linked domain has only one row per day in its partition.
    """
    window = Window.partitionBy("target_domain").orderBy(F.unix_date("crawl_date"))
    total = F.sum("links")
    return (
        links.groupBy("target_domain", "crawl_date")
        .agg(F.count("*").alias("links"))
        .select(
            "*",
            total.over(window.rangeBetween(-6, 0)).alias("links_7d"),
            F.coalesce(total.over(window.rangeBetween(-13, -7)), F.lit(0)).alias(
                "links_prior_7d"
            ),
            total.over(window).alias("links_to_date"),
        )
    )


def compute_monthly_metrics(links: DataFrame) -> DataFrame:
    """Compute the main metrics per calendar month and the month-over-month change in link count."""
    links_with_month = with_url_features(links).withColumn(
        "crawl_month", month_start("crawl_date")
    )
    target_metrics = (
        links_with_month.groupBy("crawl_month", "target_domain", "subsection")
        .agg(F.count_if("is_homepage").alias("homepage_links"))
        .groupBy("crawl_month")
        .agg(
            F.count_distinct("target_domain").alias("target_domains"),
            F.count("subsection").alias("subsections"),
            F.sum("homepage_links").alias("homepage_links"),
        )
    )
    # Emit each source's link count for the following month as well, to avoid a self-join on month.
    stack_expr = (
        "stack(2, crawl_month, count, NULL, add_months(crawl_month, 1), NULL, count)"
    )
    source_metrics = (
        links_with_month.groupBy("crawl_month", "source_domain")
        .count()
        .selectExpr(f"{stack_expr} AS (crawl_month, now, before)")
        .groupBy("crawl_month")
        .agg(
            F.sum("now").alias("links"),
            F.count("now").alias("source_domains"),
            F.sum("before").alias("links_before"),
        )
    )
    return source_metrics.join(target_metrics, "crawl_month").selectExpr(
        "crawl_month",
        "links",
        "source_domains",
        "target_domains",
        "homepage_links / links AS homepage_ratio",
        "subsections / target_domains AS avg_subsections_per_domain",
        "links - links_before AS links_change",
    )


def compute_referrer_churn(links: DataFrame) -> DataFrame:
    """Count the referring domains that each domain gained, kept and lost since the previous month.

    Only sources crawled in both months are included, so an uncrawled source is never counted as lost.
    Each window partition holds one row per month, regardless of the number of links.
    """
    join_keys = ["source_domain", "crawl_month"]
    links_with_month = links.select(
        "source_domain", "target_domain", month_start("crawl_date").alias("crawl_month")
    )
    source_counts = links_with_month.groupBy(*join_keys).agg(
        F.count("*").alias("links")
    )
    recrawled_sources = (
        source_counts.withColumn(
            "again", _exists_in_adjacent_month(-1, "source_domain")
        )
        .filter("again")
        .select(*join_keys)
    )
    events = (
        links_with_month.distinct()
        .withColumn(
            "before", _exists_in_adjacent_month(-1, "source_domain", "target_domain")
        )
        .withColumn(
            "after", _exists_in_adjacent_month(1, "source_domain", "target_domain")
        )
        .selectExpr(
            "source_domain",
            "target_domain",
            """stack(2, crawl_month, if(before, 'kept', 'gained'),
                        add_months(crawl_month, 1), if(after, NULL, 'lost')) AS (crawl_month, event)""",
        )
        .dropna()
    )
    event_counts = (
        F.expr(f"count_if(event = '{event}') AS {event}")
        for event in ("gained", "kept", "lost")
    )
    comparable_events = join_lookup(
        events, recrawled_sources, join_keys, "left_semi", counts=source_counts
    )
    return comparable_events.groupBy("target_domain", "crawl_month").agg(*event_counts)


def _exists_in_adjacent_month(offset: int, *partition_keys: str) -> Column:
    """Check whether the key has a row in the previous (-1) or next (1) month. Assumes one row per key and month."""
    adjacent_month = F.lead("crawl_month", offset).over(
        Window.partitionBy(*partition_keys).orderBy("crawl_month")
    )
    return adjacent_month == F.add_months("crawl_month", offset)
