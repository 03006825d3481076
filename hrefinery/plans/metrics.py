"""Queries that count and summarise links, exactly or from sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.jobs.runs import recompute_summary
from hrefinery.operators import domains, sketches, summary, trends
from hrefinery.sinks.database import create_temp_database
from hrefinery.sinks.summary_files import (
    load_summary,
    read_report,
    save_summary,
    write_report,
)
from hrefinery.sources.tables import table_path
from hrefinery.workspace import checkpoint, new_folder


def recompute_stored_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the full summary of the stored links and read it back from its JSON snapshot in the database."""
    database = create_temp_database(spark)
    load_id = recompute_summary(table_path(tables, "stored_links"), database)
    snapshot = database.summaries().filter(F.col("load_id") == load_id)
    return summary.figures(summary.from_json(snapshot, summary.FULL_SCHEMA))


def metrics_summary_compact(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the compact summary (the format stored with each load) over all stored links."""
    return summary.figures(summary.compact_summary(Crawl(spark, tables).stored_links))


def metrics_per_stored_file(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the compact summary for each archive file in the link store."""
    links = Crawl(spark, tables).stored_links.filter("file_name IS NOT NULL")
    return summary.figures(
        summary.compact_summary(links, by=["file_name"]), by=["file_name"]
    )


def metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the text report for the stored links and return its lines."""
    output_dir = new_folder(spark, "report")
    write_report(summary.full_summary(Crawl(spark, tables).stored_links), output_dir)
    return read_report(spark, output_dir)


def metrics_save_and_load(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the full summary through Parquet and through CSV, and return both results."""
    output_dir = new_folder(spark, "metrics-files")
    full_summary = checkpoint(summary.full_summary(Crawl(spark, tables).stored_links))

    def round_trip(file_format: str) -> DataFrame:
        save_summary(full_summary, output_dir, file_format)
        loaded = load_summary(spark, output_dir, file_format)
        return summary.figures(loaded).select(
            F.lit(file_format).alias("file_format"), "*"
        )

    return round_trip("parquet").union(round_trip("csv"))


def top_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most linked domains and the share of their links that point to a homepage."""
    return domains.top_domains(Crawl(spark, tables).links)


def top_domains_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most linked domains in each category."""
    return domains.top_domains_per_category(Crawl(spark, tables).stored_links)


def top_subsections_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Return each domain's top ten subsections by deep link count."""
    return domains.top_subsections(Crawl(spark, tables).links)


def domain_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each target domain's homepage share, subsection count, advertising share and country."""
    return domains.build_domain_profiles(Crawl(spark, tables).stored_links)


def category_country_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Count links and distinct domains by category, by country, by both and in total."""
    return domains.category_country_breakdown(Crawl(spark, tables).stored_links)


def domain_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count outbound and inbound links per domain and day."""
    return trends.daily_counts(Crawl(spark, tables).links)


def monthly_link_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the main crawl metrics per month."""
    return trends.compute_monthly_metrics(Crawl(spark, tables).links)


def monthly_referrer_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Count the referring domains that each domain gained, kept and lost month over month."""
    return trends.compute_referrer_churn(Crawl(spark, tables).links)


def inbound_link_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily inbound links per domain, with rolling 7-day totals and a running total."""
    return trends.compute_inbound_trend(Crawl(spark, tables).links)


def approx_unique_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct target domains and URLs per month and overall, from stored daily sketches."""
    path = new_folder(spark, "daily-sketches")
    daily_sketches = sketches.build_daily_target_sketches(Crawl(spark, tables).links)
    daily_sketches.write.parquet(path)
    return sketches.estimate_unique_targets_by_period(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_referrers_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct referring domains and pages for each domain."""
    return sketches.estimate_referrers_per_domain(Crawl(spark, tables).links)


def approx_heavy_target_urls(
    spark: SparkSession, tables: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: URLs that receive at least ``share`` of all links. Avoids counting every URL."""
    heavy_hitters = sketches.find_heavy_hitters(
        Crawl(spark, tables).links, F.col("target_url"), share
    )
    return heavy_hitters.toDF("target_url", "estimated_links")


def approx_links_per_page_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper quantiles of external links per page for each month."""
    return sketches.estimate_links_per_page_quantiles(Crawl(spark, tables).links)
