"""Queries on WAT files, which describe each captured page as one line of JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.functions import urls
from hrefinery.jobs.validation import quarantine_wat_lines
from hrefinery.operators import wat_links
from hrefinery.sources.manifest import get_first_segments, get_segment_file_names
from hrefinery.workspace import checkpoint, run_with_metrics, new_folder


def wat_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status of each WAT line and quarantine rejected lines with their raw text."""
    crawl = Crawl(spark, tables)
    return quarantine_wat_lines(
        crawl.wat_lines, crawl.suffixes, new_folder(spark, "wat-validation")
    )


def wat_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the captured URLs with their domain, crawl date and link element count."""
    crawl = Crawl(spark, tables)
    return wat_links.pages(crawl.wat_lines, crawl.suffixes)


def wat_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all anchors from valid WAT records."""
    crawl = Crawl(spark, tables)
    return wat_links.extract_anchors(crawl.wat_lines, crawl.suffixes).drop(
        "crawl_date", "source_domain"
    )


def wat_external_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the WAT links whose target domain differs from their source domain."""
    crawl = Crawl(spark, tables)
    return wat_links.external_links(crawl.wat_lines, crawl.suffixes)


def wat_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines read, links kept and errors by type for each WAT file."""
    crawl = Crawl(spark, tables)
    return wat_links.compute_file_quality(
        wat_links.classify_link_elements(crawl.wat_lines, crawl.suffixes)
    )


def links_per_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the manifest with the landed WAT files and return per-file and total link counts."""
    crawl = Crawl(spark, tables)
    manifest_files = get_segment_file_names(
        spark, get_first_segments(crawl.manifest, "wat")
    )
    counts = wat_links.count_links_per_file(
        crawl.wat_lines, manifest_files, crawl.suffixes
    )
    counts, metrics = run_with_metrics(checkpoint, counts, total=F.sum("links"))
    return counts.withColumn("total_links", F.lit(metrics["total"]).cast("bigint"))


def anchor_outcomes_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Count each source domain's anchors by outcome: kept as an external link, or the reason for exclusion."""
    crawl = Crawl(spark, tables)
    return wat_links.count_outcomes_by_source(crawl.wat_lines, crawl.suffixes)


def url_domain_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct absolute URL in the WAT anchors into host, public suffix, label and site."""
    crawl = Crawl(spark, tables)
    hrefs = wat_links.extract_anchors(crawl.wat_lines, crawl.suffixes).selectExpr(
        "href AS url"
    )
    absolute_urls = hrefs.filter(urls.is_absolute(F.col("url"))).distinct()
    return crawl.suffixes.split(
        absolute_urls, "url", host="host", suffix="suffix", label="label", site="site"
    )


def anchor_text_index(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the anchor text of external links by target domain."""
    crawl = Crawl(spark, tables)
    return wat_links.aggregate_anchor_texts(crawl.wat_lines, crawl.suffixes)
