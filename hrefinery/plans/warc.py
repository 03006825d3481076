"""Queries on WARC archives and on tables of HTML pages."""

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.jobs.selection import filter_by_files
from hrefinery.jobs.validation import check_warc_files, quarantine_unreadable_pages
from hrefinery.operators import html_links
from hrefinery.sources import warc
from hrefinery.sources.manifest import get_first_segments, get_segment_file_names
from hrefinery.workspace import new_folder


def warc_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read the records of each WARC archive, stopping at the first corrupt record in that archive."""
    return warc.read_records(Crawl(spark, tables).warc_files)


def warc_file_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status of every WARC archive, quarantining those that must be downloaded again."""
    return check_warc_files(
        Crawl(spark, tables).warc_files, new_folder(spark, "warc-validation")
    )


def warc_html_responses(spark: SparkSession, tables: str) -> DataFrame:
    """The decoded HTML pages in the WARC archives; those that cannot be read are set aside."""
    pages = warc.read_html_pages(Crawl(spark, tables).warc_files, with_problems=True)
    return quarantine_unreadable_pages(pages, new_folder(spark, "warc-pages"))


def html_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Extract anchors from a table of raw HTML pages, in document order."""
    return html_links.extract_anchors(
        html_links.extract_hrefs(Crawl(spark, tables).pages.select("page_id", "html"))
    )


def warc_external_links(spark: SparkSession, tables: str) -> DataFrame:
    """The links on archived HTML pages that leave their domain; pages that cannot be read are set aside."""
    crawl = Crawl(spark, tables)
    pages = html_links.extract_hrefs(
        warc.read_html_pages(crawl.warc_files, with_problems=True)
    )
    return html_links.external_links(
        quarantine_unreadable_pages(pages, new_folder(spark, "warc-links")),
        crawl.suffixes,
    )


def warc_prefix_sample(
    spark: SparkSession, tables: str, max_bytes: int = 8192
) -> DataFrame:
    """Sample a crawl cheaply by extracting external links from the first ``max_bytes`` bytes of each archive."""
    crawl = Crawl(spark, tables)
    return _extract_external_links(
        crawl, warc.read_html_pages(crawl.warc_files, max_bytes=max_bytes)
    ).drop("crawl_date")


def warc_first_records_links(
    spark: SparkSession, tables: str, max_pages: int | None = 10
) -> DataFrame:
    """Preview each archive in the manifest by extracting external links from its first ``max_pages`` pages."""
    crawl = Crawl(spark, tables)
    listed_files = filter_by_files(
        crawl.warc_files,
        get_segment_file_names(spark, get_first_segments(crawl.manifest, "warc")),
    )
    return _extract_external_links(
        crawl, warc.read_html_pages(listed_files, max_pages=max_pages)
    ).drop("crawl_date")


def _extract_external_links(crawl: Crawl, pages: DataFrame) -> DataFrame:
    return html_links.external_links(html_links.extract_hrefs(pages), crawl.suffixes)
