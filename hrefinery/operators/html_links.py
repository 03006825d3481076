"""Extract anchors and external links from DataFrames of HTML pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.functions.anchors import (
    decode_attribute_value,
    extract_href_attributes,
    extract_attribute_value,
)
from hrefinery.operators.suffixes import SuffixList


def extract_hrefs(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with ``hrefs``, the only part needed for link extraction."""
    return pages.withColumn("hrefs", extract_href_attributes("html")).drop("html")


def extract_anchors(page_hrefs: DataFrame) -> DataFrame:
    """Return one row per anchor with the page's other columns, a 1-based ``link_pos`` and the decoded ``href``."""
    return _decode_hrefs(_explode_raw_anchors(page_hrefs))


def external_links(page_hrefs: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Extract absolute links from archived pages where the target label is non-empty and differs from the page's.

    Links from pages with no URL or label are retained.
    """
    sources = suffixes.split(page_hrefs, "source_url", label="source_domain")
    href = F.col("href")
    candidates = _explode_raw_anchors(sources).filter(
        urls.is_absolute(href) | href.contains("&")
    )
    absolute_links = (
        _decode_hrefs(candidates)
        .filter(urls.is_absolute(href))
        .withColumnRenamed("href", "target_url")
    )
    return (
        suffixes.split(absolute_links, "target_url", label="target_domain")
        .filter("target_domain NOT IN ('', source_domain)")
        .select(
            "file_name",
            "record_pos",
            "link_pos",
            "crawl_date",
            "source_url",
            "source_domain",
            "target_url",
            "target_domain",
        )
    )


def _explode_raw_anchors(page_hrefs: DataFrame) -> DataFrame:
    page_cols = [name for name in page_hrefs.columns if name != "hrefs"]
    # With a plain explode, Spark adds a filter for empty arrays that scans every page a second time.
    exploded = page_hrefs.select(*page_cols, F.posexplode_outer("hrefs")).filter(
        "pos IS NOT NULL"
    )
    return exploded.select(
        *page_cols,
        F.expr("pos + 1 AS link_pos"),
        extract_attribute_value("col").alias("href")
    )


def _decode_hrefs(raw_anchors: DataFrame) -> DataFrame:
    # explode(array(...)) stops Spark from re-evaluating the Python UDF for every filter on the decoded value.
    return raw_anchors.withColumn(
        "href", F.explode(F.array(decode_attribute_value(F.col("href"))))
    )
