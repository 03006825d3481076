"""Parse the lines of WAT files into pages, anchors and external links, entirely in the JVM.

The input is ``(file_name, line_no, line)`` and may contain duplicate lines. Rows are deduplicated
after parsing, so the single shuffle moves the extracted fields rather than the raw JSON. The shuffle
key is ``(file_name, line_no)``, so very large files do not cause partition skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls, variants
from hrefinery.functions.dates import parse_archive_date
from hrefinery.operators.joins import join_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import materialize

ERROR_STATUSES = ("json", "domain", "other")
ANCHOR_OUTCOMES = ("not_absolute", "no_label", "same_domain", "malformed", "kept")

_LINE_KEY = ["file_name", "line_no"]
_PAGE_COLUMNS = ["crawl_date", "source_url", "source_domain"]

# A value that does not match its type becomes null at its own level; the rest of the record is unaffected.
_RECORD_SCHEMA = """struct<Envelope: struct<
    `WARC-Header-Metadata`: struct<`WARC-Type`: variant, `WARC-Date`: string, `WARC-Target-URI`: variant>,
    `Payload-Metadata`: struct<`HTTP-Response-Metadata`: struct<`HTML-Metadata`: struct<
        Links: array<struct<href: variant, url: variant, path: string>>>>>>>"""
_RECORD_WITH_TEXT_SCHEMA = _RECORD_SCHEMA.replace(
    "path: string", "path: string, text: variant"
)
_ENVELOPE_PATH = ("Envelope",)
_HEADER_PATH = (*_ENVELOPE_PATH, "WARC-Header-Metadata")
_PAYLOAD_PATH = (*_ENVELOPE_PATH, "Payload-Metadata")
_RESPONSE_PATH = (*_PAYLOAD_PATH, "HTTP-Response-Metadata")
_HTML_PATH = (*_RESPONSE_PATH, "HTML-Metadata")
_LINKS_PATH = (*_HTML_PATH, "Links")


def validate_lines(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return each line's ``status``, with its raw text in ``line`` if the status is in :data:`ERROR_STATUSES`.

    ``blank``: whitespace only. ``json``: not a single valid JSON value, such as the archive's own header lines.
    ``other``: the record or one of its sections has the wrong type. ``no_source``: the source URL is missing.
    ``domain``: the source URL is not a string or has no domain label. Everything else is ``ok``.
    """
    rejected_text = F.when(F.col("status").isin(*ERROR_STATUSES), F.col("line"))
    return (
        _parse_lines(lines, suffixes)
        .select(*_LINE_KEY, "status", rejected_text.alias("line"))
        .distinct()
    )


def pages(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return one row per valid record of any type, with its URL, domain, date and number of link elements."""
    element_count = F.coalesce(F.array_size("elements"), F.lit(0)).alias(
        "link_elements"
    )
    records = _parse_valid_records(lines, suffixes)
    return records.select(
        *_LINE_KEY,
        "source_url",
        "source_domain",
        "record_type",
        "crawl_date",
        element_count,
    ).distinct()


def extract_anchors(
    lines: DataFrame, suffixes: SuffixList, href_only: bool = False
) -> DataFrame:
    """Return one row per anchor: ``{"href": ...}`` or, unless ``href_only``, ``{"path": "A@/href", "url": ...}``.

    ``link_pos`` is the 1-based position among all of the record's link elements, including images and forms.
    """
    return _explode_link_elements(
        _parse_valid_records(lines, suffixes),
        _href_field if href_only else _extract_href,
    ).filter("href IS NOT NULL")


def external_links(
    lines: DataFrame, suffixes: SuffixList, href_only: bool = False
) -> DataFrame:
    """Return the anchors with a well-formed absolute URL whose domain label differs from the page's.

    Duplicate links are preserved.
    """
    absolute_hrefs = _explode_link_elements(
        _parse_valid_records(lines, suffixes),
        _href_field if href_only else _extract_href,
        only_absolute=True,
    )
    return select_external_links(
        _with_outcome(absolute_hrefs.filter("href IS NOT NULL"), suffixes)
    )


def aggregate_anchor_texts(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Count external links and referring domains per target domain and anchor text.

    ``domain_share`` is the fraction of the target domain's links that use the text.
    Consecutive spaces, tabs and line breaks are collapsed to one space. Missing anchor text becomes ``''``.
    """
    records = _parse_valid_records(lines, suffixes, _RECORD_WITH_TEXT_SCHEMA)
    anchors = F.transform(
        "elements",
        lambda element: F.struct(
            _extract_href(element).alias("href"), variants.string_value(element.text)
        ),
    )
    absolute_anchors = F.filter(
        anchors, lambda anchor: urls.is_absolute(anchor.href)
    ).alias("anchors")
    per_line = records.select(*_LINE_KEY, "source_domain", absolute_anchors).distinct()
    links = _with_outcome(
        per_line.selectExpr("source_domain", "inline(anchors) AS (href, text)"),
        suffixes,
    )
    anchor_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\r\n]+", " ")
    ).alias("anchor_text")
    counts = materialize(
        links.filter("outcome = 'kept'")
        .groupBy("target_domain", anchor_text)
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("source_domain").alias("referring_domains"),
        )
    )
    totals = counts.groupBy("target_domain").agg(F.sum("links").alias("total"))
    return join_lookup(counts, totals, ["target_domain"]).selectExpr(
        *counts.columns, "links / total AS domain_share"
    )


def count_outcomes_by_source(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Count, per source domain, the anchors kept as external links and those rejected by each check."""
    counts = (
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
        for outcome in ANCHOR_OUTCOMES
    )
    classified_anchors = _with_outcome(extract_anchors(lines, suffixes), suffixes)
    return classified_anchors.groupBy("source_domain").agg(
        F.count("*").alias("anchors"), *counts
    )


def classify_link_elements(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Return one row per link element with its ``outcome``, in a single pass. A line without elements gets one row.

    Jobs materialize the result once and reuse it for :func:`select_external_links` and :func:`compute_file_quality`.
    """
    records = (
        _parse_lines(lines, suffixes)
        .withColumn("elements", F.expr("if(status = 'ok', elements, NULL)"))
        .withColumn(
            "bad_elements", F.array_size(F.filter("elements", _is_malformed_element))
        )
    )
    return _with_outcome(
        _explode_link_elements(
            records, _extract_href, "status", "bad_elements", only_absolute=True
        ),
        suffixes,
    )


def select_external_links(classified_elements: DataFrame) -> DataFrame:
    """Select the external links from the output of :func:`classify_link_elements`."""
    valid_links = classified_elements.filter("outcome = 'kept'")
    return valid_links.selectExpr(
        *_LINE_KEY, "link_pos", *_PAGE_COLUMNS, "href AS target_url", "target_domain"
    )


def compute_file_quality(classified_elements: DataFrame) -> DataFrame:
    """Count the lines read, the links extracted and the JSON, domain, link and other errors per file."""
    per_line = classified_elements.groupBy(*_LINE_KEY, "status", "bad_elements").agg(
        F.expr("count_if(outcome = 'kept') AS links"),
        F.expr("count_if(outcome = 'malformed') AS malformed"),
    )
    return per_line.groupBy("file_name").agg(
        F.expr("count(*) AS lines_read"),
        F.expr("count_if(links > 0) AS records_with_links"),
        F.expr("sum(links) AS links"),
        F.expr("count_if(status = 'json') AS json_errors"),
        F.expr("count_if(status = 'domain') AS domain_errors"),
        F.expr("sum(malformed + nvl(bad_elements, 0)) AS link_errors"),
        F.expr("count_if(status = 'other') AS other_errors"),
    )


def count_links_per_file(
    lines: DataFrame, listed_files: DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Count the external links of every file that is listed or has landed."""
    return (
        listed_files.selectExpr("file_name", "'listed' AS fact")
        .union(lines.selectExpr("file_name", "'landed'"))
        .union(external_links(lines, suffixes).selectExpr("file_name", "'link'"))
        .groupBy("file_name")
        .agg(
            F.expr("any(fact = 'listed') AS listed"),
            F.expr("any(fact = 'landed') AS landed"),
            F.expr("count_if(fact = 'link') AS links"),
        )
    )


def _parse_lines(
    lines: DataFrame, suffixes: SuffixList, record_schema: str = _RECORD_SCHEMA
) -> DataFrame:
    variants.allow_duplicate_json_keys(lines.sparkSession)
    line = F.col("line")
    json = F.col("json")
    target_uri = _field(*_HEADER_PATH, "WARC-Target-URI")
    parse_status = (
        F.when(line.rlike(r"\A\p{IsWhite_Space}*+\z"), "blank")
        .when(~variants.is_valid_json(json, line), "json")
        .when(
            F.isnull("record")
            | _has_type_mismatch(
                _ENVELOPE_PATH, _HEADER_PATH, _PAYLOAD_PATH, _RESPONSE_PATH
            ),
            "other",
        )
        .when(
            variants.is_absent_or_null(target_uri) | (target_uri.cast("string") == ""),
            "no_source",
        )
    )
    records = (
        lines.withColumn("json", variants.parse_json_with_checksum(line))
        .withColumn(
            "record", F.try_variant_get(json, variants.VALUE_PATH, record_schema)
        )
        .select(
            *_LINE_KEY,
            "line",
            parse_status.alias("status"),
            _has_type_mismatch(_HTML_PATH, _LINKS_PATH).alias("bad_links"),
            variants.string_value(target_uri).alias("source_url"),
            variants.string_value(_field(*_HEADER_PATH, "WARC-Type")).alias(
                "record_type"
            ),
            parse_archive_date(_field(*_HEADER_PATH, "WARC-Date")).alias("crawl_date"),
            _field(*_LINKS_PATH).alias("elements"),
        )
    )
    status = """CASE WHEN status IS NOT NULL THEN status
                     WHEN nvl(source_domain, '') = '' THEN 'domain'
                     WHEN bad_links THEN 'other'
                     ELSE 'ok' END"""
    return suffixes.split(records, "source_url", label="source_domain").withColumn(
        "status", F.expr(status)
    )


def _parse_valid_records(
    lines: DataFrame, suffixes: SuffixList, record_schema: str = _RECORD_SCHEMA
) -> DataFrame:
    return _parse_lines(
        lines.filter(F.col("line").contains("{")), suffixes, record_schema
    ).filter("status = 'ok'")


def _explode_link_elements(
    records: DataFrame,
    get_href: Callable[[Column], Column],
    *extra_columns: str,
    only_absolute: bool = False,
) -> DataFrame:
    """Deduplicate lines and explode them into one row per link element. ``href`` is null for non-anchors.

    ``only_absolute`` also sets non-absolute hrefs to null before the shuffle.
    """
    page_columns = [*_PAGE_COLUMNS, *extra_columns]
    hrefs = F.transform("elements", get_href)
    if only_absolute:
        hrefs = F.transform(hrefs, lambda href: F.when(urls.is_absolute(href), href))
    return (
        records.select(*_LINE_KEY, *page_columns, hrefs.alias("hrefs"))
        .repartition(*_LINE_KEY)
        .distinct()
        .select(*_LINE_KEY, *page_columns, F.posexplode_outer("hrefs"))
        .selectExpr(*_LINE_KEY, "pos + 1 AS link_pos", *page_columns, "col AS href")
    )


def _field_name(*path: str) -> str:
    return "record" + "".join(f".`{name}`" for name in path)


def _field(*path: str) -> Column:
    return F.col(_field_name(*path))


def _has_type_mismatch(*paths: tuple[str, ...]) -> Column:
    """Check whether any of the paths is present in the JSON, even as null, but does not match its schema type."""
    conditions = (
        f"{_field_name(*path)} IS NULL AND try_variant_get(json, '{variants.VALUE_PATH}.{'.'.join(path)}') IS NOT NULL"
        for path in paths
    )
    return F.expr(" OR ".join(conditions))


def _href_field(element: Column) -> Column:
    return variants.string_value(element.href)


def _extract_href(element: Column) -> Column:
    return F.when(
        ~variants.is_absent_or_null(element.href), variants.string_value(element.href)
    ).when(element.path == "A@/href", variants.string_value(element.url))


def _is_malformed_element(element: Column) -> Column:
    return element.isNull() | ~F.schema_of_variant(element.href).isin("STRING", "VOID")


def _with_outcome(hrefs: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Add ``target_domain`` and ``outcome``: the first check that the href fails, or ``kept`` if it passes all."""
    href = F.col("href")
    target_domain = F.col("target_domain")
    outcome = (
        F.when(href.isNull() | ~urls.is_absolute(href), "not_absolute")
        .when(target_domain == "", "no_label")
        .when(target_domain == F.col("source_domain"), "same_domain")
        .when(urls.has_unpaired_bracket(href), "malformed")
        .otherwise("kept")
    )
    return suffixes.split(hrefs, "href", label="target_domain").withColumn(
        "outcome", outcome
    )
