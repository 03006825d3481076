"""Render a full crawl summary as a text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions.text import format_two_decimals
from hrefinery.operators.summary import ranked_entries_sql

_OPTIONAL_LISTS = {
    "Top Categories:": "top_categories",
    "Geographic Distribution:": "geographic_distribution",
}


def build_report_lines(summary: DataFrame) -> DataFrame:
    """Render each summary row as an array of report ``lines``, omitting empty optional sections."""
    basic_metrics = F.array(
        *map(F.lit, ["Crawl Metrics Report", "=" * 25, "", "Basic Metrics:"]),
        F.format_string("- Total unique domains: %d", "total_unique_domains"),
        F.format_string("- Homepage ratio: %s", _format_percentage("homepage_ratio")),
        F.format_string(
            "- Average subsections per domain: %s",
            format_two_decimals("avg_subsections_per_domain"),
        ),
        F.lit(""),
    )
    ad_ratio = F.array(
        F.format_string(
            "Ad-based domains ratio: %s", _format_percentage("ad_based_ratio")
        )
    )
    sections = F.array(
        basic_metrics,
        _format_list_section("Top Domains:", "top_domains"),
        *(
            F.when(F.size(name) > 0, _format_list_section(title, name))
            for title, name in _OPTIONAL_LISTS.items()
        ),
        F.when(F.isnotnull("ad_based_ratio"), ad_ratio),
    )
    return summary.select(F.flatten(F.array_compact(sections)).alias("lines"))


def _format_percentage(ratio_col: str) -> Column:
    return F.concat(format_two_decimals(F.col(ratio_col) * 100), F.lit("%"))


def _format_list_section(title: str, counts_col: str) -> Column:
    entries = F.transform(
        F.expr(ranked_entries_sql(counts_col)),
        lambda entry: F.format_string(
            "- %s: %d links", F.translate(entry.key, "\r\n", "  "), entry.value
        ),
    )
    return F.concat(F.array(F.lit(title)), entries, F.array(F.lit("")))
