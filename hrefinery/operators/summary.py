"""Crawl summaries: a single row of scalar metrics and ranked lists of link counts.

The *full* summary is used in reports; the *compact* summary is stored with every load. Metrics are computed
over all link rows, including duplicates. Nulls are ignored and ``''`` counts as a value. A ranked list is a map
from item to count, ordered by count descending and then by item.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from hrefinery.operators.ranking import top_n_by_links

log = logging.getLogger(__name__)

FULL_SCHEMA = (
    "total_unique_domains bigint, homepage_ratio double, avg_subsections_per_domain double, "
    "top_domains map<string, bigint>, top_categories map<string, bigint>, "
    "geographic_distribution map<string, bigint>, ad_based_ratio double"
)
COMPACT_SCHEMA = (
    "total_unique_domains bigint, homepage_pct double, avg_subsections_per_domain double, "
    "top_categories map<string, bigint>, geographic_distribution map<string, bigint>"
)
TOP_N = 10

# Default values for missing required columns, applied only by fill_default_columns.
_DEFAULT_COLUMNS = {
    "target_domain": "example.org",
    "is_homepage": True,
    "subsection": "main",
}
_OPTIONAL_COLUMNS = {
    "category": "string",
    "country": "string",
    "is_ad_based": "boolean",
}

_COUNTER_KEYS = ("target_domain", "subsection", "category", "country")
_COUNTER_CONDITIONS = {
    "links": "true",
    "homepage_links": "is_homepage",
    "homepage_known": "is_homepage IS NOT NULL",
    "ad_links": "is_ad_based",
    "ad_known": "is_ad_based IS NOT NULL",
}
COUNTER_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in _COUNTER_KEYS),
        *(f"{n} bigint" for n in _COUNTER_CONDITIONS),
    ]
)


def fill_default_columns(links: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add missing required columns with defaults and return the result and their names. Existing nulls are kept."""
    missing_columns = [name for name in _DEFAULT_COLUMNS if name not in links.columns]
    if missing_columns:
        log.warning(
            "the links lack %s; filling with defaults", ", ".join(missing_columns)
        )
    return (
        links.select(
            "*",
            *(F.lit(_DEFAULT_COLUMNS[name]).alias(name) for name in missing_columns),
        ),
        missing_columns,
    )


def to_counters(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each link to a row of additive counters, which can be pre-aggregated and still give exact summaries."""
    null_columns = [
        f"{dtype}(NULL) AS {name}"
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in links.columns
    ]
    counters = [
        f"if({condition}, 1L, 0L) AS {name}"
        for name, condition in _COUNTER_CONDITIONS.items()
    ]
    return links.selectExpr("*", *null_columns).selectExpr(
        *by, *_COUNTER_KEYS, *counters
    )


def add_up(tallies: DataFrame) -> DataFrame:
    """Sum the counters by target domain, subsection, category and country."""
    return tallies.groupBy(*_COUNTER_KEYS).agg(*_counter_sums())


def full_summary(links: DataFrame) -> DataFrame:
    """Return one row of :data:`FULL_SCHEMA`. Ratios ignore null flags and are null if no non-null flags exist."""
    return full_summary_from_counters(to_counters(links))


def full_summary_from_counters(tallies: DataFrame) -> DataFrame:
    """Compute :func:`full_summary` from counter rows instead of links."""
    list_columns = {
        "top_domains": "target_domain",
        "top_categories": "category",
        "geographic_distribution": "country",
    }
    return _build_summary_inputs(
        tallies, (), list_columns, unabridged="geographic_distribution"
    ).agg(
        F.expr("count(target_domain) AS total_unique_domains"),
        F.expr(
            "try_divide(sum(homepage_links), sum(homepage_known)) AS homepage_ratio"
        ),
        F.expr(
            "avg(nvl2(target_domain, subsections, NULL)) AS avg_subsections_per_domain"
        ),
        *map(_collect_list, list_columns),
        F.expr("try_divide(sum(ad_links), sum(ad_known)) AS ad_based_ratio"),
    )


def compact_summary(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of :data:`COMPACT_SCHEMA` per group. The percentage is over all rows; empty input gives zeros."""
    return _compact_summary_with_count(links, by).drop("links")


def _compact_summary_with_count(links: DataFrame, by: Sequence[str]) -> DataFrame:
    list_columns = {"top_categories": "category", "geographic_distribution": "country"}
    return (
        _build_summary_inputs(to_counters(links, by), by, list_columns)
        .groupBy(*by)
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("count(target_domain) AS total_unique_domains"),
            F.expr(
                "nvl(try_divide(100 * sum(homepage_links), sum(links)), 0) AS homepage_pct"
            ),
            F.expr(
                "nvl(avg(nvl2(target_domain, subsections, NULL)), 0) AS avg_subsections_per_domain"
            ),
            *map(_collect_list, list_columns),
        )
    )


def file_metrics(links: DataFrame, files: DataFrame) -> DataFrame:
    """Return the link count for each file in ``files``, plus a JSON object with that count and its compact summary."""
    per_file = _compact_summary_with_count(links, ["file_name"])
    coalesced_lists = {
        name: F.coalesce(name, F.create_map()) for name in get_list_columns(per_file)
    }
    summaries = (
        files.join(per_file, "file_name", "left").fillna(0).withColumns(coalesced_lists)
    )
    return summaries.select("file_name", "links", _json_object(summaries.columns[1:]))


def to_json(summary: DataFrame) -> DataFrame:
    """Serialize a summary to a JSON object in ``metric_value``."""
    return summary.select(_json_object(summary.columns))


def from_json(snapshots: DataFrame, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the JSON in ``metric_value`` into summary columns, preceded by the ``keep`` columns."""
    return snapshots.select(
        *keep, F.from_json("metric_value", schema).alias("summary")
    ).select(*keep, "summary.*")


def figures(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a summary into ``(metric, place, item, amount)`` rows.

    Scalar metrics have ``place`` 0 and a null item; list entries are ranked from 1. A null ad ratio is omitted.
    """
    list_columns = get_list_columns(summary)
    metric_arrays = [
        (
            f"transform({ranked_entries_sql(name)}, (entry, index) -> {_metric_struct_sql(name, 'index + 1', 'entry.key', 'entry.value')})"
            if name in list_columns
            else f"array({_metric_struct_sql(name, '0', 'string(NULL)', name)})"
        )
        for name in summary.columns
        if name not in by
    ]
    rows = summary.selectExpr(*by, f"inline(concat({', '.join(metric_arrays)}))")
    return rows.filter("metric != 'ad_based_ratio' OR amount IS NOT NULL")


def get_list_columns(summary: DataFrame) -> list[str]:
    """Return the names of a summary's ranked list (map-typed) columns."""
    return [
        field.name for field in summary.schema if isinstance(field.dataType, MapType)
    ]


def ranked_entries_sql(name: str) -> str:
    """Build SQL for a map column's ``(key, value)`` entries in rank order. A null map gives an empty array."""
    return _sort_entries_sql(f"map_entries(nvl({name}, map()))")


def _json_object(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias(
        "metric_value"
    )


def _sort_entries_sql(entries: str) -> str:
    a_precedes_b = "a.value > b.value OR a.value = b.value AND a.key < b.key"
    return f"array_sort({entries}, (a, b) -> if({a_precedes_b}, -1, 1))"


def _metric_struct_sql(metric: str, rank: str, item: str, amount: str) -> str:
    return f"named_struct('metric', '{metric}', 'place', {rank}, 'item', {item}, 'amount', double({amount}))"


def _counter_sums() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _COUNTER_CONDITIONS]


def _collect_list(name: str) -> Column:
    entries = f"collect_list(struct(item AS key, amount AS value)) FILTER (WHERE list = '{name}')"
    return F.expr(f"map_from_entries({_sort_entries_sql(entries)}) AS {name}")


def _build_summary_inputs(
    tallies: DataFrame,
    by: Sequence[str],
    list_columns: dict[str, str],
    unabridged: str = "",
) -> DataFrame:
    """Build one row per target domain and one per list entry, so a single aggregation produces the summary.

    The counters are scanned once. Lists are truncated to their top N entries before being collected, except for
    the ``unabridged`` list, which is bounded by the number of country codes. Each of its items, like each domain,
    is ranked in its own partition and so always passes the top-N filter.
    """
    stack_args = ", ".join(
        [
            "'domains', target_domain, subsection",
            *(f"'{n}', {item}, NULL" for n, item in list_columns.items()),
        ]
    )
    counts = (
        tallies.selectExpr(
            *by,
            *_COUNTER_CONDITIONS,
            f"stack({len(list_columns) + 1}, {stack_args}) AS (list, item, subsection)",
        )
        .filter("item IS NOT NULL OR list = 'domains'")
        .groupBy(*by, "list", "item")
        .agg(F.count_distinct("subsection").alias("subsections"), *_counter_sums())
    )
    partition_keys = [
        *by,
        "list",
        F.expr(f"if(list IN ('domains', '{unabridged}'), item, '')"),
    ]
    return top_n_by_links(counts, partition_keys, "item", TOP_N).selectExpr(
        *by,
        "list",
        "item",
        "links AS amount",
        "subsections",
        "if(list = 'domains', item, NULL) AS target_domain",
        *(
            f"if(list = 'domains', {name}, NULL) AS {name}"
            for name in _COUNTER_CONDITIONS
        ),
    )
