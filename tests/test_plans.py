"""Tests for the physical plan properties that determine whether a query scales to a large crawl."""

import re

import pytest

from hrefinery.crawl import Crawl
from hrefinery.jobs import selection
from hrefinery.operators import html_links, wat_links
from hrefinery.plans import graph, manifests, metrics, sites
from hrefinery.sources.warc import read_html_pages
from tests.helpers import assert_same_rows, get_query_plan


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def crawl(spark, tables):
    return Crawl(spark, tables)


def test_wat_lines_are_parsed_once_and_shuffled_without_raw_text(crawl):
    plan = get_query_plan(
        wat_links.external_links(crawl.table("wat_lines"), crawl.suffixes)
    )
    assert plan.count("parseJson") == get_plan_operators(plan).count("Exchange") == 1
    assert "line#" not in re.search(r"\) Exchange\nInput.*", plan)[0]
    assert "Python" not in plan and "Join" not in plan and "Sort" not in plan


def test_warc_link_extraction_is_single_pass_without_shuffle(crawl):
    pages_df = html_links.extract_hrefs(read_html_pages(crawl.table("warc_files")))
    plan = get_query_plan(html_links.external_links(pages_df, crawl.suffixes))
    assert (
        "Exchange" not in get_plan_operators(plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert get_plan_operators(plan).count("ArrowEvalPython") == 1


def test_file_filter_uses_pushdown_for_few_files_and_semi_join_for_many(
    crawl, monkeypatch
):
    files_df = (
        crawl.table("wat_lines")
        .select("file_name")
        .distinct()
        .orderBy("file_name")
        .limit(3)
    )
    filtered_df = selection.filter_by_files(crawl.wat_lines, files_df)
    monkeypatch.setattr(selection, "_MOST_NAMES_IN_FILTER", 2)
    joined_df = selection.filter_by_files(crawl.wat_lines, files_df)
    assert "PushedFilters: [In(file_name" in get_query_plan(
        filtered_df
    ) and "LeftSemi" in get_query_plan(joined_df)
    assert_same_rows(filtered_df, joined_df)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (metrics.top_domains, "target_domain:string,target_url:string"),
        (
            metrics.domain_daily_counts,
            "source_domain:string,target_domain:string,crawl_date:date",
        ),
        (
            graph.reciprocal_domain_pairs,
            "source_domain:string,target_domain:string,crawl_date:date",
        ),
    ],
)
def test_query_uses_one_column_pruned_scan_and_one_shuffle(
    spark, tables, query, columns
):
    plan = get_query_plan(query(spark, tables))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]
    assert get_plan_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        sites.site_country,
        sites.site_category,
        manifests.manifest_scan,
        metrics.metrics_summary_compact,
        metrics.category_country_breakdown,
    ],
)
def test_query_avoids_cartesian_and_nested_loop_joins(spark, tables, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(get_query_plan(query(spark, tables)))
    )
