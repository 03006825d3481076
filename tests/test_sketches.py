"""Compare sketch estimates with exact counts on the links table and a synthetic table that saturates the sketches."""

import pytest

from hrefinery.plans import metrics
from tests.helpers import to_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["table", "built"])
def links(request, spark, tables, tmp_path_factory) -> str:
    if request.param == "table":
        return tables
    data_dir = str(tmp_path_factory.mktemp("links"))
    spark.range(300_000, numPartitions=5).selectExpr(
        "id AS link_id",
        "if(id < 9, '', string(id % 70001)) AS source_domain",
        "CASE WHEN id < 9 THEN 'lone' WHEN id % 3 = 0 THEN '' ELSE string(int(sqrt(id))) END AS target_domain",
        "string(int(pow(id, 0.7))) AS source_url",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(int(sqrt(id))) ELSE 'é' || id END AS target_url",
        "date_add(DATE '2024-01-30', int(id % 4)) AS crawl_date",
    ).write.parquet(f"{data_dir}/crawl_links.parquet")
    return data_dir


def assert_close(approx_rows, exact_rows):
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert min(approx_row[2:]) >= 1
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_unique_targets(spark, links):
    exact_sql = """SELECT coalesce(period, 'all'), count(*), count(DISTINCT target_domain), count(DISTINCT target_url)
               FROM (SELECT *, strftime(crawl_date, '%Y-%m') AS period FROM crawl_links) GROUP BY ROLLUP (period)"""
    assert_close(
        to_sorted_rows(metrics.approx_unique_targets(spark, links)),
        to_sorted_rows(run_sql(exact_sql, links)),
    )


def test_approx_referrers_per_domain(spark, links):
    exact_sql = """SELECT target_domain, count(*), count(DISTINCT source_domain), count(DISTINCT source_url)
               FROM crawl_links GROUP BY ALL"""
    assert_close(
        to_sorted_rows(metrics.approx_referrers_per_domain(spark, links)),
        to_sorted_rows(run_sql(exact_sql, links)),
    )


def test_approx_heavy_hitter_urls(spark, links):
    exact_counts = dict(
        to_sorted_rows(
            run_sql("SELECT target_url, count(*) FROM crawl_links GROUP BY ALL", links)
        )
    )
    total = sum(exact_counts.values())
    approx_counts = dict(to_sorted_rows(metrics.approx_heavy_target_urls(spark, links)))
    assert approx_counts.keys() >= {
        url for url, count in exact_counts.items() if count >= 0.001 * total
    }
    for url, estimate in approx_counts.items():
        assert exact_counts[url] >= 0.0005 * total >= abs(estimate - exact_counts[url])


def test_approx_links_per_page_quantiles(spark, links):
    exact_sql = """SELECT date_trunc('month', crawl_date)::DATE, list(size)
               FROM (SELECT crawl_date, source_url, count(*) AS size FROM crawl_links GROUP BY ALL) GROUP BY ALL"""
    counts_by_month = dict(to_sorted_rows(run_sql(exact_sql, links)))
    quantiles = to_sorted_rows(metrics.approx_links_per_page_quantiles(spark, links))
    assert [row[:2] for row in quantiles] == [
        (month, percentile) for month in counts_by_month for percentile in (50, 90, 99)
    ]
    for month, percentile, estimate in quantiles:
        assert estimate in counts_by_month[month]
        assert 100 * sum(count < estimate for count in counts_by_month[month]) <= (
            percentile + 0.5
        ) * len(counts_by_month[month])
        assert 100 * sum(count <= estimate for count in counts_by_month[month]) >= (
            percentile - 0.5
        ) * len(counts_by_month[month])
