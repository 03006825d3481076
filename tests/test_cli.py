import gzip
from pathlib import Path

import pytest

from hrefinery.cli import main, get_named_queries
from hrefinery.crawl import Crawl
from hrefinery.sinks import stores
from hrefinery.sinks.database import open_database
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.tables import table_path
from tests.helpers import to_sorted_rows
from tests.samples import TINY_CRAWL, make_html_record, make_wat_record, zipped


@pytest.fixture(scope="module")
def run(frame, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in TINY_CRAWL.items():
        frame(rows, name).write.parquet(table_path(tables_dir, name))

    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}"
            for name, value in ({"tables": tables_dir} | options).items()
        ]
        main([command, *flags])

    return run_command


def test_full_run_from_raw_files(run, tmp_path):
    (tmp_path / "wat").mkdir()
    (tmp_path / "wat" / "a.gz").write_bytes(
        gzip.compress(make_wat_record(links=["http://x.ads.web/"]).encode())
    )
    (tmp_path / "wat.paths.gz").write_bytes(gzip.compress(b"crawl/a.gz\n"))
    (tmp_path / "ad_domains.json").write_text('["ads.web"]')
    (tmp_path / "suffixes.dat").write_text("com\nweb\n")
    raw_inputs = {
        "manifest": "wat.paths.gz",
        "wat_folder": "wat",
        "lookup_folder": "",
        "suffix_list": "suffixes.dat",
    }
    run(
        "full-run",
        output=tmp_path / "out",
        database=tmp_path / "db",
        **{k: tmp_path / v for k, v in raw_inputs.items()},
    )
    report = (tmp_path / "out" / "metrics_report.txt").read_text()
    assert "- ads: 1 links" in report and "Ad-based domains ratio: 100.00%" in report


def test_listed_run_warc_run_and_recompute_share_a_database(spark, run, tmp_path):
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "a.warc.gz").write_bytes(
        zipped(make_html_record("http://b.com"))
    )
    paths = {"output": tmp_path / "out", "database": tmp_path / "db"}
    run("listed-run", segments='["x/one"]', **paths)
    run(
        "warc-run",
        segments='["x/a.warc.gz"]',
        warc_folder=tmp_path / "warc",
        max_mib=1,
        **paths,
    )
    run(
        "recompute",
        dataset=tmp_path / "out" / "links_by_target",
        database=paths["database"],
    )
    database = open_database(spark, str(paths["database"]))
    assert [
        database.loaded_links(table).count()
        for table in ("external_links", "raw_links")
    ] == [3, 1]
    assert database.summaries().count() == 2


def test_scheduled_and_streaming_loads_share_a_store(spark, run, tmp_path):
    run("collect", output=tmp_path, files=1, base_url="b")
    assert (
        stores.open_segment_table(spark, f"{tmp_path}/segments").read().first().url
        == "b/x/one"
    )
    run("load-segments", store=tmp_path, segments='{"segments": ["two"]}')
    run("daily", store=tmp_path, files="all")
    run("ingest", store=tmp_path)
    loads = to_sorted_rows(
        IngestStore(spark, str(tmp_path)).files().select("load_no", "file_name")
    )
    assert loads == [(1, "two"), (2, "bare"), (2, "one"), (3, "unlisted")]

    run("backfill", store=tmp_path)
    run("recompute", store=tmp_path, database=tmp_path / "db")
    assert (
        '"E-Commerce":2'
        in open_database(spark, f"{tmp_path}/db").summaries().first().metric_value
    )

    run("export", store=tmp_path, output=tmp_path / "tables")
    exported = Crawl(spark, f"{tmp_path}/tables")
    assert (
        exported.stored_links.filter("created_at IS NOT NULL")
        .select("link_id")
        .distinct()
        .count()
        == 5
    )
    assert to_sorted_rows(exported.links.select("target_domain")) == [
        ("007",),
        ("other",),
        ("shop",),
        ("shop",),
    ]


def test_fetches_record_via_index(spark, run, tmp_path):
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "a.warc.gz").write_bytes(
        zipped(make_html_record("x"), make_html_record("y", uri="http://b.com/"))
    )
    run("index-warc", folder=tmp_path / "warc", output=tmp_path / "out")
    run(
        "fetch-record",
        index=tmp_path / "out",
        url="http://b.com/",
        output=tmp_path / "record",
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/record").select("body")) == [
        (b'<a href="y">x</a>',)
    ]


def test_appended_files_are_compacted(run, tmp_path, capsys):
    for _ in range(2):
        run("store-by-target", store=tmp_path)
    run("compact", store=tmp_path, layout="by-target")
    assert capsys.readouterr().out.split()[1:] == ["2", "1"]


def test_monthly_store_commands(spark, run, tmp_path, capsys):
    store = tmp_path / "store"
    run("store-monthly", store=store, first_month="2024-01-15")
    run(
        "fetch-day",
        store=store,
        domain="shop",
        day="2024-01-01",
        output=tmp_path / "day",
    )
    run("expire", store=store, day="2024-06-30")
    assert spark.read.parquet(f"{tmp_path}/day").first().direction == "inbound"
    assert stores.raw_link_store(spark, str(store)).read().count() == 1
    expired_dirs = [
        Path(line)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(str(store))
    ]
    assert [
        file.parent.name
        for folder in expired_dirs
        for file in folder.rglob("*.parquet")
    ] == ["crawl_month=2024-01"]


@pytest.mark.parametrize(
    ("command", "open_store", "rows"),
    [
        ("upsert-metrics", stores.domain_metrics_store, 4),
        ("refresh-profiles", stores.domain_register, 1),
        ("backfill", stores.loaded_link_store, 1),
        ("drop-repeats", stores.loaded_link_store, 1),
    ],
)
def test_maintenance_commands_initialize_their_store(
    spark, run, tmp_path, command, open_store, rows
):
    run(command, store=tmp_path)
    assert open_store(spark, str(tmp_path)).read().count() == rows


def test_maintained_summary_and_named_query(spark, run, tmp_path, capsys):
    run("maintain", table="summary", store=tmp_path)
    run("query", name="top_domains")
    assert spark.read.parquet(f"{tmp_path}/snapshots").count() == 1
    assert "shop" in capsys.readouterr().out


def test_invalid_segment_list_exits_with_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("listed-run", segments="[1", output=tmp_path, database=tmp_path)
    assert exc_info.value.code == 2 and "not JSON" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "option"),
    [("query", {"name": "wat_pages"}), ("ingest", {"store": "unused"})],
)
def test_command_rejects_unsupported_raw_input(run, tmp_path, command, option):
    with pytest.raises(ValueError, match="tables"):
        run(command, wat_folder=tmp_path, **option)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_named_queries() if f"`{name}`" not in query_docs] == []
