"""End-to-end job tests on a tiny crawl, covering stored output and recovery from interrupted runs."""

import gzip
import json

import pytest

from hrefinery import filesystem
from hrefinery.crawl import Crawl
from hrefinery.jobs import runs, schedule
from hrefinery.sinks import ingest_store
from hrefinery.sinks.database import (
    LINKS_TABLE,
    METRICS_TABLE,
    RAW_LINKS_TABLE,
    create_temp_database,
)
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sinks.summary_files import REPORT_FILE, load_summary
from hrefinery.sources import wat
from tests.helpers import interrupted, to_sorted_rows
from tests.samples import TINY_CRAWL, make_wat_record


@pytest.fixture(scope="module")
def crawl(spark, frame):
    return Crawl(
        spark, **{name: frame(rows, name) for name, rows in TINY_CRAWL.items()}
    )


@pytest.fixture
def database(spark):
    return create_temp_database(spark)


def read_snapshots(database) -> list[dict]:
    return [
        json.loads(row.metric_value)
        for row in database.summaries().orderBy("created_at", "file_name").collect()
    ]


def test_full_run_overwrites_files_and_appends_to_database(
    spark, crawl, database, tmp_path
):
    runs.run_full_crawl(crawl, str(tmp_path), database)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/missing_files")) == [
        ("lost",)
    ]
    load_id = runs.run_full_crawl(crawl, str(tmp_path), database, file_count=2)

    columns = "target_domain", "country", "category", "is_ad_based"
    expected = [("007", None, None, False), *[("shop", "XA", "E-Commerce", True)] * 2]
    assert (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/links").select(*columns))
        == expected
    )
    assert (
        to_sorted_rows(
            database.loaded_links().filter(f"load_id = '{load_id}'").select(*columns)
        )
        == expected
    )
    assert [
        snapshot["total_unique_domains"] for snapshot in read_snapshots(database)
    ] == [3, 2]
    assert load_summary(spark, str(tmp_path)).first().top_domains == {
        "shop": 2,
        "007": 1,
    }
    assert "Ad-based domains ratio: 66.67%" in (tmp_path / REPORT_FILE).read_text()
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/file_quality").select(
            "file_name", "json_errors"
        )
    ) == [("one", 1)]


def test_full_run_with_empty_input_stores_no_links(crawl, database, tmp_path):
    runs.run_full_crawl(crawl, str(tmp_path), database, file_count=0)
    (snapshot,) = read_snapshots(database)
    assert database.loaded_links().isEmpty()
    assert (snapshot["total_unique_domains"], snapshot["top_domains"]) == (0, {})


def test_listed_runs_append_links_and_summarize_per_run(
    spark, crawl, database, tmp_path
):
    runs.run_listed_segments(crawl, '["x/one", "y/one"]', str(tmp_path), database)
    with interrupted(database, "add_metrics"):
        runs.run_listed_segments(crawl, '["x/two"]', str(tmp_path), database)
    runs.run_listed_segments(crawl, '["x/two", "x/lost"]', str(tmp_path), database)
    stored_df = database.of_completed_loads(
        runs.get_listed_links_dataset(spark, str(tmp_path)).read()
    )
    expected = [("007", "a"), ("news", "index.php"), *[("shop", None)] * 2]
    assert to_sorted_rows(stored_df.select("target_domain", "subsection")) == expected
    assert [
        snapshot["total_unique_domains"] for snapshot in read_snapshots(database)
    ] == [2, 1]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/missing_files")) == [
        ("lost",)
    ]
    runs.recompute_summary(f"{tmp_path}/links_by_target", database)
    assert read_snapshots(database)[-1]["top_domains"] == {
        "shop": 2,
        "007": 1,
        "news": 1,
    }


def test_warc_run_reports_corrupt_files_and_continues(spark, crawl, database, tmp_path):
    runs.run_warc_segments(
        crawl, '["x/cut.warc.gz", "x/void.warc.gz", "x/lost"]', str(tmp_path), database
    )
    stored_df = runs.get_warc_links_dataset(spark, str(tmp_path)).read()
    assert to_sorted_rows(stored_df.select("output_name", "target_url")) == [
        ("links_cut", "http://b.com")
    ]
    assert to_sorted_rows(
        database.loaded_links(RAW_LINKS_TABLE).select("source_domain", "target_domain")
    ) == [("page", "b")]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/problems")) == [
        ("cut.warc.gz", 3, "bad_http_message"),
        ("cut.warc.gz", None, "damaged"),
        ("void.warc.gz", None, "empty"),
    ]


def test_link_keys_do_not_depend_on_other_files(spark, crawl, tmp_path):
    shared_tables = {name: crawl.table(name) for name in ("warc_files", "suffix_rules")}
    subset_crawl = Crawl(
        spark,
        wat_lines=crawl.table("wat_lines").filter("file_name = 'two'"),
        **shared_tables,
    )
    subset_rows = to_sorted_rows(
        runs.store_all_links(subset_crawl, str(tmp_path)).drop("created_at")
    )
    stored_df = runs.store_all_links(crawl, str(tmp_path))
    assert subset_rows and set(subset_rows) < set(
        to_sorted_rows(stored_df.drop("created_at"))
    )
    assert stored_df.select("created_at").dropna().distinct().count() == 1


def test_recompute_keeps_earlier_snapshots_and_fails_on_missing_dataset(
    crawl, database, tmp_path
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        runs.recompute_summary(f"{tmp_path}/links", database)
    for _ in range(2):
        crawl.stored_links.write.parquet(f"{tmp_path}/links", mode="append")
        runs.recompute_summary(f"{tmp_path}/links", database)
    assert [snapshot["top_domains"] for snapshot in read_snapshots(database)] == [
        {"shop": 1},
        {"shop": 2},
    ]


@pytest.mark.parametrize(
    "stop",
    ["before the file metrics", "before the database", "before the database's metrics"],
)
def test_interrupted_daily_run_resumes_without_data_loss_or_duplicates(
    spark, crawl, database, tmp_path, stop
):
    store = IngestStore(spark, str(tmp_path))
    failure_point = {
        "before the file metrics": (ingest_store, "file_metrics"),
        "before the database": (database, "load"),
        "before the database's metrics": (database, "add_metrics"),
    }[stop]
    with interrupted(*failure_point):
        schedule.run_daily(crawl, store, database, count=1)
    assert database.loaded_links().isEmpty()
    schedule.run_daily(crawl, store, database, count=None)

    assert (
        spark.read.parquet(f"{tmp_path}/links").count()
        == database.read(LINKS_TABLE).count()
        == 4
    )
    assert to_sorted_rows(store.files().select("file_name", "links")) == [
        ("bare", 0),
        ("one", 3),
        ("two", 1),
    ]
    metric_columns = "file_name", "metric_value"
    assert to_sorted_rows(
        database.read(METRICS_TABLE).select(*metric_columns)
    ) == to_sorted_rows(store.files().select(*metric_columns))
    assert "- Homepage ratio: 75.00%" in (tmp_path / REPORT_FILE).read_text()


def test_daily_run_with_no_new_files_rewrites_report_without_reading_links(
    spark, crawl, tmp_path, monkeypatch
):
    store = IngestStore(spark, str(tmp_path))
    report_path = tmp_path / REPORT_FILE
    schedule.run_daily(crawl, store)
    first_report = report_path.read_text()
    report_path.write_text("stale")
    monkeypatch.delattr(IngestStore, "links")
    schedule.run_daily(crawl, store)
    assert report_path.read_text() == first_report and "- shop: 2 links" in first_report


def test_loads_late_arriving_file(spark, crawl, tmp_path):
    store = IngestStore(spark, str(tmp_path))
    segments = '{"segments": ["x/one", "x/two"]}'
    partial_crawl = Crawl(
        spark,
        wat_lines=crawl.wat_lines.filter("file_name = 'one'"),
        suffix_rules=crawl.table("suffix_rules"),
    )

    def load_and_get_statuses(source):
        return to_sorted_rows(
            schedule.load_segments(source, segments, store).drop("metric_value")
        )

    assert load_and_get_statuses(partial_crawl) == [
        ("one", "loaded", 3),
        ("two", "missing", None),
    ]
    assert load_and_get_statuses(crawl) == [
        ("one", "already_loaded", 3),
        ("two", "loaded", 1),
    ]
    assert load_and_get_statuses(crawl) == [
        ("one", "already_loaded", 3),
        ("two", "already_loaded", 1),
    ]
    assert store.load_count() == 2 and store.links().count() == 4


class TestDownloadFolder:
    WHOLE = gzip.compress(
        "\n".join(
            make_wat_record(links=[f"http://site{n}.com"]) for n in range(500)
        ).encode()
    )
    LISTED = '["x/cut.gz", "x/fine.gz", "x/lost.gz", "x/text.gz"]'

    @pytest.fixture
    def folder(self, tmp_path):
        # Simulate corrupt downloads with truncated and non-gzip content.
        contents = {
            "cut": self.WHOLE[:-900],
            "fine": self.WHOLE,
            "text": b"503",
            "unlisted": b"not gzip either",
        }
        (tmp_path / "downloads").mkdir()
        for name, content in contents.items():
            (tmp_path / "downloads" / f"{name}.gz").write_bytes(content)
        return tmp_path / "downloads"

    @pytest.fixture
    def opened(self, monkeypatch):
        """Record the file names passed to check_wat_files, which every folder read calls first."""
        file_names = []
        check_wat_files = wat.check_wat_files

        def check_wat_files_spy(files_df):
            file_names.extend(row.file_name for row in files_df.collect())
            return check_wat_files(files_df)

        monkeypatch.setattr(wat, "check_wat_files", check_wat_files_spy)
        return file_names

    def test_corrupt_file_is_loaded_after_valid_redelivery(
        self, spark, crawl, folder, opened, tmp_path
    ):
        store = IngestStore(spark, f"{tmp_path}/store")

        def run_load():
            opened.clear()
            statuses_df = schedule.load_segments(
                Crawl(spark, wat_folder=str(folder), **crawl.given), self.LISTED, store
            )
            return [row[1:3] for row in to_sorted_rows(statuses_df)], sorted(opened)

        loaded = ("loaded", 500)
        already_loaded = ("already_loaded", 500)
        missing = ("missing", None)
        broken = ("broken", None)
        assert run_load() == (
            [broken, loaded, missing, broken],
            ["cut.gz", "fine.gz", "text.gz"],
        )
        assert store.links().count() == 500
        (folder / "cut.gz").write_bytes(self.WHOLE)
        (folder / "again").mkdir()
        (folder / "again" / "text.gz").write_bytes(self.WHOLE)
        assert run_load() == (
            [loaded, already_loaded, missing, loaded],
            ["cut.gz", "text.gz", "text.gz"],
        )
        assert run_load() == (
            [already_loaded, already_loaded, missing, already_loaded],
            [],
        )
        assert store.links().count() == 1500

    def test_listed_run_reports_corrupt_files_and_continues(
        self, spark, crawl, database, folder, opened, tmp_path
    ):
        folder_crawl = Crawl(spark, wat_folder=str(folder), **crawl.given)
        runs.run_listed_segments(folder_crawl, self.LISTED, str(tmp_path), database)
        assert database.loaded_links().count() == 500 and "unlisted.gz" not in opened
        corrupt_files_df = spark.read.parquet(f"{tmp_path}/broken_files")
        assert to_sorted_rows(corrupt_files_df) == [
            ("cut.gz", "cut_short"),
            ("text.gz", "bad_gzip"),
        ]
        assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/missing_files")) == [
            ("lost.gz",)
        ]


def test_loads_backfills_reports_and_exports_share_store_across_daily_runs(
    spark, frame, crawl, tmp_path
):
    store = IngestStore(spark, f"{tmp_path}/store")

    def get_categories(links_df):
        return to_sorted_rows(links_df.select("target_domain", "category"))

    schedule.run_daily(crawl, store, count=1)
    with interrupted(filesystem, "publish_text"):
        schedule.backfill_store(store, crawl.suffixes, crawl.lookups)
    schedule.backfill_store(store, crawl.suffixes, crawl.lookups)
    schedule.export_tables(store, f"{tmp_path}/tables")
    schedule.run_daily(crawl, store, count=None)
    shop_rows = [("shop", "E-Commerce")] * 2
    assert get_categories(store.links()) == [("007", None), ("news", None), *shop_rows]
    assert "- E-Commerce: 2 links" in (tmp_path / "store" / REPORT_FILE).read_text()

    updated_crawl = Crawl(
        spark,
        **crawl.given
        | {"site_directory": frame([("007.com", "Films")], "site_directory")},
    )
    schedule.backfill_store(
        store, updated_crawl.suffixes, updated_crawl.lookups, all_loads=True
    )
    assert get_categories(store.links()) == [
        ("007", "Films"),
        ("news", "Non-Profit"),
        *shop_rows,
    ]
    for _ in range(2):
        schedule.export_tables(store, f"{tmp_path}/tables")
    exported_df = Crawl(spark, f"{tmp_path}/tables").stored_links
    assert get_categories(exported_df.dropDuplicates(["link_id"])) == [
        ("007", None),
        ("news", "Non-Profit"),
        *shop_rows,
    ]
