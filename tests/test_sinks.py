import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hrefinery import filesystem
from hrefinery.operators.summary import compact_summary, to_json
from hrefinery.sinks import database as databases
from hrefinery.sinks.datasets import BucketedLinks
from hrefinery.sinks.versioned import Partitioning, VersionedTable
from tests.helpers import assert_same_rows, interrupted, get_query_plan, to_sorted_rows
from tests.samples import make_stored_link


class TestBucketedLinks:
    SCHEMA = "id int, domain string"

    def test_edge_case_domains_round_trip_across_appends(self, spark, frame, tmp_path):
        rows = list(enumerate([None, "", "007", "7", "a", "A", "a/b=c%20", "ぬ", "a"]))
        dataset = BucketedLinks(spark, f"{tmp_path}/links", self.SCHEMA, "domain", 100)
        dataset.append(frame(rows[:5], self.SCHEMA))
        dataset.append(frame(rows[5:], self.SCHEMA))
        assert_same_rows(dataset.read().drop("domain_bucket"), rows)
        assert to_sorted_rows(dataset.read_domain("a")) == [(4, "a", 77), (8, "a", 77)]
        assert "PartitionFilters: [isnotnull(domain_bucket" in get_query_plan(
            dataset.read_domain("a")
        )

    def test_empty_append_writes_no_files(self, spark, frame, tmp_path):
        dataset = BucketedLinks(spark, f"{tmp_path}/links", self.SCHEMA, "domain", 100)
        dataset.append(frame([], self.SCHEMA))
        assert not list(tmp_path.iterdir()) and dataset.read().isEmpty()


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), "id bigint", Partitioning("ten", F.expr("id div 10"))
        )
        table.append(spark.range(30))
        return table

    def test_replace_overwrites_only_specified_partitions(self, spark, table):
        original_files = table.read(["0"]).inputFiles()
        table.append(spark.range(25, 35))
        table.replace(table.read(["1", "2"]).filter("id > 27"), ["1", "2"])
        assert [row[0] for row in to_sorted_rows(table.read())] == [
            *range(10),
            28,
            28,
            29,
            29,
            *range(30, 35),
        ]
        assert table.read(["0"]).inputFiles() == original_files
        assert sorted(Path(folder).name for folder in table.retired_folders()) == [
            "ten=1",
            "ten=2",
            "ten=2",
        ]

    def test_uncommitted_write_is_not_visible_and_can_be_retried(self, table):
        with interrupted(filesystem, "publish_text"):
            table.replace(table.read().filter("id < 5"))
        assert table.read().count() == 30
        table.replace(table.read().filter("id < 5"))
        assert table.read().count() == 5

    def test_rejects_partial_write_that_would_drop_initial_rows(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), "id bigint, note string", initial=spark.range(1)
        )
        assert to_sorted_rows(table.read()) == [(0, None)]
        with pytest.raises(ValueError, match="initial"):
            table.append(spark.range(2))

    def test_detects_concurrent_write_conflict(self, spark, table, monkeypatch):
        original_write = VersionedTable._write

        def write_with_concurrent_commit(self, *args):
            monkeypatch.undo()
            table.append(spark.range(100, 101))
            return original_write(self, *args)

        monkeypatch.setattr(VersionedTable, "_write", write_with_concurrent_commit)
        with pytest.raises(RuntimeError, match="another job"):
            table.replace(spark.range(1))
        assert table.read().count() == 31


class TestLoads:
    @pytest.fixture(params=["jdbc", "folder"])
    def database(self, request, spark, tmp_path):
        if request.param == "jdbc":
            return databases.create_temp_database(spark)
        return databases.open_database(spark, str(tmp_path))

    @pytest.fixture
    def links(self, frame):
        long_url = "ü\N{SLIGHTLY SMILING FACE} " * 20_000
        edge_case_link = make_stored_link(
            3,
            None,
            target_url=long_url,
            subsection="",
            is_homepage=None,
            is_ad_based=None,
        )
        return frame(
            [make_stored_link(1), make_stored_link(2), edge_case_link], "stored_links"
        )

    @staticmethod
    def load(database, load_id, links):
        database.load(load_id, links, ["link_id"], to_json(compact_summary(links)))

    @staticmethod
    def assert_holds(database, links):
        loaded_df = database.loaded_links()
        actual_df = loaded_df.drop("id", "load_id", "created_at")
        assert_same_rows(actual_df, links.select(*actual_df.columns))
        assert (
            loaded_df.filter("created_at IS NOT NULL").select("id").distinct().count()
            == links.count()
        )

    def test_load_is_idempotent(self, database, links):
        self.load(database, "it's one", links)
        self.load(database, "it's one", links)
        self.assert_holds(database, links)
        assert database.read(databases.LINKS_TABLE).count() == 3
        (snapshot,) = database.read(databases.METRICS_TABLE).collect()
        assert snapshot.metric_name == "crawl_metrics"
        assert json.loads(snapshot.metric_value)["total_unique_domains"] == 1

    def test_first_load_does_not_read_links_table(self, database, links, monkeypatch):
        tables_read, original_read = [], database.read
        monkeypatch.setattr(
            database,
            "read",
            lambda table: tables_read.append(table) or original_read(table),
        )
        self.load(database, "first", links)
        assert tables_read and databases.LINKS_TABLE not in tables_read

    def test_failed_load_is_not_visible_until_retry_succeeds(self, database, links):
        for load_id in ("abandoned", "retried"):
            with interrupted(database, "add_metrics"):
                self.load(database, load_id, links.filter("link_id = 2"))
        assert database.loaded_links().isEmpty()
        self.load(database, "retried", links)
        self.assert_holds(database, links)
        assert (
            database.read(databases.LINKS_TABLE).filter("load_id = 'retried'").count()
            == 3
        )

    def test_deduplicates_rows_from_retried_task(self, spark, database, links):
        self.load(database, "once", links)
        stored_df = database.read(databases.LINKS_TABLE)
        database.append(
            databases.LINKS_TABLE, spark.createDataFrame(stored_df.toArrow())
        )
        self.assert_holds(database, links)

    def test_missing_attribute_columns_use_defaults(self, database, links):
        self.load(database, "bare", links.drop("country", "category", "is_ad_based"))
        attributes = database.loaded_links().select(
            "country", "category", "is_ad_based"
        )
        assert to_sorted_rows(attributes) == [(None, None, False)] * 3
