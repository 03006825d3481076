"""Central access to a job's input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hrefinery import filesystem
from hrefinery.operators.enrichment import SiteLookups
from hrefinery.operators.suffixes import SuffixList
from hrefinery.schemas import TABLE_SCHEMAS
from hrefinery.sources import lookups, wat
from hrefinery.sources.tables import (
    read_table,
    repartition_small_scan,
    stream_table,
    table_path,
)


class Crawl:
    """Lazily loaded input tables for a crawl.

    Tables are read from ``<folder>/<name>.parquet`` unless overridden by a keyword argument, as in
    ``Crawl(spark, folder, warc_files=list_files(spark, landing))``. Jobs that process a list of WAT files read them
    from ``wat_folder`` if it is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        wat_folder: str | None = None,
        **tables: DataFrame,
    ):
        if unknown_tables := tables.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._folder = folder
        self.wat_folder = wat_folder
        self.given = tables
        if wat_folder is not None:
            self.given["wat_lines"] = wat.read_wat_files(
                wat.list_wat_folder(spark, wat_folder)
            )

    @property
    def folder(self) -> str:
        if self._folder is None:
            raise ValueError(
                "a table is needed that was not given, and there is no folder to read it from"
            )
        return self._folder

    def table(self, name: str) -> DataFrame:
        return (
            self.given[name]
            if name in self.given
            else read_table(self.spark, self.folder, name)
        )

    def table_if_present(self, name: str) -> DataFrame | None:
        in_folder = self._folder is not None and filesystem.exists(
            self.spark, table_path(self._folder, name)
        )
        return self.table(name) if in_folder or name in self.given else None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table in the tables folder as a streaming file source."""
        if name in self.given:
            raise ValueError(f"{name} can only be streamed from the folder of tables")
        return stream_table(self.spark, self.folder, name, files_per_batch)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("crawl_manifest")

    @cached_property
    def wat_lines(self) -> DataFrame:
        return repartition_small_scan(self.table("wat_lines"), "file_name", "line_no")

    @cached_property
    def warc_files(self) -> DataFrame:
        return repartition_small_scan(self.table("warc_files"), "file_name")

    @cached_property
    def pages(self) -> DataFrame:
        return repartition_small_scan(self.table("pages"), "page_id")

    @cached_property
    def links(self) -> DataFrame:
        """Raw links, with one row per anchor that points to an external domain."""
        return self.table("crawl_links")

    @cached_property
    def stored_links(self) -> DataFrame:
        """Previously loaded links, with their features and attributes as of load time."""
        return self.table("stored_links")

    @cached_property
    def suffixes(self) -> SuffixList:
        return SuffixList(self.table("suffix_rules"))

    @cached_property
    def ad_sites(self) -> DataFrame:
        return lookups.ad_sites(self.table("lookup_files"))

    @cached_property
    def category_rules(self) -> DataFrame:
        return lookups.category_rules(self.table("lookup_files"))

    @cached_property
    def lookups(self) -> SiteLookups:
        return SiteLookups(
            host_ips=self.table("host_ips"),
            ip_ranges=self.table("ip_ranges"),
            directory=self.table("site_directory"),
            category_rules=self.category_rules,
            ad_sites=self.ad_sites,
        )
