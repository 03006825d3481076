"""Idempotent loading of links and metrics into database tables.

Spark commits each task independently, so a load cannot run in a single transaction. Instead every row has
a ``load_id``, and the load's rows in ``website_metrics`` are written last and act as its commit marker.
Row ids are derived from the load id and the row key, so a retry inserts only the missing rows. Each load
records its start in ``load_attempts``, so only retries have to scan the large tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hrefinery.functions.keys import row_key
from hrefinery.operators.features import with_blank_attributes
from hrefinery.operators.joins import join_lookup
from hrefinery.sinks.datasets import read_dataset
from hrefinery.sources.tables import create_empty_df
from hrefinery.workspace import get_application_folder, new_folder, runs_in_one_process

LINKS_TABLE = "external_links"
RAW_LINKS_TABLE = "raw_links"
METRICS_TABLE = "website_metrics"
ATTEMPTS_TABLE = "load_attempts"
SUMMARY_METRIC = "crawl_metrics"
RAW_LOAD_METRIC = "raw_link_count"

_COLUMNS = {
    LINKS_TABLE: (
        "source_url string, target_url string, target_domain string, is_homepage boolean, subsection string, "
        "country string, category string, is_ad_based boolean"
    ),
    RAW_LINKS_TABLE: "source_url string, target_url string, source_domain string, target_domain string",
    METRICS_TABLE: "file_name string, metric_name string, metric_value string",
    ATTEMPTS_TABLE: "table_name string",
}
_SCHEMAS = {
    table: f"id string, load_id string, {columns}, created_at timestamp"
    for table, columns in _COLUMNS.items()
}
_FILTER_COLUMNS = ("id", "load_id", "metric_name")


def new_load_id() -> str:
    return uuid4().hex


class Database(ABC):
    """Append-only tables, created on first use. A ``load_id`` must always identify the same rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, including rows from incomplete loads."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table. Their columns must match the table's exactly."""

    def load(
        self, load_id: str, links: DataFrame, key: Sequence[str], metrics: DataFrame
    ) -> None:
        """Idempotently write links, uniquely identified by the ``key`` columns, and then their summary metrics."""
        if self._ids(METRICS_TABLE, load_id).isEmpty():
            self._add_links(LINKS_TABLE, load_id, with_blank_attributes(links), key)
        self.add_metrics(load_id, metrics)

    def load_raw(self, load_id: str, links: DataFrame, key: Sequence[str]) -> None:
        """Write link URLs and domains, then write the row count to mark the load complete."""
        self._add_links(RAW_LINKS_TABLE, load_id, links, key)
        self.add_metrics(
            load_id,
            links.selectExpr("string(count(*)) AS metric_value"),
            RAW_LOAD_METRIC,
        )

    def add_metrics(
        self, load_id: str, metrics: DataFrame, metric_name: str = SUMMARY_METRIC
    ) -> None:
        """Write metrics with a JSON ``metric_value``. Expects a single row, or one row per ``file_name``."""
        if "file_name" not in metrics.columns:
            metrics = metrics.withColumn("file_name", F.lit(None).cast("string"))
        named_metrics = metrics.withColumn("metric_name", F.lit(metric_name))
        self._add(
            METRICS_TABLE,
            load_id,
            named_metrics,
            ["metric_name", "file_name"],
            only_missing=True,
        )

    def summaries(self) -> DataFrame:
        """Return the distinct ``crawl_metrics`` rows."""
        return (
            self.read(METRICS_TABLE)
            .filter(F.col("metric_name") == SUMMARY_METRIC)
            .distinct()
        )

    def loaded_links(self, table: str = LINKS_TABLE) -> DataFrame:
        """Return the deduplicated rows of completed loads.

        If an executor is lost just after a task commits, Spark retries the task and writes exact
        duplicates, which are dropped here.
        """
        return self.of_completed_loads(self.read(table)).distinct()

    def of_completed_loads(self, rows: DataFrame) -> DataFrame:
        """Filter a table or related dataset to rows whose ``load_id`` is null or belongs to a completed load."""
        completed_loads = (
            self.read(METRICS_TABLE)
            .selectExpr("load_id", "true AS completed")
            .distinct()
        )
        return (
            join_lookup(rows, completed_loads, ["load_id"])
            .filter("completed OR load_id IS NULL")
            .select(*rows.columns)
        )

    def _ids(self, table: str, load_id: str) -> DataFrame:
        return self.read(table).filter(F.col("load_id") == load_id).select("id")

    def _add_links(
        self, table: str, load_id: str, links: DataFrame, key: Sequence[str]
    ) -> None:
        is_retry = not self._ids(ATTEMPTS_TABLE, load_id).isEmpty()
        if not is_retry:
            attempt = self.spark.range(1, numPartitions=1).select(
                F.lit(table).alias("table_name")
            )
            self._add(
                ATTEMPTS_TABLE, load_id, attempt, ["table_name"], only_missing=False
            )
        self._add(table, load_id, links, key, only_missing=is_retry)

    def _add(
        self,
        table: str,
        load_id: str,
        rows: DataFrame,
        key: Sequence[str],
        only_missing: bool,
    ) -> None:
        metadata = {
            "id": row_key(F.lit(load_id), *key),
            "load_id": F.lit(load_id),
            "created_at": F.current_timestamp(),
        }
        insert_df = rows.withColumns(metadata)
        if only_missing and not (existing_ids := self._ids(table, load_id)).isEmpty():
            insert_df = insert_df.join(existing_ids, "id", "left_anti")
        self.append(table, insert_df.select(*StructType.fromDDL(_SCHEMAS[table]).names))


class JdbcDatabase(Database):
    """A JDBC database accessed by at most ``connections`` concurrent tasks.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC data source.
    """

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 16, **options: str
    ):
        super().__init__(spark)
        self._url = url
        self._options = {
            "numPartitions": str(connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            **options,
        }
        id_column = "`id`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"id"'
        bounds = [
            *(f"{i * 0x10000 // connections:04x}" for i in range(connections)),
            "g",
        ]
        self._id_ranges = [
            f"{id_column} >= '{low}' AND {id_column} < '{high}'"
            for low, high in pairwise(bounds)
        ]
        self._existing: set[str] = set()

    def read(self, table: str) -> DataFrame:
        self._create_if_absent(table)
        return self.spark.read.jdbc(
            self._url, table, predicates=self._id_ranges, properties=self._options
        )

    def append(self, table: str, rows: DataFrame) -> None:
        self._create_if_absent(table)
        rows.write.jdbc(self._url, table, "append", self._options)

    def _create_if_absent(self, table: str) -> None:
        """Create the table if missing. Only filter columns get a length limit, which some databases require."""
        if table not in self._existing:
            empty_df = create_empty_df(self.spark, _SCHEMAS[table])
            column_types = ", ".join(
                f"{name} VARCHAR(255)"
                for name in _FILTER_COLUMNS
                if name in empty_df.columns
            )
            empty_df.write.jdbc(
                self._url,
                table,
                "ignore",
                {"createTableColumnTypes": column_types, **self._options},
            )
            self._existing.add(table)


class FolderDatabase(Database):
    """A database stored as Parquet tables in a folder, for crawls too large for a database server."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = folder

    def read(self, table: str) -> DataFrame:
        return read_dataset(self.spark, f"{self._folder}/{table}", _SCHEMAS[table])

    def append(self, table: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self._folder}/{table}", mode="append")


def open_database(spark: SparkSession, address: str) -> Database:
    """Open the database at a JDBC URL or folder path."""
    return (
        JdbcDatabase(spark, address)
        if address.startswith("jdbc:")
        else FolderDatabase(spark, address)
    )


def create_temp_database(spark: SparkSession) -> Database:
    """Create an empty temporary database that needs no server.

    Local mode uses a new schema in an embedded Derby database. Only one process can open that database,
    so clusters use a new folder in shared storage instead.
    """
    scheme, _, app_dir = get_application_folder(spark).partition(":")
    if scheme != "file" or not runs_in_one_process(spark):
        return FolderDatabase(spark, new_folder(spark, "database"))
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{app_dir}/derby.log"
    )
    return JdbcDatabase(
        spark,
        f"jdbc:derby:{app_dir}/derby;create=true",
        connections=4,
        user=f"trial_{uuid4().hex}",
    )
