"""Storage for scheduled and streaming loads, with each WAT file ingested exactly once.

::

    links/load_no=<n>/domain_bucket=<b>/   links extracted from the load's files
    files/load_no=<n>/                     one metrics row per file, written last
    enriched/                              a versioned table that supersedes links/ for backfilled loads

A load is committed once its ``files`` folder has a completion marker. An interrupted load is
overwritten under the same load number.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery import filesystem
from hrefinery.functions.keys import hash_bucket
from hrefinery.operators.summary import file_metrics
from hrefinery.schemas import ENRICHED_WAT_LINKS, WAT_LINK_KEY
from hrefinery.sinks.database import SUMMARY_METRIC, Database, new_load_id
from hrefinery.sinks.datasets import (
    BUCKET,
    TARGET_BUCKETS,
    read_dataset,
    write_partitioned,
)
from hrefinery.sinks.versioned import Partitioning, VersionedTable

_COMPLETION_MARKER = "_COMPLETE"
_LINKS_SCHEMA = f"{ENRICHED_WAT_LINKS}, load_no int, {BUCKET} int"
_FILES_SCHEMA = (
    "file_name string, links bigint, metric_name string, metric_value string, load_id string, created_at timestamp, "
    "extent struct<first_line: bigint, last_line: bigint, lines: bigint>"
)


@dataclass(frozen=True)
class IngestStore:
    spark: SparkSession
    path: str
    buckets: int = TARGET_BUCKETS

    def load_count(self) -> int:
        """Return the number of completed loads. Only the most recently started load can be incomplete."""
        matches = (
            re.fullmatch(r"load_no=(\d+)", name)
            for name in filesystem.list_names(self.spark, self._files_path)
        )
        latest = max((int(match[1]) for match in matches if match), default=1)
        return (
            latest
            if filesystem.exists(
                self.spark, f"{self._files_path}/load_no={latest}/{_COMPLETION_MARKER}"
            )
            else latest - 1
        )

    def links(self) -> DataFrame:
        """Return the links from all completed loads, with backfilled attributes where available."""
        return self.loaded_links(
            after=self.enriched.version().last_batch_id
        ).unionByName(self.enriched.read())

    def loaded_links(self, after: int) -> DataFrame:
        """Return the links from completed loads with ``load_no > after``, as originally ingested."""
        return self._completed(self._links_path, _LINKS_SCHEMA).filter(
            F.col("load_no") > after
        )

    @property
    def enriched(self) -> VersionedTable:
        """The table of backfilled links. Its ``last_batch_id`` is the latest load number it contains."""
        partitioning = Partitioning("bucket", F.col(BUCKET), ["target_domain"])
        return VersionedTable(
            self.spark, f"{self.path}/enriched", _LINKS_SCHEMA, partitioning
        )

    def files(self) -> DataFrame:
        """Return one row per loaded file with its ``links`` count and its compact summary as JSON."""
        return self._completed(self._files_path, f"{_FILES_SCHEMA}, load_no int")

    def add(self, files: DataFrame, links: DataFrame) -> None:
        """Write links as a new load. Their files must not have been ingested already.

        ``files`` holds the name and line ``extent`` of each file, including files without links.
        """
        load_dir = f"load_no={self.load_count() + 1}"
        bucketed = links.withColumn(BUCKET, hash_bucket("target_domain", self.buckets))
        write_partitioned(
            bucketed,
            f"{self._links_path}/{load_dir}",
            [BUCKET],
            ["target_domain"],
            mode="overwrite",
        )
        written_links = read_dataset(
            self.spark, f"{self._links_path}/{load_dir}", ENRICHED_WAT_LINKS
        )
        metadata = {
            "metric_name": F.lit(SUMMARY_METRIC),
            "load_id": F.lit(new_load_id()),
            "created_at": F.now(),
        }
        metrics = file_metrics(written_links, files.select("file_name")).join(
            files, "file_name"
        )
        metrics.withColumns(metadata).write.parquet(
            f"{self._files_path}/{load_dir}", mode="overwrite"
        )
        filesystem.write_text(
            self.spark, f"{self._files_path}/{load_dir}/{_COMPLETION_MARKER}", ""
        )

    def copy_to(self, database: Database) -> None:
        """Sync the loads that are missing or incomplete in the database."""
        files = self.files()
        missing_files = files.join(
            database.summaries(), ["load_id", "file_name"], "left_anti"
        )
        for load_no, load_id in sorted(
            missing_files.select("load_no", "load_id").distinct().collect()
        ):
            load_filter = F.col("load_no") == load_no
            database.load(
                load_id,
                self.links().filter(load_filter),
                WAT_LINK_KEY,
                files.filter(load_filter),
            )

    @property
    def _links_path(self) -> str:
        return f"{self.path}/links"

    @property
    def _files_path(self) -> str:
        return f"{self.path}/files"

    def _completed(self, path: str, schema: str) -> DataFrame:
        load_count = self.load_count()
        return read_dataset(self.spark, path, schema).filter(
            F.col("load_no") <= load_count
        )
