"""Versioned Parquet tables with atomic, copy-on-write updates.

Overwriting the folder that a job reads from loses data if the job fails. Instead, each update writes the
affected partitions to a new folder and then commits a small version file that lists the active
folders::

    data/write=<id>/<partition>=<value>/*.parquet
    versions/00000007.json

Readers see the previous version until that file is committed. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from hrefinery import filesystem
from hrefinery.sinks.datasets import Layout, write_partitioned
from hrefinery.sources.tables import create_empty_df


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its expression. Values must be low-cardinality, non-null and valid in folder names."""

    name: str
    value: Column
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A table snapshot mapping each partition value to its folders. Version 0 means the table was never written."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch_id: int = -1
    last_serial: int | None = None
    rejected: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that commits a new version on every write.

    Reads return ``initial`` until the first write, which avoids copying those rows up front.
    Each version records the high-water mark of the column named by ``serial``.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    initial: DataFrame | None = None
    serial: str | None = None

    def version(self) -> Version:
        names = [
            name
            for name in filesystem.list_names(self.spark, f"{self.path}/versions")
            if name.endswith(".json")
        ]
        if not names:
            return Version()
        return Version(
            **json.loads(
                filesystem.read_text(self.spark, f"{self.path}/versions/{names[-1]}")
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, all others are pruned before file listing."""
        version = self.version()
        if self._shows_initial(version):
            df = create_empty_df(self.spark, self.schema).unionByName(
                self.initial, allowMissingColumns=True
            )
            return (
                df
                if partitions is None
                else df.filter(self._partition_value().isin(list(partitions)))
            )
        return self._read_folders(self.paths(partitions))

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data folders, oldest first within each partition."""
        folders = self.version().folders
        selected = folders if partitions is None else partitions
        return [
            f"{self.path}/data/{folder}"
            for value in selected
            for folder in folders.get(value, [])
        ]

    def read_rejected(self) -> DataFrame:
        return self._read_folders(
            [f"{self.path}/rejected/{folder}" for folder in self.version().rejected]
        )

    def last_serial(self) -> int:
        """Return the ``serial`` high-water mark, or 0. Only rows that this table did not write need a scan."""
        high_water_mark = self.version().last_serial
        return (
            self._highest_serial(self.read())
            if high_water_mark is None
            else high_water_mark
        )

    def partitions_to_rewrite(self, changed_rows: DataFrame) -> list[str] | None:
        """Return the affected partitions, or None (full rewrite) if the table is unpartitioned or not yet written."""
        if self.partitioning is None or self.version().number == 0:
            return None
        return sorted(
            row[0]
            for row in changed_rows.select(self._partition_value()).distinct().collect()
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        rejected: DataFrame | None = None,
    ) -> None:
        self.replace(df, [], batch_id, rejected)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
        rejected: DataFrame | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``.

        Jobs that process numbered batches pass a ``batch_id``, which is recorded in the new version.
        ``rejected`` rows are quarantined in the same commit. See :func:`write_partitioned` for ``layout``.
        """
        base = self.version()
        if partitions is not None and self._shows_initial(base):
            raise ValueError("the first change must rewrite all of the initial rows")
        folders = (
            {}
            if partitions is None
            else {
                key: paths
                for key, paths in base.folders.items()
                if key not in partitions
            }
        )
        new_folders = self._write(df, layout)
        last_serial = None
        rejected_folders = list(base.rejected)
        for value, folder in new_folders.items():
            folders[value] = [*folders.get(value, []), folder]
        if self.serial:
            new_rows = self._read_folders(
                [f"{self.path}/data/{folder}" for folder in new_folders.values()]
            )
            last_serial = max(
                self.last_serial() if base.number else 0, self._highest_serial(new_rows)
            )
        if rejected is not None:
            rejected_folders.append(uuid4().hex)
            rejected.write.parquet(f"{self.path}/rejected/{rejected_folders[-1]}")
        if self.version() != base:
            raise RuntimeError(
                f"another job changed {self.path} in the meantime; nothing was published"
            )
        last_batch_id = base.last_batch_id if batch_id is None else batch_id
        version = Version(
            base.number + 1, folders, last_batch_id, last_serial, rejected_folders
        )
        version_file = f"{self.path}/versions/{version.number:08d}.json"
        filesystem.publish_text(self.spark, version_file, json.dumps(asdict(version)))

    def retired_folders(self) -> list[str]:
        """List folders not referenced by the current version. They are safe to delete while no job is running."""
        data_path = f"{self.path}/data"
        active_paths = {
            f"{data_path}/{folder}"
            for folders in self.version().folders.values()
            for folder in folders
        }
        unreferenced_paths = []
        for write_path in (
            f"{data_path}/{name}"
            for name in filesystem.list_names(self.spark, data_path)
        ):
            partition_paths = [
                f"{write_path}/{name}"
                for name in filesystem.list_names(self.spark, write_path)
                if "=" in name
            ]
            unreferenced_paths += [
                folder
                for folder in partition_paths or [write_path]
                if folder not in active_paths
            ]
        return unreferenced_paths

    def _read_folders(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _highest_serial(self, df: DataFrame) -> int:
        return df.selectExpr(f"greatest(max({self.serial}), 0)").first()[0]

    def _partition_value(self) -> Column:
        return self.partitioning.value.cast("string")

    def _shows_initial(self, version: Version) -> bool:
        return version.number == 0 and self.initial is not None

    def _write(self, df: DataFrame, layout: Layout | None) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping from partition value to folder."""
        write_dir = f"write={uuid4().hex}"
        write_path = f"{self.path}/data/{write_dir}"
        if self.partitioning is None:
            df.write.parquet(write_path)
            return {"": write_dir}
        column = self.partitioning.name
        sort_by = self.partitioning.sort_by
        write_partitioned(
            df.withColumn(column, self._partition_value()),
            write_path,
            [column],
            sort_by,
            layout=layout,
        )
        partition_dirs = [
            entry
            for entry in filesystem.list_names(self.spark, write_path)
            if entry.startswith(f"{column}=")
        ]
        return {
            entry.removeprefix(f"{column}="): f"{write_dir}/{entry}"
            for entry in partition_dirs
        }
