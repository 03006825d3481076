"""Compact the small files created by repeated appends to a partitioned store."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.sinks.versioned import VersionedTable
from hrefinery.sources.tables import list_files, create_empty_df
from hrefinery.workspace import checkpoint

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_PARTITION_SIZES_SCHEMA = (
    "store_partition string, files bigint, small_files bigint, total_bytes bigint"
)


def compact(
    store: VersionedTable, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Rewrite fragmented partitions into evenly sized files of about ``target_file_bytes``.

    A partition is fragmented if at least two of its files are under half the target size. Returns
    ``(store_partition, files_before, files_after)`` for every partition. Rows are not modified, and an interrupted
    run leaves the store's contents unchanged.
    """
    if store.paths() and not set(store.read().columns) <= set(
        store.spark.read.parquet(store.paths()[0]).columns
    ):
        raise ValueError(f"{store.path} holds other columns than this kind of store")
    sizes_before = sizes_after = _sizes(store, target_file_bytes)
    plan: dict[str, int] = {}
    # Compacted files compress better than their inputs, so they may still be too small and need another pass.
    while fragmented := sizes_after.filter("small_files > 1").collect():
        target_counts = {
            row.store_partition: round(row.total_bytes / target_file_bytes)
            for row in fragmented
        }
        plan = {
            name: max(1, min(count, plan.get(name, count + 1) - 1))
            for name, count in target_counts.items()
        }
        store.replace(
            store.read(plan),
            plan,
            layout=partial(_repartition_evenly, store.partitioning.name, plan),
        )
        sizes_after = _sizes(store, target_file_bytes)
    file_counts = sizes_before.selectExpr("store_partition", "files AS files_before")
    return file_counts.join(
        sizes_after.selectExpr("store_partition", "files AS files_after"),
        "store_partition",
    )


def _sizes(store: VersionedTable, target_file_bytes: int) -> DataFrame:
    active_folders = [
        (value, folder)
        for value, folders in store.version().folders.items()
        for folder in folders
    ]
    if not active_folders:
        return create_empty_df(store.spark, _PARTITION_SIZES_SCHEMA)
    folders = store.spark.createDataFrame(
        pa.table(list(zip(*active_folders, strict=True)), ["store_partition", "folder"])
    )
    files = list_files(store.spark, f"{store.path}/data", "*.parquet")
    return checkpoint(
        files.withColumn("folder", F.regexp_extract("path", "([^/]+/[^/]+)/[^/]+$", 1))
        .join(folders, "folder")
        .groupBy("store_partition")
        .agg(
            F.count("*").alias("files"),
            F.count_if(2 * F.col("total_bytes") < target_file_bytes).alias(
                "small_files"
            ),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def _repartition_evenly(
    partition: str, files: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Repartition to one task per output file. Whole rows are hashed so that a hot domain cannot skew file sizes."""
    task_ranges = zip(
        files, accumulate(files.values(), initial=0), files.values(), strict=False
    )
    task_range = F.create_map(
        *(F.lit(item) for name, *span in task_ranges for item in (name, span))
    )[F.col(partition)]
    return rows.repartitionById(
        sum(files.values()),
        task_range[0] + F.pmod(F.hash(*rows.columns), task_range[1]),
    )
