"""Helpers for processing a stream's available micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hrefinery import filesystem
from hrefinery.sinks.versioned import VersionedTable

MergeFunction = Callable[[DataFrame], DataFrame]

_MAX_UNMERGED_BATCHES = 100


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all currently available micro-batches, then stop. The checkpoint is stored in ``<folder>/progress``.

    After a failure, the in-flight batch is replayed with the same id and rows.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_batch(
    table: VersionedTable,
    changes: Callable[[], DataFrame],
    batch_id: int,
    merge: MergeFunction,
) -> None:
    """Append a batch's ``changes`` to a merge-on-read table, whose rows :func:`read_merged` combines with ``merge``.

    Each batch writes only its own delta. The table is compacted only when the deltas exceed the base data in size
    or become too numerous. Rows and batch id are committed atomically, so a replayed batch is detected and skipped.
    The table itself holds the streaming state, so no watermark is needed and late data is never dropped.
    """
    if batch_id <= table.version().last_batch_id:
        return
    table.append(merge(changes()), batch_id)
    base_size, *delta_sizes = (
        filesystem.total_bytes(table.spark, path) for path in table.paths()
    )
    if sum(delta_sizes) > base_size or len(delta_sizes) > _MAX_UNMERGED_BATCHES:
        table.replace(merge(table.read()))


def read_merged(table: VersionedTable, merge: MergeFunction) -> DataFrame:
    return merge(table.read()) if len(table.paths()) > 1 else table.read()
