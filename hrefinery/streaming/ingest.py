"""Incremental ingestion of WAT files as they arrive."""

from pyspark.sql import DataFrame

from hrefinery.crawl import Crawl
from hrefinery.jobs.deliveries import Delivery
from hrefinery.jobs.schedule import load_new_files
from hrefinery.jobs.selection import filter_by_files
from hrefinery.sinks.database import Database
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.tables import repartition_small_scan
from hrefinery.streaming.batches import process_available_batches


def ingest_wat_lines(
    crawl: Crawl,
    store: IngestStore,
    database: Database | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append the links and per-file metrics from all available WAT lines, then stop.

    The store tracks files by name, so redelivering a file or replaying a batch is idempotent.
    ``files_per_batch`` counts Parquet files and may split a WAT file across batches, so the remaining lines are read
    from the table. Lines that arrive after their file has been ingested are an error.
    """
    lines = crawl.stream("wat_lines", files_per_batch)
    suffixes = crawl.suffixes

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if files_per_batch:
            batch_df = filter_by_files(
                crawl.table("wat_lines"), batch_df.select("file_name").distinct()
            )
        load_new_files(
            Delivery.of_lines(repartition_small_scan(batch_df, "file_name", "line_no")),
            suffixes,
            store,
            database,
        )

    process_available_batches(lines, store.path, load_batch)
