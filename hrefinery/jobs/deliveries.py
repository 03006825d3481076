"""Read the WAT files requested by a job, skipping missing, truncated and corrupt files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.jobs.selection import filter_by_files, write_rejects
from hrefinery.sources import wat
from hrefinery.sources.tables import create_empty_df
from hrefinery.workspace import checkpoint, run_with_metrics

_MAX_TASKS = 100_000
_MIN_BYTES_PER_TASK = 32 * 1024 * 1024


class Delivery(NamedTuple):
    """A batch of WAT input: the valid ``files``, their ``lines``, and ``(file_name, problem)`` for ``broken`` files.

    ``files`` holds each file name and its ``extent``: the first line number, last line number and line count.
    Broken files contribute no lines.
    """

    lines: DataFrame
    files: DataFrame
    broken: DataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Delivery":
        extent = "struct(min(line_no) AS first_line, max(line_no) AS last_line, count(DISTINCT line_no) AS lines)"
        files = lines.groupBy("file_name").agg(F.expr(extent).alias("extent"))
        return cls(
            lines,
            files,
            create_empty_df(lines.sparkSession, "file_name string, problem string"),
        )


def read_requested_wat_files(
    crawl: Crawl, requested_files: DataFrame, output: str
) -> Delivery:
    """Read the requested files from the crawl's WAT folder, or from its table if it has no folder.

    No other files are opened. Corrupt files are listed in ``<output>/broken_files``.
    """
    if crawl.wat_folder is None:
        return Delivery.of_lines(filter_by_files(crawl.wat_lines, requested_files))
    listing = wat.list_wat_folder(crawl.spark, crawl.wat_folder).join(
        requested_files, "file_name", "left_semi"
    )
    delivery = read_complete_wat_files(listing)
    write_rejects(delivery.broken, f"{output}/broken_files", "broken files")
    return delivery


def read_complete_wat_files(listing: DataFrame) -> Delivery:
    """Fully validate each listed file before using its lines. For duplicate names, keep the latest valid copy."""
    size_aggs = {
        "files": F.count("*"),
        "bytes": F.coalesce(F.sum("total_bytes"), F.lit(0)),
    }
    listing, metrics = run_with_metrics(checkpoint, listing, **size_aggs)
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        1,
        min(
            metrics["files"],
            max(parallelism, metrics["bytes"] // _MIN_BYTES_PER_TASK),
            _MAX_TASKS,
        ),
    )
    best_copy = F.expr(
        "max(struct(problem IS NULL AS whole, landed_at, path, problem, lines)) AS best"
    )
    deduplicated = (
        wat.check_wat_files(listing.repartition(task_count))
        .groupBy("file_name")
        .agg(best_copy)
    )
    results = checkpoint(deduplicated.select("file_name", "best.*"))
    valid_files = results.filter("whole")
    corrupt_files = results.filter("NOT whole").select("file_name", "problem")
    files = valid_files.selectExpr(
        "file_name", "struct(1L AS first_line, lines AS last_line, lines) AS extent"
    )
    return Delivery(
        wat.read_wat_files(valid_files.repartition(task_count)), files, corrupt_files
    )
