"""Stream gzipped WAT files on the executors as numbered lines.

Files are listed first so that a job can filter by path and open only the files it needs.
"""

import gzip
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from hrefinery import task_files
from hrefinery.sources.file_rows import flat_map_files
from hrefinery.sources.tables import list_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_CHUNK_BYTES = 1 << 20


def list_wat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.gz`` files under a folder with :func:`list_files`. Zero-byte files count as not yet arrived."""
    return list_files(spark, folder, "*.gz")


def check_wat_files(files: DataFrame) -> DataFrame:
    """Validate each file, returning its ``lines`` count and a ``problem`` that is null if it decompresses fully."""
    files_df = files.select("file_name", "path", "landed_at")
    return flat_map_files(
        files_df,
        _validate_file,
        "path string, landed_at timestamp, problem string, lines bigint",
    )


def read_wat_files(files: DataFrame) -> DataFrame:
    """Read every line of the listed files as ``(file_name, line_no, line, landed_at)``, without a shuffle.

    Invalid UTF-8 bytes are dropped. The read fails if a file cannot be fully decompressed.
    """
    files_df = files.select("file_name", "path", "landed_at")
    lines_df = flat_map_files(
        files_df, _read_lines, "line_no bigint, landed_at timestamp, line string"
    )
    return lines_df.select("file_name", "line_no", "line", "landed_at")


def _validate_file(path: str, landed_at: datetime) -> Iterator[tuple]:
    """Check gzip integrity and count lines.

    Storage errors propagate so that Spark retries the task rather than the file being reported as corrupt.
    """
    problem, line_count, last_chunk = None, 0, b"\n"
    try:
        with task_files.open_buffered(path) as compressed_file, gzip.open(
            compressed_file
        ) as file:
            while chunk := file.read(_READ_CHUNK_BYTES):
                line_count, last_chunk = line_count + chunk.count(b"\n"), chunk
    except EOFError:
        problem = "cut_short"
    except (gzip.BadGzipFile, zlib.error):
        problem = "bad_gzip"
    yield path, landed_at, problem, line_count + (not last_chunk.endswith(b"\n"))


def _read_lines(path: str, landed_at: datetime) -> Iterator[tuple]:
    with task_files.open_buffered(path) as compressed_file, gzip.open(
        compressed_file
    ) as file:
        for line_no, line in enumerate(file, 1):
            yield line_no, landed_at, line.decode("utf-8", "ignore").rstrip("\r\n")
