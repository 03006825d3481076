"""Helpers for filtering job input and reporting rejected records and missing files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.joins import join_lookup
from hrefinery.workspace import run_with_metrics

log = logging.getLogger(__name__)

_MOST_NAMES_IN_FILTER = 1000


def filter_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` is one of the distinct names in ``files``.

    A short list is pushed down as an IN filter so that the scan skips other files. A long list uses a semi join.
    """
    names = files.select("file_name").take(_MOST_NAMES_IN_FILTER + 1)
    if len(names) <= _MOST_NAMES_IN_FILTER:
        return rows.filter(F.col("file_name").isin([name for (name,) in names]))
    return join_lookup(rows, files, ["file_name"], "left_semi")


def write_rejects(
    rejects: DataFrame, path: str, description: str, mode: str = "overwrite"
) -> DataFrame:
    """Write rejected rows to ``path``, log their count if there are any, and return the stored dataset."""
    _, metrics = run_with_metrics(
        lambda rows: rows.write.parquet(path, mode=mode), rejects, count=F.count("*")
    )
    if metrics["count"]:
        log.warning("%s: %d, listed in %s", description, metrics["count"], path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def report_missing_files(
    files: DataFrame, received: DataFrame, output: str
) -> DataFrame:
    """List in ``<output>/missing_files`` the wanted files that no row of ``arrived`` belongs to."""
    missing = files.join(
        received.select("file_name").distinct(), "file_name", "left_anti"
    )
    return write_rejects(
        missing, f"{output}/missing_files", "files that have not arrived"
    )
