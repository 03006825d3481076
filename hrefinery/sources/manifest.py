"""Readers and parsers for manifests (ordered lists of a crawl's archive paths) and explicit segment lists."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.functions.text import base_name
from hrefinery.operators.ranking import number_rows

DEFAULT_BASE_URL = "https://archive.example"
_ENTRY_BLOCK_BITS = 12


def read_manifest_file(spark: SparkSession, path: str, archive_kind: str) -> DataFrame:
    """Read a gzipped or plain-text manifest as ``(entry_no, archive_kind, path)`` in line order."""
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("entry_no"),
        F.lit(archive_kind).alias("archive_kind"),
        F.col("value").alias("path"),
    )


def output_name(file_name: Column | str) -> Column:
    """Return the output file name for the links extracted from an archive file."""
    return F.concat(F.lit("links_"), F.replace(file_name, F.lit(".warc.gz")))


def parse_entries(manifest: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Trim manifest lines, drop blank ones and add ``url`` and ``file_name``. Duplicates are preserved."""
    return (
        manifest.withColumn("path", F.btrim("path", F.lit(" \t\r\n")))
        .filter("path != ''")
        .withColumns(
            {
                "url": F.concat(F.lit(f"{base_url}/"), "path"),
                "file_name": base_name("path"),
            }
        )
    )


def parse_numbered_entries(
    manifest: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Apply :func:`parse_entries` and add ``pos``, the 1-based position within each archive kind."""
    block = F.shiftright("entry_no", _ENTRY_BLOCK_BITS)
    return number_rows(
        parse_entries(manifest, base_url),
        by=["archive_kind"],
        block=block,
        order=["entry_no"],
        name="pos",
    )


def get_first_segments(
    manifest: DataFrame, archive_kind: str, count: int | None = None
) -> DataFrame:
    """Return the ``url`` of the first ``count`` entries of an archive kind, or of all its entries by default."""
    kind_manifest = manifest.filter(F.col("archive_kind") == archive_kind)
    selected_entries = (
        parse_entries(kind_manifest)
        if count is None
        else parse_numbered_entries(kind_manifest).filter(F.col("pos") <= count)
    )
    return selected_entries.select("url")


def summarize_crawls(manifest: DataFrame) -> DataFrame:
    """Count entries and files per archive kind and crawl. Each kind's first entry determines its current crawl."""
    return (
        parse_numbered_entries(manifest)
        .groupBy(
            "archive_kind", F.split_part("path", F.lit("/"), F.lit(2)).alias("crawl_id")
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("file_name").alias("files"),
            F.min("pos").alias("first_pos"),
        )
        .withColumn("is_current", F.col("first_pos") == 1)
    )


def find_pending_files(manifest: DataFrame, arrived_files: DataFrame) -> DataFrame:
    """Return the files in the manifest whose ``file_name`` is not in ``arrived_files``."""
    expected_files = (
        parse_numbered_entries(manifest)
        .groupBy("archive_kind", "file_name")
        .agg(
            F.min("pos").alias("pos"),
            F.min_by("url", "pos").alias("url"),
            F.count("*").alias("times_listed"),
        )
    )
    return expected_files.join(
        arrived_files.select("file_name").distinct(), "file_name", "left_anti"
    ).select(*expected_files.columns)


def parse_segment_list(text: str) -> list[str]:
    """Parse URLs from a JSON array, or from the ``segments`` array of a JSON object."""
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError as error:
        raise ValueError(f"the segment list is not JSON: {error}") from error
    urls = parsed.get("segments") if isinstance(parsed, dict) else parsed
    if not isinstance(urls, list) or not all(isinstance(url, str) for url in urls):
        raise ValueError(
            "the segment list must be an array of URLs, or an object with one under 'segments'"
        )
    return urls


def get_segment_file_names(spark: SparkSession, segments: str | DataFrame) -> DataFrame:
    """Return the distinct ``file_name`` values of a segment list, given as JSON or a DataFrame with a ``url`` column."""
    if isinstance(segments, str):
        segments = spark.createDataFrame(
            pa.table({"url": pa.array(parse_segment_list(segments), pa.string())})
        )
    return segments.select(base_name("url").alias("file_name")).distinct()
