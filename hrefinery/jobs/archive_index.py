"""Index a folder of WARC archives and fetch individual records by byte range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.jobs.selection import write_rejects
from hrefinery.operators import html_links
from hrefinery.operators.suffixes import SuffixList
from hrefinery.schemas import WARC_LINKS
from hrefinery.sinks.datasets import read_dataset
from hrefinery.sources import warc
from hrefinery.sources.tables import list_files
from hrefinery.workspace import materialize, temporary_stages

_INDEX_SCHEMA = (
    "archive_name string, record_pos bigint, rec_type string, target_uri string, byte_offset bigint, "
    "stored_bytes bigint, links bigint, path string"
)


def index_warc_folder(
    spark: SparkSession, folder: str, output: str, suffixes: SuffixList
) -> DataFrame:
    """Stream each archive in a single pass, overwrite ``index`` and ``links`` in ``output``, and return the index.

    Corrupt archives are read up to the point of corruption. These archives, and records that could not be decoded,
    are listed in ``<output>/problems``.
    """
    record_key = ["path", "record_pos"]
    file_name = F.substring_index("path", "/", -1)
    # Identify archives by full path, since file names may repeat across folders.
    scanned = warc.scan_records(
        list_files(spark, folder).selectExpr("path AS file_name", "path")
    )
    with temporary_stages():
        records = materialize(html_links.extract_hrefs(scanned)).withColumn(
            "path", F.col("file_name")
        )
        problems = records.filter("problem IS NOT NULL").select(*record_key, "problem")
        write_rejects(
            problems, f"{output}/problems", "damaged archives and failed records"
        )

        links = html_links.external_links(records, suffixes).withColumnRenamed(
            "file_name", "path"
        )
        links.withColumn("file_name", file_name).write.parquet(
            f"{output}/links", mode="overwrite"
        )
        link_counts = (
            read_dataset(spark, f"{output}/links", f"{WARC_LINKS}, path string")
            .groupBy(*record_key)
            .count()
        )

        with_counts = (
            records.filter("record_pos IS NOT NULL")
            .join(link_counts, record_key, "left")
            .fillna({"count": 0})
        )
        record_cols = (
            "record_pos",
            "rec_type",
            "target_uri",
            "byte_offset",
            "stored_bytes",
        )
        index = with_counts.select(
            file_name.alias("archive_name"),
            *record_cols,
            F.col("count").alias("links"),
            "path",
        )
        index.write.parquet(f"{output}/index", mode="overwrite")
    return read_index(spark, output)


def read_index(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output}/index")


def fetch_records(index_rows: DataFrame) -> DataFrame:
    """Fetch the records for the given index rows, with HTTP headers and bodies, reading only their byte ranges."""
    ranges = warc.fetch_ranges(
        index_rows.withColumnRenamed("archive_name", "file_name")
    )
    return warc.read_records(ranges, with_http=True).drop("record_pos")


def fetch_first_bytes(spark: SparkSession, folder: str, byte_count: int) -> DataFrame:
    """Return ``(file_name, content)`` with the first ``byte_count`` bytes of each archive under ``folder``."""
    ranges = list_files(spark, folder).withColumns(
        {"byte_offset": F.lit(0), "stored_bytes": F.lit(byte_count)}
    )
    return warc.fetch_ranges(ranges).drop("byte_offset")
