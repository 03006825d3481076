"""Readers for a crawl's Parquet tables, stored as ``<folder>/<name>.parquet``, and general scan helpers."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hrefinery.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source requires a directory or a glob. Using a glob also supports single-file tables.
    escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(folder))
    return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def decoded_input_file_name() -> Column:
    """Return the decoded name of each row's input file, which Spark reports percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively list the non-empty files in a folder as ``(file_name, path, total_bytes, landed_at)``.

    No file is opened. Partitions are balanced by file size, ready for a downstream step that reads the files.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(folder).select(
        decoded_input_file_name().alias("file_name"),
        "path",
        F.col("length").alias("total_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def repartition_small_scan(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a scan with few input splits so that expensive parsing uses every core.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
