"""Read and write a full crawl summary as a single-row metrics file or a text report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery import filesystem
from hrefinery.operators.report import build_report_lines
from hrefinery.operators.summary import FULL_SCHEMA, get_list_columns
from hrefinery.sources.tables import create_empty_df

REPORT_FILE = "metrics_report.txt"

_LIST_TYPE = "map<string, bigint>"
_CSV_OPTIONS = {"header": "true", "escape": '"'}


def save_summary(summary: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Overwrite the folder's ``metrics.parquet`` or, for any other format name, its ``metrics.csv``.

    An empty list is saved as null. In CSV a list is a JSON object.
    """
    list_columns = get_list_columns(summary)
    output_df = summary.withColumns(
        {name: F.when(F.size(name) > 0, F.col(name)) for name in list_columns}
    )
    if _is_parquet(file_format):
        output_df.write.parquet(f"{folder}/metrics.parquet", mode="overwrite")
    else:
        csv_df = output_df.withColumns({name: F.to_json(name) for name in list_columns})
        csv_df.write.options(**_CSV_OPTIONS).csv(
            f"{folder}/metrics.csv", mode="overwrite"
        )


def load_summary(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the summary written to the folder by :func:`save_summary`."""
    if _is_parquet(file_format):
        return spark.read.schema(FULL_SCHEMA).parquet(f"{folder}/metrics.parquet")
    csv_df = spark.read.csv(
        f"{folder}/metrics.csv",
        FULL_SCHEMA.replace(_LIST_TYPE, "string"),
        **_CSV_OPTIONS,
    )
    return csv_df.withColumns(
        {
            name: F.from_json(name, _LIST_TYPE)
            for name in get_list_columns(create_empty_df(spark, FULL_SCHEMA))
        }
    )


def write_report(summary: DataFrame, folder: str) -> None:
    """Overwrite the folder's report. It has about 40 lines plus one per country, regardless of crawl size."""
    lines = build_report_lines(summary).first().lines
    filesystem.write_text(
        summary.sparkSession,
        f"{folder}/{REPORT_FILE}",
        "".join(f"{line}\n" for line in lines),
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's report as ``(line_no, line)`` with 1-based line numbers."""
    text = spark.read.text(f"{folder}/{REPORT_FILE}", wholetext=True)
    lines = text.select(
        F.posexplode(F.regexp_extract_all("value", F.lit(r"([^\n]*+)\n"), 1))
    )
    return lines.selectExpr("pos + 1 AS line_no", "col AS line")


def _is_parquet(file_format: str) -> bool:
    return file_format.lower() == "parquet"
