"""Access to the text corpus tables, each stored as ``<folder>/<name>.parquet``, and the tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = tuple(column.split()[0] for column in DOCUMENTS_SCHEMA.split(","))
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(folder, "documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(table_path(folder, "benchmark"))


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def whole_text(text: Column | str = "text") -> Column:
    """Return the sanitised text that all operators read: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
