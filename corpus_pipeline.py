"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. Every stage except the last returns the ``documents`` columns and drops any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.llm import decontamination, language_id, personal_data, simhash
from hrefinery.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from hrefinery.llm.queries import packing_layout
from hrefinery.sources.tables import repartition_small_scan
from hrefinery.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on labelled documents and drop texts that are null, lack letters or match no profile."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    profiles = language_id.learn_profiles(docs)
    return language_id.keep_known_languages(
        docs, profiles, usual_scores=language_id.learn_baseline_scores(docs, profiles)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each connected component of SimHashes within Hamming distance 2."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text length changes. No rows are dropped."""
    redacted = personal_data.redact(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("old_length"))
    )
    n_chars = F.expr("if(length(text) != old_length, length(text), n_chars)")
    return redacted.withColumn("n_chars", n_chars).drop("old_length")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Null text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored as Parquet in ``spark.checkpoint.dir`` and reread."""
    docs = repartition_small_scan(read_documents(spark, sf_dir), "doc_id")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
