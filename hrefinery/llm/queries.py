"""Predefined text corpus queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Each query applies one operator to a full table with production parameters, and returns digests instead of large
outputs. Queries that write files use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.llm import (
    decontamination,
    language_id,
    packing,
    personal_data,
    simhash,
    token_counts,
    token_store,
    warc_salvage,
    warc_writer,
    wrapper_induction,
)
from hrefinery.llm.corpus import (
    read_benchmark,
    read_documents,
    get_tokenizer_path,
    whole_text,
)
from hrefinery.sources.tables import list_files, read_table, repartition_small_scan
from hrefinery.workspace import new_folder

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted_df = wrapper_induction.extract_main_text(
        read_table(spark, tables_dir, "pages")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "aligned_pages", "template_chars"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = token_counts.with_token_counts(
        _load_documents(spark, tables_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(whole_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    store_dir = new_folder(spark, "token-store")
    token_store.write_token_store(
        read_documents(spark, tables_dir),
        store_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    stored_df = token_store.read_token_store(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(_load_documents(spark, tables_dir))


def packing_layout(docs_df: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.
    """
    pieces_df = packing.split_documents(
        docs_df,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        _load_documents(spark, tables_dir), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training to measure accuracy."""
    docs_df = _load_documents(spark, tables_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    profiles = language_id.learn_profiles(docs_df.filter("NOT held_out"))
    return language_id.with_language(docs_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's record with the salvage reader."""
    archive_dir = new_folder(spark, "page-archives")
    warc_writer.write_archives(read_table(spark, tables_dir, "pages"), archive_dir)
    salvaged_df = warc_salvage.salvage_records(
        list_files(spark, archive_dir, "*.warc.gz")
    ).withColumns(
        {
            "page_id": F.col("headers")[warc_writer.PAGE_ID_FIELD.lower()].cast(
                "bigint"
            ),
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    records_df = warc_salvage.quarantine_corrupt_ranges(
        salvaged_df.drop("payload"), f"{archive_dir}/quarantine"
    )
    return warc_salvage.with_original_columns(
        records_df, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original_payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original_payload_digest, payload_digest) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "original_page_id AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the match count and the closest item."""
    matches_df = decontamination.with_benchmark_matches(
        _load_documents(spark, tables_dir), read_benchmark(spark, tables_dir)
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS nearest_item",
        "get(matches, 0).distance AS edit_distance",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the rule-based matches, and all spans serialized as text."""
    annotated_df = personal_data.with_personal_data(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return annotated_df.select(
        "doc_id",
        *map(count_rule_spans, personal_data.KINDS),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("bigint").alias("n_discovered"),
    )


def _load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_small_scan(read_documents(spark, tables_dir), "doc_id")
