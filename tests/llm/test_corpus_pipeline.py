import pytest

import corpus_pipeline
from hrefinery.llm.corpus import BENCHMARK_SCHEMA, DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA
from hrefinery.sources.tables import table_path
from hrefinery.workspace import materialize
from tests.helpers import sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(50, 40)


@pytest.fixture
def folder(frame, tmp_path):
    frame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        table_path(str(tmp_path), "benchmark")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, frame, folder):
    original = make_document(30, prose(30, 3000))
    near_duplicate = make_document(31, f"{original[1]} more")
    contaminated = make_document(
        32, f"{prose(32)} {BENCHMARK_ITEM.upper()}. {prose(33)}"
    )
    # The email address is synthetic.
    pii_doc, redacted = (
        make_document(33, f"{prose(34)} {address}")
        for address in ("jo@example.org", "<EMAIL>")
    )
    unlabelled_noise = make_document(34, "съешь же ещё этих мягких булок", None)
    prose_rows = [
        row for row in EDGE_CASE_DOCUMENTS if row[1] and row[0] not in range(9)
    ]
    non_alpha_rows = [
        row for row in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, row[1] or ""))
    ]

    known_lang_rows = [*prose_rows, original, near_duplicate, contaminated, pii_doc]
    deduped = {row for row in known_lang_rows if row[0] not in (31, 2**63 - 1)}
    expected = [
        known_lang_rows,
        deduped,
        deduped - {contaminated},
        deduped - {contaminated, pii_doc} | {redacted},
    ]
    docs = frame(
        [*known_lang_rows, *non_alpha_rows, unlabelled_noise], DOCUMENTS_SCHEMA
    ).coalesce(2)
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES, expected, strict=False
    ):
        docs = materialize(stage(spark, with_conflicting_columns(docs), folder))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS and to_sorted_rows(
            docs
        ) == sort_rows(expected_rows), name

    packed = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs), folder
    ).collect()
    total_tokens = sum(
        len(brute_force.tokenize("byte_bpe_50k.json", row[1], 0))
        for row in expected[-1]
    )
    assert sum(row.length for row in packed) == total_tokens and all(
        row.offset + row.length <= 2048 for row in packed
    )


def test_pipeline_handles_empty_corpus(spark, no_docs, folder):
    no_docs.write.parquet(table_path(folder, "documents"))
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
