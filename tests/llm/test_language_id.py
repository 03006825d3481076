import base64
import random
import string
import zlib

import numpy as np
import pytest

import corpus_pipeline
from hrefinery.llm import language_id
from hrefinery.llm.corpus import DOCUMENTS_SCHEMA, read_documents
from hrefinery.llm.queries import document_languages
from tests.helpers import to_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    prose,
    with_conflicting_columns,
)

LANGUAGES = ["de", "el", "en"]


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [
        make_document(seed, prose(seed, lang=lang), lang)
        for seed in range(100, 110)
        for lang in LANGUAGES
    ]
    invalid_rows = [
        make_document(1, None, "fr"),
        make_document(2, "1 2 3", "fr"),
        make_document(3, prose(3), None),
    ]
    return with_conflicting_columns(frame(rows + invalid_rows, DOCUMENTS_SCHEMA))


@pytest.fixture(scope="module")
def profiles(labelled):
    return language_id.learn_profiles(labelled.coalesce(1))


def test_held_out_accuracy_on_corpus(spark, tables):
    rows = (
        document_languages(spark, tables)
        .join(read_documents(spark, tables).drop("text"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )


def test_prototypes_are_independent_of_partitioning(labelled, profiles):
    assert profiles.languages == LANGUAGES
    assert np.array_equal(
        language_id.learn_profiles(labelled.repartition(3)).prototypes,
        profiles.prototypes,
    )


def test_score_depends_on_letter_order_but_not_case_or_punctuation(docs_of, profiles):
    text = prose(1)
    scored_df = language_id.with_language(
        docs_of([text, text.upper().replace(" ", "!! "), text[::-1]]), profiles
    )
    original_score, uppercase_score, reversed_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert original_score == uppercase_score > 0.7 and reversed_score < 0.4


def test_edge_case_documents_get_a_language_iff_they_contain_letters(
    odd_docs, profiles
):
    rows = (
        language_id.with_language(odd_docs, profiles)
        .select("text", "lang_pred", "score")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, lang_pred, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang_pred in LANGUAGES and 0 <= score <= 1
            if has_letter
            else (lang_pred, score) == ("und", 0)
        )


def test_keeps_only_texts_similar_to_known_languages(docs_of, profiles):
    texts = [
        prose(1),
        "Qj.",
        prose(2, lang="el"),
        None,
        "42",
        "съешь же ещё этих мягких булок да выпей чаю",
    ]
    docs = with_conflicting_columns(docs_of(texts))
    filtered_df = language_id.keep_known_languages(docs, profiles)
    assert filtered_df.schema == docs.schema and to_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(0,), (1,), (2,)]


def test_drops_unknown_languages_and_noise_but_keeps_short_known_texts(
    spark, frame, tables
):
    docs = read_documents(spark, tables).collect()
    rng = random.Random(1)
    # The noise is synthetic.
    noise = ["".join(rng.choices(string.ascii_lowercase + " ", k=5000))]
    noise += [base64.b64encode(rng.randbytes(3000)).decode()]
    unknown_texts = [
        row.text
        for row in docs
        if row.lang == "de" and len(set(row.text.split())) > 100
    ]
    # Exclude texts that quote a passage in a trained language, since they do resemble its profile.
    unknown_texts = [
        text for text in unknown_texts if {"the", "le"}.isdisjoint(text.split())
    ]
    known_rows = [
        make_document(row.doc_id, row.text, row.lang if row.doc_id % 2 else None)
        for row in docs
        if row.lang != "de"
    ]
    mixed_df = frame(
        known_rows + [make_document(-1, text, None) for text in noise + unknown_texts],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = corpus_pipeline.identify_languages(spark, mixed_df, tables)
    assert unknown_texts and to_sorted_rows(filtered_df.select("doc_id")) == sorted(
        row[:1] for row in known_rows
    )


def test_language_ties_are_broken_alphabetically(frame):
    docs = frame(
        [make_document(1, "same words", "zz"), make_document(2, "same words", "aa")],
        DOCUMENTS_SCHEMA,
    ).coalesce(1)
    scored_df = language_id.with_language(docs, language_id.learn_profiles(docs))
    assert to_sorted_rows(scored_df.select("lang_pred")) == [("aa",)] * 2


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(
    docs_of, no_docs, profiles
):
    empty_profiles = language_id.learn_profiles(no_docs)
    docs = docs_of(["words", "1", None])
    assert (
        to_sorted_rows(
            language_id.with_language(docs, empty_profiles).select("lang_pred", "score")
        )
        == [("und", 0)] * 3
    )
    assert to_sorted_rows(
        language_id.keep_known_languages(docs, empty_profiles).select("text")
    ) == [("words",)]
    assert language_id.with_language(no_docs, profiles).isEmpty()
