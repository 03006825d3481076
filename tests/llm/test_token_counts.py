import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hrefinery.llm.corpus import get_tokenizer_path
from hrefinery.llm.pre_tokens import PreTokens, WorkerCache
from hrefinery.llm.queries import document_token_counts
from hrefinery.llm.token_counts import (
    LengthTable,
    frequent_pre_tokens,
    with_token_counts,
)
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.samples import EDGE_CASE_DOCUMENTS

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library_count():
    model = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL))
    return lambda text: len(model.encode(text or ""))


def test_corpus_token_counts_match_sentencepiece(
    spark, tables, table_texts, library_count
):
    counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in table_texts.items()
    ]
    assert_same_rows(
        document_token_counts(spark, tables), [(*row, row[2] > 4096) for row in counts]
    )


def test_counts_tokens_in_edge_case_documents_without_shuffle(
    odd_docs, no_docs, library_count
):
    counts_df = with_token_counts(odd_docs, get_tokenizer_path(MODEL)).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        counts_df, [(row[0], library_count(row[1])) for row in EDGE_CASE_DOCUMENTS]
    )
    assert "Exchange" not in get_query_plan(counts_df)
    assert with_token_counts(no_docs, get_tokenizer_path(MODEL)).isEmpty()


@pytest.mark.parametrize("table_entries", [0, 50])
def test_counts_are_independent_of_lookup_table_size(
    docs_of, library_count, table_entries
):
    rng = random.Random(1)
    fragments = [*"ab  \n\r.é▁日\xa0\0", " the", " " * 17, "<s>", "\N{GRINNING FACE}"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    counts_df = with_token_counts(
        docs_of(texts), get_tokenizer_path(MODEL), table_entries
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate(map(library_count, texts))
    )


def test_frequent_pre_tokens_are_merged_across_partitions(docs_of):
    docs = docs_of(
        [f"first often often rare{i} {'toolong' * 3} twice" for i in range(20)]
    )
    assert frequent_pre_tokens(docs, 2) == [" often", " twice"]


def test_length_table_distinguishes_words_with_common_prefix():
    known = [f" w{i}" for i in range(100)] + [" exactly15bytes", " a", " a\0"]
    unknown = [" exactly15bytez", " exactly15bytes!", " a\0\0", " w100"]
    table = LengthTable.build(known, list(range(len(known))))
    assert table.lookup(PreTokens.of(pa.array(known + unknown))).tolist() == [
        *range(len(known)),
        -1,
        -1,
        -1,
        -1,
    ]


def test_cache_computes_each_word_once_until_eviction():
    cache_misses = []
    cache = WorkerCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)),
        pa.int32(),
        capacity_bytes=1000,
    )
    for words in (["a", "bb", "a"], [], ["bb", "c" * 999], ["bb", "a"]):
        assert cache.lookup(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "c" * 999, "bb"]
