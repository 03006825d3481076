import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hrefinery.llm import addressable_codes, token_store
from hrefinery.llm.corpus import get_tokenizer_path
from hrefinery.llm.queries import stored_token_ids
from hrefinery.llm.token_ids import WordEncoder
from tests.helpers import assert_same_rows, session_setting
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS

VOCABULARY = "word_bpe_49k.json"


def open_with_read_tracking(
    encoded: bytes, read_sizes: list[int]
) -> addressable_codes.AddressableCodes:
    return addressable_codes.AddressableCodes(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=60))
def test_codes_round_trip_with_point_and_range_reads(values):
    codes = open_with_read_tracking(
        addressable_codes.encode(np.array(values, np.uint32)), []
    )
    assert [codes.read(position)[0] for position in range(len(values))] == values
    assert all(
        codes.read(start, len(values) - start).tolist() == values[start:]
        for start in range(len(values) + 1)
    )


def test_point_lookups_read_few_bytes_and_small_values_compress():
    values = np.minimum(np.random.RandomState(1).zipf(1.2, 200_000), 50_000).astype(
        np.uint32
    )
    encoded = addressable_codes.encode(values)
    read_sizes = []
    codes = open_with_read_tracking(encoded, read_sizes)
    for position in (
        0,
        511,
        512,
        65_535,
        65_536,
        199_999,
        *np.flatnonzero(values == 50_000)[-50:].tolist(),
    ):
        read_sizes.clear()
        assert codes.read(position)[0] == values[position] and sum(read_sizes) < 400
    assert np.array_equal(codes.read(0, len(values)), values)
    assert len(addressable_codes.find_optimal_widths(values)) > 2 and len(
        encoded
    ) < 1.3 * len(values)


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_word_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    encoder = WordEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    fragments = [
        *"ab SséÉß'\n\n\t\r .,!%|<1Σİ́\xa0 　\x85\x1c日▁",
        "<|endoftext|>",
        "'re",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    expected = [
        brute_force.as_bytes(brute_force.tokenize(name, text, 0)[:-1]) for text in texts
    ]
    assert encoder.encode(pa.array(texts)) == expected
    assert encoder.encode(pa.array(texts)[7:9]) == expected[7:9]


def test_rejects_tokenizer_with_cross_word_dependencies(no_docs, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="independently"):
        token_store.write_token_store(
            no_docs, str(tmp_path), str(tmp_path / "changed.json"), 0
        )


def test_corpus_round_trips_through_token_store(spark, tables, table_texts):
    encoded = [
        brute_force.tokenize(VOCABULARY, text, 1) for text in table_texts.values()
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        table_texts, offsets, map(len, encoded), map(brute_force.checksum, encoded)
    )
    assert_same_rows(stored_token_ids(spark, tables), expected)


def test_edge_case_documents_round_trip_across_shards_and_partitions(
    spark, frame, odd_docs, tmp_path
):
    store_dir = str(tmp_path / "a b%41")
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "3"),
    ):
        token_store.write_token_store(
            odd_docs,
            store_dir,
            get_tokenizer_path(VOCABULARY),
            end_id=1,
            shard_tokens=400,
        )
    sorted_docs = sorted(
        EDGE_CASE_DOCUMENTS,
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    encoded = [brute_force.tokenize(VOCABULARY, row[1], 1) for row in sorted_docs]
    offsets = list(accumulate(map(len, encoded), initial=0))
    expected = zip(
        (row[0] for row in sorted_docs),
        offsets,
        map(len, encoded),
        map(brute_force.as_bytes, encoded),
    )
    assert len(list(Path(store_dir, "shards").iterdir())) > 3
    assert_same_rows(token_store.read_token_store(spark, store_dir), expected)

    tokens = [token for ids in encoded for token in ids]
    valid_positions = {*offsets[:-1], *range(0, len(tokens), 997), len(tokens) - 1}
    positions_df = frame(
        [(position,) for position in [*valid_positions, 0, -1, None, len(tokens)]],
        "position bigint",
    )
    assert_same_rows(
        token_store.read_tokens_at(positions_df, store_dir),
        [(position, tokens[position]) for position in valid_positions],
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, no_docs, tmp_path):
    token_store.write_token_store(
        no_docs, str(tmp_path), get_tokenizer_path(VOCABULARY), end_id=1
    )
    assert token_store.read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_store.write_token_store(
            no_docs, str(tmp_path), get_tokenizer_path(VOCABULARY), end_id=1
        )
