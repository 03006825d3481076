from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hrefinery.llm.prefix_hashes import (
    LANES,
    PrefixHashes,
    with_common_extensions,
    with_fingerprints,
)
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.brute_force import text_similarity
from tests.llm.samples import EDGE_CASE_DOCUMENTS, prose

TEXTS = st.text("ab\0\N{GRINNING FACE}", max_size=12)


def polynomial_hash(text: str | None) -> str:
    def evaluate(prime: int, base: int) -> int:
        value = 0
        for character in reversed(text or ""):
            value = (value * base + ord(character) + 1) % prime
        return value

    return "".join(f"{evaluate(*hash_params):08x}" for hash_params in LANES)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_common_extension_and_same_span_match_string_slicing(left, right):
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    for a in range(len(left) + 1):
        for b in range(len(right) + 1):
            length = min(len(left) - a, len(right) - b)
            assert left_hashes.common_extension(a, right_hashes, b) == len(
                commonprefix([left[a:], right[b:]])
            )
            assert left_hashes.same_span(a, right_hashes, b, length) == (
                left[a : a + length] == right[b : b + length]
            )


def test_long_runs_of_max_code_point_do_not_overflow():
    text = "\U0010ffff" * 5000 + prose(1, 2000)
    assert PrefixHashes(text).fingerprint() == polynomial_hash(text)
    assert (
        PrefixHashes(f"{text}a").common_extension(7, PrefixHashes(f"xyz{text}b"), 10)
        == len(text) - 7
    )


def test_fingerprints_edge_case_documents_without_shuffle(odd_docs, no_docs):
    hashed_df = (
        with_fingerprints(odd_docs)
        .filter("fingerprint != ''")
        .select("doc_id", "fingerprint")
    )
    assert_same_rows(
        hashed_df, [(row[0], polynomial_hash(row[1])) for row in EDGE_CASE_DOCUMENTS]
    )
    assert (
        "Exchange" not in get_query_plan(hashed_df)
        and get_query_plan(hashed_df).count(") ArrowEvalPython") == 1
    )
    assert with_fingerprints(no_docs, other=F.lit("a")).isEmpty()


def test_similarity_does_not_double_count_prefix_and_suffix(frame):
    cases = [
        ("abcdef", "abXdef", 2, 3, 5 / 6),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        ("abc", "xyz", 0, 0, 0.0),
        ("a", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    similarity_df = with_fingerprints(
        frame([case[:2] for case in cases], "a string, b string"), "a", b="b"
    )
    assert_same_rows(
        similarity_df.select("a", "b", "b_prefix", "b_suffix", "near_b"), cases
    )


def test_similarity_counts_matching_blocks_between_edits(frame):
    text = prose(1, 900)
    edited = f"#{text[1:500]}###{text[500:2500]}{text[2540:-1]}#"
    others = [
        prose(2, 900),
        text[3000:] + text[:3000],
        f"#{text[:90] * 9}",
        f"#{text}{text}#",
    ]
    cases = [
        (text, edited, (len(text) - 42) / len(text)),
        *((text, other, text_similarity(text, other)) for other in others),
    ]
    similarity_df = with_fingerprints(
        frame([case[:2] for case in cases], "a string, b string"), "a", b="b"
    )
    assert_same_rows(similarity_df.select("a", "b", "near_b"), cases)


def test_common_extensions_at_given_offsets(frame):
    offsets = [(0, 2), (1, 1), (6, 0), (7, 0), (-1, 0), (None, 0), None]
    rows = [("banana", "a banner", offsets), (None, "x", None)]
    pairs_df = frame(
        rows, "a string, b string, at array<struct<i: int, j: int>>"
    ).coalesce(1)
    actual = with_common_extensions(pairs_df, "a", "b", "at").collect()
    assert [row.extensions for row in actual] == [[3, 0, 0, None, None, None, None], []]
