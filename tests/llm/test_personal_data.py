"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from hrefinery.llm.bootstrapping import discover_instances
from hrefinery.llm.personal_data import KINDS, redact, with_personal_data
from hrefinery.llm.queries import personal_data_spans
from tests.helpers import assert_same_rows, get_query_plan, to_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, with_conflicting_columns


def collect_spans(annotated_df) -> list[list[tuple]]:
    return [
        [span[:3] for span in spans]
        for _, spans in sorted(annotated_df.select("doc_id", "spans").collect())
    ]


def test_corpus_spans_match_reference_without_python_udfs(spark, tables, table_texts):
    def format_spans(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def expected_row(doc_id: int, text: str) -> tuple:
        spans = brute_force.personal_data(text)
        counts = (sum(span[2] == kind for span in spans) for kind in KINDS)
        discovered_spans = [
            (*match.span(), kind)
            for match in re.finditer(
                r"\b[0-9]{16}\b|\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}", text
            )
            for _, _, kind in brute_force.personal_data(match[0])
            if all(
                end <= match.start() or start >= match.end() for start, end, _ in spans
            )
        ]
        all_spans = format_spans(
            sorted(spans + discovered_spans, key=lambda span: span[0])
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(spans).encode()).hexdigest(),
            all_spans,
            len(discovered_spans),
        )

    actual_df = personal_data_spans(spark, tables)
    assert_same_rows(actual_df, [expected_row(*row) for row in table_texts.items()])
    assert not re.search("Python|Arrow|Pandas", get_query_plan(actual_df))


def test_spans_in_fuzzed_texts_match_reference_regexes(docs_of):
    fragments = [*"01 -.+@_a(\n\N{GRINNING FACE}é", "a@b.c", "1.2.3", ".255", "256."]
    fragments += ["4111 1111 1111 1111", "+1 555 01001"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"1.2.3.{'0' * 30}7",
        f"1.2.3.{'9' * 30}",
        "0" * 14,
    ]
    annotated_df = with_personal_data(docs_of(texts), least_confidence=1)
    assert collect_spans(annotated_df) == list(map(brute_force.personal_data, texts))


def test_redaction_scales_to_long_runs_and_many_matches(docs_of):
    runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
        "a@" + "b." * 100_000,
    ]
    redacted = (
        redact(docs_of([*runs, "é 10.0.0.1, " * 20_000])).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == [
        *runs[:4],
        "<EMAIL>.",
        "é <IP>, " * 20_000,
    ]


def test_discovers_unseen_identifiers_from_seed_contexts(docs_of, without_broadcasts):
    texts = [f"Please ring me on +1 555 010 {1000 + i} tonight" for i in range(12)]
    texts += [
        "so ring me on 0555 0199 or not",
        "\N{GRINNING FACE} 0555 0199 again",
        "order 4711 0815 has shipped",
    ]
    duplicate_context_texts = ["see 1234567 there", *["see +1 555 010 2000 there"] * 50]
    spans = collect_spans(
        with_personal_data(
            with_conflicting_columns(docs_of(texts + duplicate_context_texts))
        )
    )
    assert spans[12:16] == [[(14, 23, "phone")], [(2, 11, "phone")], [], []]
    assert spans[0] == [(18, 33, "phone")]


def test_custom_seeds_bootstrap_new_pii_kind(frame, docs_of):
    numbers = [f"PX{i}77310" for i in range(10)]
    seeds_df = frame(
        [*((number, "passport") for number in numbers[1:]), (None, "x")],
        "value string, kind string",
    )
    redacted_df = redact(
        docs_of([f"Passport no: {number}." for number in numbers]), seeds_df
    )
    assert (
        to_sorted_rows(redacted_df.select("text"))
        == [("Passport no: <PASSPORT>.",)] * 10
    )


def test_bootstrapping_propagates_with_decaying_confidence(frame):
    seeds = [f"seed{n}" for n in range(300)]
    first_hop = [f"first{n}" for n in range(30)]
    matches = {
        "near": seeds + first_hop,
        "far": [*first_hop, "second"],
        "mixed": seeds[:9] + [f"other{n}" for n in range(9)],
    }
    edges_df = frame(
        [(pattern, value) for pattern in matches for value in matches[pattern]],
        "pattern string, value string",
    )
    discovered_df = discover_instances(
        edges_df,
        frame([(seed, "id") for seed in seeds], "value string, kind string"),
        0.5,
    )
    confidence = {row.value: row.confidence for row in discovered_df.collect()}
    assert (
        confidence.keys() == {*first_hop, "second"}
        and 0.5 <= confidence["second"] < confidence["first0"] < 1
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(docs_of):
    emoji = "\N{GRINNING FACE}"
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}{emoji} jo@example.org{bom}\n10.0.0.1": f"{bom}{emoji} <EMAIL>{bom}\n<IP>",
        "root@10.0.0.1.example is one": "<EMAIL> is one",
        "4111-1111-1111-1111 but not 4111-1111-1111-1112": "<CARD> but not 4111-1111-1111-1112",
    }
    assert_same_rows(
        redact(docs_of(cases)).select("doc_id", "text"), enumerate(cases.values())
    )


def test_redaction_leaves_edge_case_documents_unchanged(odd_docs, no_docs):
    redacted_df = redact(odd_docs)
    assert redacted_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        redacted_df.where(F.col("spans.kept") == 1).select(*odd_docs.columns[:5]),
        EDGE_CASE_DOCUMENTS,
    )
    assert redact(no_docs).isEmpty()


def test_discovers_adjacent_identifiers_from_seed_formats(frame):
    numbers = [f"4000000000000{suffix:03d}" for suffix in range(200)]
    cards = [number for number in numbers if brute_force.personal_data(number)]
    phones = [f"+1 (555) 555-01{suffix:02d}" for suffix in range(20)]
    expected = {
        **dict.fromkeys(cards[3:], "<CARD>"),
        **dict.fromkeys(phones[2:], "<PHONE>"),
        **{f"192.0.2.{octet}": "<IP>" for octet in range(100, 120)},
        f"{cards[0]} {cards[1]}": "<CARD> <CARD>",
        f"{phones[0]} 192.0.2.200": "<PHONE> <IP>",
        f"{phones[1]} {cards[2]}": "<PHONE> <CARD>",
        **{
            text: text
            for text in (numbers[0], "192.0.2.300", "2024-06-30", "1 000 000")
        },
    }
    docs = frame([(text, text) for text in expected], "original string, text string")
    assert dict(redact(docs).collect()) == expected
