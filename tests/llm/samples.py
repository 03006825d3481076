"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = {
    "en": "the and ing tion er an re on st ly".split(),
    "de": "sch ein keit lich ung ver zu ä ß ber".split(),
    "el": "και το να ος ση με λο πο".split(),
}

# Column names used by the operators themselves, plus two that need backtick quoting.
CONFLICTING_COLUMN_NAMES = (
    "_salt before component_id count digest end fingerprint group groups host ids key kind label lang_pred length "
    "mask matches n_tokens offset order original payload piece rank row salt score sequence_id size spans start value "
    "with.dot"
).split() + ["with space"]


def prose(seed: int, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> tuple:
    return (
        doc_id,
        text,
        lang,
        None if doc_id is None else "web",
        None if text is None else len(text),
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "12 + 34",
    "One",
    "  two  Words ",
    "it's <|endoftext|> and <s>\n\nHere.\nThere ▁a ▁ b\r\n\x00",
    "Ünï\N{COMBINING ACUTE ACCENT}code\N{NO-BREAK SPACE} İΣ 日本語\N{IDEOGRAPHIC SPACE} \N{GRINNING FACE} end",
    "x" * 5000,
    prose(1, 60_000),
]

# The edge-case texts, plus a duplicate row, a duplicate ID with different texts, null IDs, and min/max bigint IDs.
EDGE_CASE_DOCUMENTS = [
    *(make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[make_document(20, prose(2))] * 2,
    make_document(21, prose(3, lang="de"), "de"),
    make_document(21, prose(4), None),
    make_document(None, prose(5)),
    make_document(None, None, None),
    make_document(-(2**63), prose(6)),
    make_document(2**63 - 1, prose(6)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit("kept"), F.lit(1))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )
