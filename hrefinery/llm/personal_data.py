"""Detect and redact personal data (PII) by bootstrapped contextual extraction, using only built-in Spark functions.

High-precision rules detect e-mail addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
Each seed and candidate identifier yields context patterns, such as ``call me at _``, and a token shape pattern, such
as ``+9 (999) 999-9999``. Patterns that mostly match one kind are then used to find identifiers that no rule covers,
or that a rule misses because of an adjacent number.
"""

import operator
import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.llm.bootstrapping import discover_instances
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.spans import let, find_match_spans, replace_spans, prefix_scan
from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.workspace import materialize

_CONTEXT_CHARS = 48
_MIN_CANDIDATE_LENGTH = 6
_DIGIT_OR_AT = "[0-9@]"
# A long digit sequence or a number with four or more dotted parts is never treated as part of a longer number.
_WHOLE_NUMBER = r"(?:[0-9]{12,}+|(?<!\.)[0-9]++(?:\.[0-9]++){3,}+)"
# Candidate identifiers: letters mixed with digits or an at sign, hexadecimal groups, or digit groups.
_CANDIDATE = (
    r"(?<![\p{L}\p{N}._%+@/-])(?:"
    r"[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){2,7}+"
    r"|(?=[A-Za-z._%+/-]*+[0-9@])(?=[0-9._%+/-]*+[A-Za-z@])@?+[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+"
    rf"|\+?+{_WHOLE_NUMBER}"
    rf"|\+?+\(?+[0-9]++(?:[ ()./-]{{1,2}}+(?!{_WHOLE_NUMBER})[0-9]++(?![A-Za-z]))*+"
    r")"
)


class _DetectionRule(NamedTuple):
    """A regex rule: ``sign`` is a cheap prefilter for texts, ``pattern`` finds matches and ``check`` validates them."""

    sign: str
    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), to_luhn_term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Possessive quantifiers and anchoring to the start of a run or the end of the previous match keep matching linear
# and avoid stack overflows on long runs.
_RULES = {
    "email": _DetectionRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _DetectionRule(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": _DetectionRule(
        "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card_number
    ),
    "phone": _DetectionRule(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
KINDS = tuple(_RULES)


def with_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, least_confidence: float = 0.5
) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, by_rule)`` sorted by start and then kind.

    Offsets are code points in the full ``text``. Rule-based spans are the leftmost matches for each of :data:`KINDS`
    that pass validation, and may overlap across kinds. Where no rule matches, spans mark the identifiers that
    :func:`discover_instances` found in this corpus. ``seeds`` can supply additional known ``(value, kind)``
    identifiers of any kind, which are also marked.

    Null or empty texts have no spans, and seeds containing a null are ignored. All rows are preserved regardless of
    their other columns, empty input stays empty, and an existing ``spans`` column is replaced. The texts are scanned
    twice, and are not shuffled as long as the discovered spans are small enough to broadcast.
    """
    text = F.col("text")
    digest = F.sha2("text", 256).alias("digest")
    df = docs.drop("spans").select(
        F.struct("*").alias("row"), whole_text().alias("text")
    )
    matches = (
        df.filter(text.rlike(_DIGIT_OR_AT))
        .select(digest, text)
        .select("digest", F.inline(_find_mentions(text)))
    )
    mentions = materialize(
        matches.select(
            "digest",
            "start",
            "end",
            "kind",
            "value",
            _mention_patterns().alias("patterns"),
        )
    )

    rule_seeds = mentions.filter("kind IS NOT NULL").select("value", "kind")
    user_seeds = (
        rule_seeds.limit(0)
        if seeds is None
        else seeds.select("value", "kind").dropna().distinct()
    )
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
    identifiers = (
        discover_instances(edges, rule_seeds.union(user_seeds), least_confidence)
        .select("value", "kind")
        .union(user_seeds)
    )
    identifiers = prepare_lookup(identifiers, count=F.count("*"))

    spans = F.transform(
        _find_rule_matches(text),
        lambda match: _build_span(match["start"], match["end"], match["kind"], True),
    )
    if identifiers.figures["count"]:
        labelled_mentions = join_lookup(
            mentions.filter("kind IS NULL").drop("kind"),
            identifiers,
            ["value"],
            "inner",
        )
        learned_spans = F.collect_set(
            _build_span(F.col("start"), F.col("end"), F.col("kind"), False)
        ).alias("learned")
        df = join_lookup(
            df.select("*", digest),
            labelled_mentions.groupBy("digest").agg(learned_spans),
            ["digest"],
        )
        spans = F.concat(spans, F.coalesce("learned", F.array()))
    return df.select(
        "row.*",
        F.transform(F.sort_array(spans), lambda span: span.dropFields("order")).alias(
            "spans"
        ),
    )


def redact(
    docs: DataFrame, seeds: DataFrame | None = None, least_confidence: float = 0.5
) -> DataFrame:
    """Replace the spans that :func:`with_personal_data` finds in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. All rows are preserved. Texts without spans (including nulls)
    and other columns are unchanged.
    """
    annotated = with_personal_data(
        docs.select(F.struct("*").alias("original"), "text"), seeds, least_confidence
    )
    redacted_text = replace_spans(
        whole_text(),
        F.col("spans"),
        lambda span: F.format_string("<%s>", F.upper(span["kind"])),
    )
    text = F.when(F.size("spans") > 0, redacted_text).otherwise(F.col("text"))
    return annotated.select(
        F.col("original").withField("text", text).alias("redacted")
    ).select("redacted.*")


def _build_span(start: Column, end: Column, kind: Column, by_rule: bool) -> Column:
    order = F.array_position(F.lit(list(KINDS)), kind).alias("order")
    return F.struct(
        start.alias("start"),
        order,
        end.alias("end"),
        kind.alias("kind"),
        F.lit(by_rule).alias("by_rule"),
    )


def _find_rule_matches(text: Column) -> Column:
    def apply_rule(kind: str, rule: _DetectionRule) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, rule.pattern),
            lambda match: rule.check(match["value"]),
        )
        labelled_matches = F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )
        return F.when(text.rlike(rule.sign), labelled_matches).otherwise(F.array())

    return F.when(
        text.rlike(_DIGIT_OR_AT), F.concat(*map(apply_rule, KINDS, _RULES.values()))
    ).otherwise(F.array())


def _find_mentions(text: Column) -> Column:
    """Return all rule matches, plus the candidates that overlap none of them. Candidates have a null ``kind``."""
    long_matches = F.filter(
        find_match_spans(text, _CANDIDATE),
        lambda match: F.length(match["value"]) >= _MIN_CANDIDATE_LENGTH,
    )
    candidates = F.transform(
        long_matches, lambda match: match.withField("kind", F.lit(None).cast("string"))
    )

    def add_sort_key(match: Column) -> Column:
        """Add a key that sorts a candidate after all rule matches that start before it ends."""
        is_candidate = match["kind"].isNull()
        sort_key = F.when(is_candidate, match["end"] - 0.5).otherwise(match["start"])
        rule_end = F.when(is_candidate, 0).otherwise(match["end"])
        return F.struct(
            sort_key.alias("key"), rule_end.alias("covers"), match.alias("match")
        )

    def drop_overlaps(entries: Column, max_ends: Column) -> Column:
        return F.filter(
            entries["match"],
            lambda match, i: match["kind"].isNotNull()
            | (max_ends[i] <= match["start"]),
        )

    sorted_entries = F.sort_array(
        F.transform(F.concat(_find_rule_matches(text), candidates), add_sort_key)
    )
    return let(
        sorted_entries,
        lambda entries: let(
            prefix_scan(entries["covers"], F.greatest),
            lambda max_ends: drop_overlaps(entries, max_ends),
        ),
    )


def _token_shape(value: Column) -> Column:
    """Map digits to ``9`` and letters to ``A`` or ``a``. Return null if a rule matches but its validation fails."""
    failures = (
        F.when(value.rlike(f"^{rule.pattern}$"), ~rule.check(value))
        for rule in _RULES.values()
    )
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    shape = F.translate(value, characters, "9" * 10 + "A" * 26 + "a" * 26)
    return F.when(reduce(operator.or_, failures), None).otherwise(shape)


def _mention_patterns() -> Column:
    """Return a mention's token shape and lowercase context patterns.

    The contexts are the previous word, the previous two words, one word on each side, and the next two words.
    """

    def extract_words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    def build_patterns(context: Column) -> Column:
        prev1, prev2 = (
            F.try_element_at(context["before"], F.lit(index)) for index in (-1, -2)
        )
        next1, next2 = (
            F.try_element_at(context["after"], F.lit(index)) for index in (1, 2)
        )
        slot = F.lit("_")
        templates = (
            [prev1, slot],
            [prev2, prev1, slot],
            [prev1, slot, next1],
            [slot, next1, next2],
        )
        patterns = (
            F.when(F.concat(*template).isNotNull(), F.concat_ws(" ", *template))
            for template in templates
        )
        return F.array_compact(F.array(*patterns, _token_shape(F.col("value"))))

    width = F.lit(_CONTEXT_CHARS)
    before = extract_words(F.right("before", width)).alias("before")
    after = extract_words(F.left("after", width)).alias("after")
    return let(F.struct(before, after), build_patterns)
