"""Column expressions for finding and replacing spans of a text, from built-in functions alone.

Offsets count code points from 0, and ends are exclusive. The time is nearly linear in the text and its spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTES = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for ``body``. Used directly inside a lambda, it would be computed for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each integer of an array with all before it, by doubling strides. 0 must be neutral for ``combine``."""

    def widen(sums: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums,
            lambda value, at: combine(
                value, F.coalesce(F.get(sums, at - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, widen
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """``(start, end, value, before, after)`` for the leftmost matches of a pattern that never matches nothing.

    ``before`` and ``after`` are the stretches of text up to the neighbouring matches.
    """

    def located(values: Column, gaps: Column) -> Column:
        def match(end: Column, at: Column) -> Column:
            places = (end - F.length(values[at])).alias("start"), end.alias("end")
            return F.struct(
                *places,
                values[at].alias("value"),
                gaps[at].alias("before"),
                gaps[at + 1].alias("after")
            )

        lengths = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda left, right: left + right), match
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        values,
        lambda found: let(F.split(text, pattern), lambda gaps: located(found, gaps)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of its spans, sorted by ``start``, replaced. Overlapping spans go with the first of them."""

    def rewritten(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # In UTF-32 an offset is found without counting. Without the mark, a leading U+FEFF would be taken for one.
            part = F.substr(
                wide, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), part), "UTF-32")

        def up_to(span: Column, at: Column) -> Column:
            covered = F.coalesce(F.get(reach, at - 1), F.lit(0))
            return F.when(
                span["start"] >= covered,
                F.concat(between(covered, span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, up_to), ""),
            between(F.array_max(reach), F.length(text)),
        )

    ends = prefix_scan(spans["end"], F.greatest)
    replaced = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(ends, lambda reach: rewritten(wide, reach)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
