"""Detect and remove documents that contain an exact or approximate match of a benchmark item."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hrefinery.llm.batches import chunk_by_size, cache_per_worker, with_computed_columns
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.edit_matching import ItemMatcher
from hrefinery.operators.joins import join_lookup

_MATCHES_SCHEMA = "matches array<struct<distance: int, item_id: bigint>>"
_CHARS_PER_ROW = 16


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Add ``matches``, an ascending array of ``(distance, item_id)`` for the ``benchmark`` items found in ``text``.

    Matching ignores case, punctuation and whitespace, and allows up to ``error_rate`` edits per character of an item.
    There is no minimum item length, so exclude items that could occur in ordinary text by chance.

    Items are broadcast in blocks of about ``block_chars`` characters, using about 100 bytes of worker memory per
    character. A single block needs no shuffle. Each additional block scans the texts again, and the results are joined.

    Null texts, and texts or items with no letters or digits, never match. Duplicate items count once, and a null
    ``item_id`` is reported as null. Every document is kept, either table may be empty, and ``matches`` is overwritten.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select("item_id", whole_text().alias("text")).toLocalIterator()
    blocks = chunk_by_size(
        items, lambda item: len(item.text) + _CHARS_PER_ROW, block_chars
    )
    matched = _with_block_matches(docs, next(blocks, []), error_rate)
    if extra_results := [
        _with_block_matches(docs.select("text"), block, error_rate) for block in blocks
    ]:
        digest = F.sha2(whole_text(), 256).alias("digest")
        extra_matches = reduce(DataFrame.union, extra_results).select(
            digest, F.explode("matches").alias("match")
        )
        matches_by_digest = extra_matches.groupBy("digest").agg(
            F.collect_set("match").alias("more")
        )
        joined = join_lookup(
            matched.select(F.struct("*").alias("row"), digest),
            matches_by_digest,
            ["digest"],
        )
        all_matches = F.concat("row.matches", F.coalesce("more", F.array()))
        matched = joined.select(
            F.col("row").withField("matches", all_matches).alias("row")
        ).select("row.*")
    return matched.withColumn("matches", F.sort_array(F.array_distinct("matches")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Return the original rows for which :func:`with_benchmark_matches` finds no match."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    matched = with_benchmark_matches(wrapped, benchmark, error_rate, block_chars)
    return matched.filter("size(matches) = 0").select("row.*")


def _with_block_matches(
    docs: DataFrame, items: Sequence[Row], error_rate: float
) -> DataFrame:
    spark = docs.sparkSession
    get_matcher = cache_per_worker(
        spark, ItemMatcher, [item.text for item in items], error_rate
    )
    item_ids = spark.sparkContext.broadcast([item.item_id for item in items])

    def find_matches(texts: pa.Array) -> list[list]:
        results = get_matcher().find(texts.to_pylist())
        return [
            [
                [
                    (distance, item_ids.value[index])
                    for index, distance in matches.items()
                ]
                for matches in results
            ]
        ]

    return with_computed_columns(docs, find_matches, _MATCHES_SCHEMA, whole_text())
