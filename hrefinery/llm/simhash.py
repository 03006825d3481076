"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit mask in a covering family defines a hash table. Two fingerprints within the Hamming radius collide under at
least one mask, so there are no false negatives. Identical fingerprints are deduplicated first. Oversized buckets are
split recursively on the bits outside their mask, which bounds bucket size without losing edges. Buckets emit only a
spanning forest of their edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hrefinery.graph.components import compute_component_labels
from hrefinery.llm.batches import chunk_by_size, map_rows, with_computed_columns
from hrefinery.llm.corpus import whole_text
from hrefinery.operators.joins import lookup_from_row_count, join_lookup, prepare_lookup
from hrefinery.workspace import materialize, run_with_metrics

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_FOREST_NODES = 200_000


def with_simhash(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the bitwise strict majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms one shingle, and a null text or one with no words hashes to 0. All rows are preserved, and an existing
    ``fingerprint`` column is replaced.
    """

    def compute_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_computed_columns(
        docs_df, compute_batch, "fingerprint bigint", whole_text()
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, identifying each connected component by its minimum id.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``bucket_size`` only affects
    performance. Texts with no words are grouped like any others, and duplicate rows are preserved. Null ids are
    ignored when choosing ``component_id``, which is null only if all ids in the group are null. Other columns are
    ignored, and empty input produces empty output.
    """
    members_df = _assign_group_labels(docs_df, shingle_words, radius, bucket_size)
    components_df = members_df.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    joined_df = join_lookup(
        members_df, components_df.filter("size > 1").drop("size"), ["label"]
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_cols = ["id_key", "text_key"]
    members_df = _assign_group_labels(docs_df, shingle_words, radius, bucket_size)
    members_df = members_df.withColumn(
        "order", F.struct(F.isnull("doc_id").alias("unnamed"), *key_cols)
    )
    groups_df = (
        members_df.groupBy("label")
        .agg(F.min("order").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    keep_flags_df = (
        join_lookup(members_df, groups_df, ["label"], "inner")
        .groupBy(*key_cols, F.expr("order = first AS stays"))
        .count()
    )
    duplicates_lookup = prepare_lookup(
        keep_flags_df.filter("NOT stays OR count > 1").drop("count"),
        repeated=F.expr("any(stays)"),
    )

    flagged_df = join_lookup(
        docs_df.select(F.struct("*").alias("row"), *_row_key()),
        duplicates_lookup,
        key_cols,
    )
    deduplicated_df = flagged_df.filter("stays IS NULL")
    if duplicates_lookup.figures["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(key_cols)
        )
    return deduplicated_df.select("row.*")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of ``2**(radius + 1) - 1`` signed masks, each including the bits of ``fixed_mask``.

    For any ``radius`` free bits, at least one mask excludes them all. Each free bit is assigned a non-zero vector of
    ``radius + 1`` bits, and mask ``v`` includes the bits whose vector has an odd dot product with ``v``. Any
    ``radius`` vectors are all orthogonal to some non-zero ``v``.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    masks = (
        fixed_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    )
    return sorted({(mask + 2**63) % 2**64 - 2**63 for mask in masks})


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return ``(sender, receiver)`` edges that form the same components as all fingerprint pairs within ``radius``."""
    bucket_cols, masks, finalized_dfs = ["mask", "key"], [0], []
    entries_df = fingerprints_df.selectExpr("fingerprint", "0L AS mask").distinct()
    while True:
        child_masks = {mask: build_covering_masks(radius, mask) for mask in masks}
        masks = sorted({mask for family in child_masks.values() for mask in family})
        mask_map = F.expr(
            f"map({', '.join(f'{mask}L, {_long_array_sql(family)}' for mask, family in child_masks.items())})"
        )
        entries_df = entries_df.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        entries_df = entries_df.withColumn("key", F.expr("fingerprint & mask"))
        # Distinct fingerprints in a bucket differ only in its free bits, which bounds the bucket size.
        max_free_bits = max(_BITS - (mask % 2**_BITS).bit_count() for mask in masks)
        if 2**max_free_bits <= bucket_size or max_free_bits <= radius + 1:
            break
        bucket_sizes_df = entries_df.groupBy(*bucket_cols).count()
        oversized_lookup = prepare_lookup(
            bucket_sizes_df.filter(F.col("count") > bucket_size).drop("count"),
            buckets=F.count("*"),
        )
        if not oversized_lookup.figures["buckets"]:
            break
        finalized_dfs.append(
            join_lookup(entries_df, oversized_lookup, bucket_cols, "left_anti")
        )
        entries_df = join_lookup(entries_df, oversized_lookup, bucket_cols, "left_semi")
    entries_df = reduce(DataFrame.unionByName, finalized_dfs, entries_df)
    buckets_df = entries_df.groupBy(*bucket_cols).agg(
        F.array_sort(F.collect_set("fingerprint")).alias("members")
    )
    candidates_df = buckets_df.filter("size(members) > 1").select("members")
    return map_rows(
        candidates_df,
        partial(_iter_spanning_forest, radius=radius),
        "sender bigint, receiver bigint",
    )


def _long_array_sql(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _row_key() -> list[Column]:
    """Return a non-null composite key that distinguishes rows even when ids are null or duplicated."""
    text_key = F.xxhash64(F.isnull("doc_id"), "text")
    return [F.coalesce("doc_id", F.lit(0)).alias("id_key"), text_key.alias("text_key")]


def _assign_group_labels(
    docs_df: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, composite key, ``fingerprint`` and connected component ``label``."""
    hashed_df = materialize(
        with_simhash(docs_df.select("doc_id", "text", *_row_key()), shingle_words).drop(
            "text"
        )
    )
    edges_df, metrics = run_with_metrics(
        materialize,
        find_spanning_edges(hashed_df, radius, bucket_size),
        count=F.count("*"),
    )
    labels_df = compute_component_labels(edges_df, metrics["count"]).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = join_lookup(
        hashed_df,
        lookup_from_row_count(labels_df, 2 * metrics["count"]),
        ["fingerprint"],
    )
    return labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_spanning_forest(
    buckets: Iterator[tuple], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges for the buckets, using union-find to skip pairs that are already connected."""
    for chunk in chunk_by_size(
        (members for (members,) in buckets), len, _MAX_FOREST_NODES
    ):
        parents: dict[int, int] = {}
        for members in chunk:
            bits = np.array(members, np.int64).view(np.uint64)
            for left, right in np.argwhere(
                np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1)
            ).tolist():
                roots = _find_root(parents, members[left]), _find_root(
                    parents, members[right]
                )
                if roots[0] != roots[1]:
                    parents[max(roots)] = min(roots)
        yield from ((node, _find_root(parents, node)) for node in parents)


def _find_root(parents: dict[int, int], node: int) -> int:
    root = node
    while root in parents:
        root = parents[root]
    while node != root:
        parents[node], node = root, parents[node]
    return root
