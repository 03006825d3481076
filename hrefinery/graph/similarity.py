"""Exact Jaccard similarity search for domains with identical or near-identical sets of link targets.

Domains with identical sets are first deduplicated into one *list*, identified by its first domain, so that a million
mirrors cost no more than one. Lists are then compared by prefix filtering (Xiao et al., 2008): with targets sorted
by ascending frequency, two similar lists must share a target in their prefixes. The most frequent targets sort
last and generate no candidates. Most candidate pairs share one target by chance and are pruned by a bitmap
filter (Sandes et al., 2020). The exact intersection is computed only for the remaining pairs. Target sets are
never collected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrefinery.operators.joins import Lookup, join_lookup, prepare_lookup
from hrefinery.operators.ranking import number_rows
from hrefinery.workspace import materialize

_ROWS_PER_SLICE = 500
_MAX_SLICES = 1024
_LONGEST_LIST_IN_ONE_TASK = 10_000
_TARGETS_PER_BITMAP_WORD = 32
_MOST_BITMAP_WORDS = 4096
_SMALLER_FIRST = "size_a < size_b OR size_a = size_b AND list_a < list_b"


@dataclass(frozen=True)
class LinkLists:
    """Distinct target sets. ``members`` is ``(domain, list, size, copies)``; ``targets`` is ``(list, size, target)``."""

    members: DataFrame
    targets: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame, min_targets: int = 5) -> "LinkLists":
        return cls.from_pairs(
            materialize(links.select("source_domain", "target_domain").distinct()),
            min_targets,
        )

    @classmethod
    def from_pairs(cls, pairs: DataFrame, min_targets: int = 5) -> "LinkLists":
        """Build the lists from domain pairs that are already deduplicated and materialized."""
        pairs = pairs.selectExpr("source_domain AS domain", "target_domain AS target")
        fingerprint_cols = ["size", "high_bits", "low_bits"]
        fingerprints = (
            pairs.groupBy("domain")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("bit_xor(xxhash64(1, target)) AS high_bits"),
                F.expr("bit_xor(xxhash64(2, target)) AS low_bits"),
            )
            .filter(F.col("size") >= min_targets)
        )
        lists = fingerprints.groupBy(*fingerprint_cols).agg(
            F.min("domain").alias("list"), F.count("*").alias("copies")
        )
        members = materialize(
            join_lookup(fingerprints, lists, fingerprint_cols, "inner").select(
                "domain", "list", "size", "copies"
            )
        )
        representatives = members.filter("domain = list").select("list", "size")
        return cls(
            members,
            join_lookup(
                pairs.toDF("list", "target"), representatives, ["list"], "inner"
            ),
        )

    def mirrors(self) -> DataFrame:
        """Return one row per domain whose target set equals another's. Unlike pairwise output, this grows linearly."""
        duplicates = self.members.filter("copies > 1")
        return duplicates.selectExpr(
            "domain", "list AS mirror_group", "copies AS group_size", "size AS targets"
        )

    def similar_lists(self, threshold_pct: int = 70) -> DataFrame:
        """Return ``(list_a, list_b, shared_targets, jaccard)`` for distinct lists that meet the Jaccard threshold."""
        index = _Index.from_targets(self.targets)
        prefixes = index.prefixes(threshold_pct)
        candidates = _find_candidate_pairs(
            _trim_smaller_prefixes(prefixes, threshold_pct), prefixes, threshold_pct
        )
        return index.verified(candidates.filter(_SMALLER_FIRST), threshold_pct)

    def lists_with_a_twin(self, threshold_pct: int = 70) -> DataFrame:
        """Return each ``list`` that occurs in :meth:`similar_lists`, without enumerating all near-duplicate pairs.

        Each list is first compared with only the shortest list for each target in its prefix. This matches clusters
        of near-duplicates in linear time. The full search runs only for the lists that remain unmatched.
        """
        index = _Index.from_targets(self.targets)
        prefixes = index.prefixes(threshold_pct)
        pair_members = F.expr("explode(array(list_a, list_b)) AS list")
        shortest = F.expr("min(struct(size, list)) AS shortest")
        shortest_lists = (
            prefixes.groupBy("target").agg(shortest).select("target", "shortest.*")
        )
        initial_pairs = join_lookup(
            _add_column_suffix(prefixes, "a"),
            _add_column_suffix(shortest_lists, "b"),
            ["target"],
        ).filter("list_a != list_b")
        matched = materialize(
            index.verified(initial_pairs, threshold_pct).select(pair_members).distinct()
        )
        unmatched = prefixes.join(matched, "list", "left_anti")
        with_larger = _find_candidate_pairs(
            _trim_smaller_prefixes(unmatched, threshold_pct), prefixes, threshold_pct
        )
        with_smaller = _find_candidate_pairs(
            _trim_smaller_prefixes(prefixes.join(matched, "list"), threshold_pct),
            unmatched,
            threshold_pct,
        )
        remaining_matches = index.verified(
            with_larger.unionByName(with_smaller).filter(_SMALLER_FIRST), threshold_pct
        )
        return matched.union(remaining_matches.select(pair_members)).distinct()

    def similar_domains(self, threshold_pct: int = 70) -> DataFrame:
        """Return all similar domain pairs, including those with identical sets, with ``domain_a < domain_b``.

        The number of pairs is quadratic in the size of a mirror group; the output of :meth:`mirrors` is linear.
        """
        lists = self.members.filter("domain = list")
        exact_matches = lists.filter("copies > 1").selectExpr(
            "list", "list", "size", "1D"
        )
        group_sizes = prepare_lookup(lists.select("list", "copies"))
        pairs = materialize(self.similar_lists(threshold_pct).union(exact_matches))
        for side in "ab":
            key = f"list_{side}"
            pairs_with_sizes = join_lookup(
                pairs, group_sizes.renamed(list=key), [key], "inner"
            )
            members = self.members.selectExpr(
                f"list AS {key}", "copies", f"domain AS {side}"
            )
            pairs = _sliced_join(pairs_with_sizes, members, key, size="copies").drop(
                "copies", "slice"
            )
        domain_cols = "least(a, b) AS domain_a", "greatest(a, b) AS domain_b"
        return pairs.filter("list_a != list_b OR a < b").selectExpr(
            *domain_cols, "shared_targets", "jaccard"
        )


@dataclass(frozen=True)
class _Index:
    """Similarity index. ``ranked`` is ``(target, popularity, list, size, rest)``; ``bitmaps`` is ``(list, bitmap)``.

    Each list's targets are ordered from rare to frequent. ``rest`` is the length of the suffix starting at a target.
    """

    ranked: DataFrame
    bitmaps: Lookup

    @classmethod
    def from_targets(cls, targets: DataFrame) -> "_Index":
        targets = materialize(targets)
        popularity = targets.groupBy("target").agg(F.count("*").alias("popularity"))
        rows = join_lookup(targets, popularity, ["target"], "inner")
        block = F.expr("floor(2 * log2(popularity)) * 64 + (hash(target) & 63)")
        is_long = F.col("size") > _LONGEST_LIST_IN_ONE_TASK
        position = F.row_number().over(
            Window.partitionBy("list").orderBy(block, "target")
        )
        ranked = materialize(
            number_rows(
                rows.filter(is_long),
                by=["list"],
                block=block,
                order=["target"],
                name="position",
            )
            .unionByName(rows.filter(~is_long).withColumn("position", position))
            .selectExpr(
                "target", "popularity", "list", "size", "size - position + 1 AS rest"
            )
        )
        return cls(ranked, prepare_lookup(_build_bitmaps(ranked)))

    def prefixes(self, threshold_pct: int) -> DataFrame:
        """Return each list's prefix, excluding targets that occur in only one list."""
        return materialize(
            self.ranked.filter(
                f"popularity > 1 AND 100 * rest >= {threshold_pct} * size"
            )
        )

    def verified(self, candidates: DataFrame, threshold_pct: int) -> DataFrame:
        """Return the candidates that meet the threshold. Only lists passing the bitmap filter shuffle their targets."""
        pairs = materialize(
            candidates.select("list_a", "size_a", "list_b", "size_b")
            .filter(
                f"100 * least(size_a, size_b) >= {threshold_pct} * greatest(size_a, size_b)"
            )
            .distinct()
        )
        for side in "ab":
            key = f"list_{side}"
            pairs = join_lookup(
                pairs, self.bitmaps.renamed(list=key, bitmap=side), [key], "inner"
            )
        bitmap_filter = f"{100 + threshold_pct}L * {_difference_lower_bound_sql('a', 'b')} <= {100 - threshold_pct} * (size_a + size_b)"
        pairs = materialize(pairs.filter(bitmap_filter).drop("a", "b"))
        lists = pairs.selectExpr("explode(array(list_a, list_b)) AS list").distinct()
        targets = materialize(
            join_lookup(
                self.ranked.select("list", "size", "target"),
                lists,
                ["list"],
                "left_semi",
            )
        )
        return (
            _sliced_join(
                pairs, _add_column_suffix(targets, "a"), key="list_a", size="size_a"
            )
            .join(targets.selectExpr("list AS list_b", "target"), ["list_b", "target"])
            .groupBy("list_a", "size_a", "list_b", "size_b")
            .agg(
                F.expr("count(*) AS shared_targets"),
                F.expr("size_a + size_b - count(*) AS all_targets"),
            )
            .filter(f"100 * shared_targets >= {threshold_pct} * all_targets")
            .selectExpr(
                "list_a",
                "list_b",
                "shared_targets",
                "shared_targets / all_targets AS jaccard",
            )
        )


def _build_bitmaps(targets: DataFrame) -> DataFrame:
    """Return ``(list, bitmap)``. Each target flips one bit. The word count is a power of two that grows with the list."""
    word_count = f"pow(2, ceil(log2(size / {_TARGETS_PER_BITMAP_WORD})))"
    return (
        targets.withColumn(
            "words",
            F.expr(f"int(least(greatest({word_count}, 1), {_MOST_BITMAP_WORDS}))"),
        )
        .groupBy(
            "list",
            "words",
            F.expr("int(pmod(shiftright(xxhash64(target), 6), words)) AS word"),
        )
        .agg(F.expr("bit_xor(shiftleft(1L, int(xxhash64(target) & 63))) AS bits"))
        .groupBy("list", "words")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS bits"))
        .selectExpr(
            "list",
            "transform(sequence(0, words - 1), word -> nvl(try_element_at(bits, word), 0L)) AS bitmap",
        )
    )


def _difference_lower_bound_sql(a: str, b: str) -> str:
    """Return SQL for the Hamming distance of two bitmaps, a lower bound on their lists' symmetric difference size.

    The longer bitmap is XOR-folded to the length of the shorter one.
    """
    word_count = f"least(size({a}), size({b}))"
    word_indices = f"sequence(word, greatest(size({a}), size({b})) - 1, {word_count})"
    diff_bits = f"aggregate({word_indices}, 0L, (bits, place) -> bits ^ nvl(get({a}, place), 0L) ^ nvl(get({b}, place), 0L))"
    return f"aggregate(sequence(0, {word_count} - 1), 0, (total, word) -> total + bit_count({diff_bits}))"


def _add_column_suffix(lists: DataFrame, suffix: str) -> DataFrame:
    return lists.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in ("list", "size", "rest")}
    )


def _trim_smaller_prefixes(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Shorten the prefixes for the smaller list of a pair, which must share a larger fraction of its targets."""
    return prefixes.filter(
        f"{100 + threshold_pct} * rest >= {2 * threshold_pct} * size"
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return list pairs whose prefixes share a target, with enough targets remaining to reach the threshold."""
    prefix_matches = _sliced_join(
        _add_column_suffix(left, "a"),
        _add_column_suffix(right, "b"),
        key="target",
        size="popularity",
    )
    return prefix_matches.filter(
        f"{100 + threshold_pct} * least(rest_a, rest_b) >= {threshold_pct} * (size_a + size_b)"
    )


def _sliced_join(left: DataFrame, right: DataFrame, key: str, size: str) -> DataFrame:
    """Run a salted many-to-many join, spreading skewed keys across tasks based on a ``size`` column on both sides."""
    salt_count = f"int(least({size} div {_ROWS_PER_SLICE} + 1, {_MAX_SLICES}))"
    replicated = left.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS slice"
    )
    salted = right.selectExpr("*", f"pmod(hash(*), {salt_count}) AS slice")
    return replicated.join(salted, [key, size, "slice"])
