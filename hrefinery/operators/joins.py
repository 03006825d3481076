"""Skew-aware joins between a large fact table and a lookup table."""

import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.sketches import find_heavy_hitters
from hrefinery.workspace import checkpoint, run_with_metrics

BROADCAST_LIMIT_SETTING = "spark.hrefinery.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Nested values are sized by casting them to strings, where each element takes at least three characters.
_BYTES_PER_PRINTED_CHAR = 6
_HOT_KEY_MIN_SHARE = 0.001
_NUM_SALTS = 1024


class Lookup(NamedTuple):
    """A materialized lookup table with its metrics and a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    figures: dict[str, Any]

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def renamed(self, **new_names: str) -> "Lookup":
        return self._replace(rows=self.rows.withColumnsRenamed(new_names))


def prepare_lookup(df: DataFrame, **metrics: Column) -> Lookup:
    """Checkpoint a lookup table, collecting its estimated uncompressed size and any ``metrics`` in the same pass."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif "<" in data_type:
            row_bytes += _BYTES_PER_PRINTED_CHAR * F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    checkpointed, observed = run_with_metrics(
        checkpoint, df, _bytes=F.sum(row_bytes), **metrics
    )
    return Lookup(
        checkpointed,
        is_small=(observed["_bytes"] or 0) <= _get_broadcast_limit(df),
        figures=observed,
    )


def lookup_from_row_count(df: DataFrame, row_count: int) -> Lookup:
    """Build a lookup from a stored table of fixed-width columns, sizing it from ``row_count`` to avoid a scan."""
    return Lookup(
        df,
        is_small=row_count * len(df.columns) * _BYTES_PER_FIELD
        <= _get_broadcast_limit(df),
        figures={},
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, broadcasting a small lookup and salting hot keys otherwise.

    Salting spreads each hot key's fact rows across partitions and replicates only those keys' lookup rows.
    The salt is a row hash, so partitioning is deterministic across task retries. Pass precomputed
    ``links`` counts per key as ``counts`` to avoid an extra scan for hot key detection.
    ``tasks`` sets the number of partitions for a salted join and defaults to the session's setting.
    """
    if isinstance(lookup, DataFrame):
        lookup = prepare_lookup(lookup)
    if lookup.is_small:
        return facts.join(lookup.for_join(), list(keys), how)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(_find_hot_keys(key_hash, facts, counts))
    salted = facts.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(_row_hash(facts), F.lit(_NUM_SALTS))).otherwise(0),
    )
    max_salt = F.when(is_hot, _NUM_SALTS - 1).otherwise(0)
    replicated = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    if tasks is not None:
        salted, replicated = (
            side.repartition(tasks, *keys, "_salt") for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, casting it to a string first if it contains maps or variants, which Spark cannot hash."""
    row = F.struct("*")
    return F.hash(
        row.cast("string")
        if re.search("map<|variant", df.schema.simpleString())
        else row
    )


def _find_hot_keys(
    key_hash: Column, facts: DataFrame, counts: DataFrame | None
) -> list[int]:
    """Return the key hashes that each cover at least 0.1% of fact rows. There are at most 2,000, even if estimated."""
    if counts is None:
        hot_keys = find_heavy_hitters(facts, key_hash, _HOT_KEY_MIN_SHARE)
    else:
        hot_keys = counts.filter(
            F.col("links") >= counts.agg(F.sum("links") * _HOT_KEY_MIN_SHARE).scalar()
        ).select(key_hash)
    return [row[0] for row in hot_keys.collect()]
