"""Deterministic hash buckets and row keys that are easy to reproduce outside Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """Return the first eight hex digits of the text's MD5, modulo ``num_buckets``. Null is treated as ``''``."""
    hash_prefix = F.substring(F.md5(F.coalesce(text, F.lit(""))), 1, 8)
    return (F.conv(hash_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")


def row_key(*cols: Column | str) -> Column:
    """Hash columns into a 32-digit hex key. JSON encoding distinguishes ``('a', 'bc')`` from ``('ab', 'c')``."""
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    return F.substring(F.sha2(F.to_json(F.array(*string_cols)), 256), 1, 32)
