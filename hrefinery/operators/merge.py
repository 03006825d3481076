"""Upserts into tables with serial IDs, since plain Parquet does not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    id_col: str,
    last_id: int,
    now: Column,
) -> DataFrame:
    """Merge ``source`` into ``target``, adding an ``outcome`` of ``inserted``, ``updated`` or ``kept`` per key.

    Keys must be unique on both sides. Non-key ``source`` columns overwrite existing values, even when null.
    Existing rows keep their ID and ``created_at``; new rows get an ID above ``last_id`` and are stamped ``now``.
    """
    in_target = F.col(id_col).isNotNull()
    in_source = F.col("fresh").isNotNull()
    value_cols = [name for name in source.columns if name not in keys]
    merged = target.join(
        source.select(*keys, F.struct(*value_cols).alias("fresh")), list(keys), "full"
    ).withColumns(
        {
            **{
                name: F.when(in_source, F.col(f"fresh.{name}")).otherwise(F.col(name))
                for name in value_cols
            },
            id_col: F.coalesce(id_col, last_id + 1 + F.monotonically_increasing_id()),
            "created_at": F.when(in_target, F.col("created_at")).otherwise(now),
            "outcome": F.when(~in_target, "inserted")
            .when(in_source, "updated")
            .otherwise("kept"),
        }
    )
    return merged.select(*target.columns, "outcome")
