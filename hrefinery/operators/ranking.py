"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, by: Sequence[str], block: Column, order: Sequence[str], name: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, ordered by ``block`` and then by ``order``.

    Sorting is done per block rather than per group. Only a group's block counts are shuffled to one partition.
    """
    with_block = df.withColumn("_block", block)
    cumulative_window = Window.partitionBy(*by).orderBy("_block")
    offsets = (
        with_block.groupBy(*by, "_block")
        .count()
        .select(
            *by,
            "_block",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset")
        )
    )
    block_row_num = F.row_number().over(
        Window.partitionBy(*by, "_block").orderBy(*order)
    )
    return with_block.join(offsets, [*by, "_block"]).select(
        *df.columns, (F.col("_offset") + block_row_num).alias(name)
    )


def top_n_by_links(
    counts: DataFrame, by: Sequence[Column | str], item_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``links``, with ties broken by ``item_col`` and the rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only a few rows per task.
    """
    window = Window.partitionBy(*by).orderBy(F.desc("links"), item_col)
    return counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def top_n_with_link_share(
    links: DataFrame, group_col: str, item_col: str, share_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` items per group by link count, with their share of the group's links in ``share_col``."""
    counts = links.groupBy(group_col, item_col).agg(F.count("*").alias("links"))
    totals = counts.groupBy(group_col).agg(F.sum("links").alias("total"))
    return (
        top_n_by_links(counts, [group_col], item_col, n)
        .join(totals, group_col)
        .select(
            group_col,
            "place",
            item_col,
            "links",
            F.expr("links / total").alias(share_col),
        )
    )
