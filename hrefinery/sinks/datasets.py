"""Plain partitioned Parquet datasets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery import filesystem
from hrefinery.functions.keys import hash_bucket
from hrefinery.sources.tables import create_empty_df

BUCKET = "domain_bucket"
SOURCE_BUCKETS = 100
TARGET_BUCKETS = 16

Layout = Callable[[DataFrame], DataFrame]


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    mode: str = "append",
    layout: Layout | None = None,
) -> None:
    """Write a few well-sized files per partition, sorted by ``sort_by`` to enable data skipping.

    Rebalancing coalesces small partitions and splits skewed ones across tasks. Callers that know the
    partition sizes can pass a ``layout`` function to repartition the data themselves.
    """
    (
        (layout(df) if layout else df.hint("rebalance", *partition_by))
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode=mode, partitionBy=list(partition_by))
    )


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dataset with an explicit schema, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else create_empty_df(spark, schema)
    )


@dataclass(frozen=True)
class BucketedLinks:
    """Links partitioned by ``domain_bucket``, a stable hash of one of their domain columns.

    Partitioning by domain would create millions of small files, and partition paths cannot distinguish
    null from ``''``.
    """

    spark: SparkSession
    path: str
    schema: str
    domain_column: str
    buckets: int

    def append(
        self, links: DataFrame, sort_by: Sequence[str] = (), count: int | None = None
    ) -> None:
        """Append links, skipping the write if there are none. Pass a known ``count`` to avoid an ``isEmpty`` job."""
        if not (links.isEmpty() if count is None else count == 0):
            bucketed = links.withColumn(
                BUCKET, hash_bucket(self.domain_column, self.buckets)
            )
            write_partitioned(
                bucketed, self.path, [BUCKET], [*sort_by, self.domain_column]
            )

    def read(self) -> DataFrame:
        return read_dataset(self.spark, self.path, f"{self.schema}, {BUCKET} int")

    def read_domain(self, domain: str) -> DataFrame:
        """Read one domain's links, using partition pruning to scan only its bucket."""
        bucket_filter = F.col(BUCKET) == hash_bucket(F.lit(domain), self.buckets)
        return self.read().filter(bucket_filter & (F.col(self.domain_column) == domain))
