"""The domain graph and the message-passing primitive shared by the graph algorithms."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.domains import filter_cross_domain_links
from hrefinery.workspace import materialize, run_with_metrics

Send = Callable[[DataFrame], DataFrame]

_MIN_EDGES_PER_TASK = 20_000
_MAX_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DomainGraph:
    """A directed graph of domains, with no duplicate edges or self-loops.

    ``nodes`` is ``(node, domain, in_degree, out_degree)`` and ``edges`` is ``(sender, receiver)``. A node id
    is an even 64-bit hash of its domain, so edges are encoded without a join and ids are in random order.
    On a hash collision, all ids are regenerated with a new seed.
    """

    nodes: DataFrame
    edges: DataFrame
    edge_count: int

    @classmethod
    def from_links(cls, links: DataFrame) -> "DomainGraph":
        return cls.from_pairs(
            materialize(
                filter_cross_domain_links(links)
                .select("source_domain", "target_domain")
                .distinct()
            )
        )

    @classmethod
    def from_pairs(cls, pairs: DataFrame) -> "DomainGraph":
        """Build a graph from cross-domain pairs that are already deduplicated and materialized."""
        endpoints = pairs.selectExpr(
            "stack(2, source_domain, true, target_domain, false) AS (domain, is_source)"
        )
        degrees = endpoints.groupBy("domain").agg(
            F.expr("count_if(NOT is_source) AS in_degree"),
            F.expr("count_if(is_source) AS out_degree"),
        )
        for seed in count():
            nodes_by_id = degrees.groupBy(_node("domain", seed).alias("node")).agg(
                *(F.min(col_name).alias(col_name) for col_name in degrees.columns),
                F.count("*").alias("domains"),
            )
            nodes, metrics = run_with_metrics(
                materialize,
                nodes_by_id,
                edges=F.sum("out_degree"),
                clash=F.expr("any(domains > 1)"),
            )
            if not metrics["clash"]:
                edges = pairs.select(
                    _node("source_domain", seed), _node("target_domain", seed)
                )
                return cls(
                    nodes.drop("domains"),
                    edges.toDF("sender", "receiver"),
                    metrics["edges"] or 0,
                )

    @property
    def reversed_edges(self) -> DataFrame:
        return self.edges.selectExpr("receiver AS sender", "sender AS receiver")

    def with_domains(self, node_values: DataFrame) -> DataFrame:
        """Return every ``domain`` with its node's values, or nulls if it has none."""
        return (
            self.nodes.select("node", "domain")
            .join(node_values, "node", "left")
            .drop("node")
        )


def _node(domain: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), domain).bitwiseAND(-2)


@contextmanager
def routes(edges: DataFrame, edge_count: int) -> Iterator[Send]:
    """Partition and cache the edges once, and yield a ``send`` function that passes messages along them.

    ``send`` takes rows ``(node, ...)`` and returns one row per outgoing edge: the receiver as ``node``, the
    sender's values and the edge's other columns. Only the values are shuffled. The edges stay cached and
    partitioned by sender, and Spark recomputes lost partitions from storage.

    A hub, a sender whose edges exceed half the target partition size, is salted into slices that each get
    a copy of its values. By that definition there are at most twice as many hubs as partitions.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, math.ceil(edge_count / _MIN_EDGES_PER_TASK)),
        edge_count // _MAX_EDGES_PER_TASK,
    )
    slice_count = (
        _count_slices_per_sender(edges, edge_count // (2 * num_partitions))
        if num_partitions > 1
        else None
    )
    join_keys = ["sender"]
    if slice_count is not None:
        join_keys.append("slice")
        edges = edges.withColumn("slice", F.pmod(F.hash("receiver"), slice_count))
    cached_edges = edges.repartition(num_partitions, *join_keys).persist()

    def send(node_values: DataFrame) -> DataFrame:
        messages = node_values.withColumnRenamed("node", "sender")
        if slice_count is not None:
            messages = messages.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), slice_count - 1))
            )
        return (
            cached_edges.join(messages.hint("shuffle_hash"), join_keys)
            .drop(*join_keys)
            .withColumnRenamed("receiver", "node")
        )

    try:
        yield send
    finally:
        cached_edges.unpersist()


def _count_slices_per_sender(edges: DataFrame, edges_per_slice: int) -> Column | None:
    """Return an expression for each sender's number of slices (salt buckets), or None if there are no hubs."""
    hubs = (
        edges.groupBy("sender")
        .count()
        .filter(F.col("count") > edges_per_slice)
        .collect()
    )
    if not hubs:
        return None
    map_args = (
        F.lit(value)
        for sender, degree in hubs
        for value in (sender, math.ceil(degree / edges_per_slice))
    )
    return F.coalesce(F.create_map(*map_args)[F.col("sender")], F.lit(1))
