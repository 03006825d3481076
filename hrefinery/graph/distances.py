"""Link distance metrics for domains. Each step sends messages only from the nodes that just changed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.graph.domain_graph import DomainGraph, routes
from hrefinery.operators.joins import Lookup, join_lookup, prepare_lookup
from hrefinery.workspace import (
    Stage,
    materialize,
    run_with_metrics,
    compute_num_partitions,
    write_stage,
)

_GROWTH_BEFORE_MERGE = 4
_SKETCHES_PER_TASK = 50_000
_RECEIVERS_PER_ROW = 1_000
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def compute_hop_distances(graph: DomainGraph, targets: DataFrame) -> DataFrame:
    """Return ``(domain, hops, nearest)``: the shortest distance to any ``domain`` in ``targets``, and that target.

    Ties go to the target that sorts first. Both values are null if no target is reachable.
    Runs one multi-source breadth-first search from the targets over the reversed edges.
    """
    visited = _NodeChangeLog(latest=lambda rows: rows)
    reached = graph.nodes.join(targets, "domain", "left_semi").selectExpr(
        "node", "0 AS hops", "domain AS nearest"
    )
    with routes(graph.reversed_edges, graph.edge_count) as send:
        while (frontier := visited.append(reached)) is not None:
            agg_exprs = (F.min("hops") + 1).alias("hops"), F.min("nearest").alias(
                "nearest"
            )
            candidates = prepare_lookup(send(frontier).groupBy("node").agg(*agg_exprs))
            reached = candidates.rows.join(
                visited.rows(among=candidates), "node", "left_anti"
            )
    return graph.with_domains(visited.rows())


def harmonic_centrality(graph: DomainGraph, precision: int = 10) -> DataFrame:
    """Return ``(domain, centrality)``: the estimated sum of 1 / distance from all domains that can reach the domain.

    Implements HyperBall (Boldi and Vigna, 2013). Each node keeps a HyperLogLog sketch, with ``2^precision``
    registers, of the domains within the current distance. Domains added to the sketch in a step are at
    exactly that distance. Iteration continues until no sketch changes. The default precision has a standard
    error of about 3% and uses 1 KB per domain.

    A sketch is shuffled once per task that needs it, not once per edge. Sketches are stored and shuffled sorted by
    size, so the near-identical sketches of domains downstream of the same hub are adjacent and compress well.
    """
    spark = graph.nodes.sparkSession
    node_count = graph.nodes.count()
    tasks = compute_num_partitions(spark, node_count, _SKETCHES_PER_TASK)
    sketch_log = _NodeChangeLog(latest=_get_latest_node_rows)
    frontier = sketch_log.append(
        graph.nodes.groupBy("node", "out_degree")
        .agg(F.hll_sketch_agg("node", precision).alias("ball"))
        .selectExpr(
            "node", "out_degree", "0 AS step", "ball", "1L AS size", "0D AS centrality"
        )
    )
    with routes(
        _build_adjacency_lists(graph, tasks), graph.edge_count
    ) as send, _in_memory_aggregation(spark):
        for distance in count(1):
            if frontier is None or not (
                message_count := frontier.agg(F.sum("out_degree")).first()[0]
            ):
                return graph.with_domains(
                    _get_latest_node_rows(sketch_log.history().drop("ball")).select(
                        "node", "centrality"
                    )
                )
            senders = frontier.filter("out_degree > 0")
            incoming_sketches = _union_incoming_sketches(
                send(senders.select("node", "size", "ball")), tasks
            )
            # Once messages outnumber nodes, rewriting the full state is cheaper than keeping older runs.
            if message_count > node_count:
                state = sketch_log.replace(
                    _update_sketches(
                        sketch_log.history(), incoming_sketches, distance, tasks
                    )
                )
                frontier = state.filter(F.col("step") == distance)
            else:
                reached = send(senders.select("node")).selectExpr(
                    "explode(flatten(lists.receivers)) AS node"
                )
                updated = _update_sketches(
                    sketch_log.history(among=prepare_lookup(reached.distinct())),
                    incoming_sketches,
                    distance,
                    tasks,
                )
                frontier = sketch_log.append(updated.filter(F.col("step") == distance))


def _build_adjacency_lists(graph: DomainGraph, tasks: int) -> DataFrame:
    """Group each sender's edges into ``lists`` of ``(task, receivers)``, splitting long lists across rows.

    A receiver is assigned to one task, unless its edges exceed half a task's target size, in which case they are
    salted across all tasks.
    """
    is_hub = F.col("in_degree") > max(
        _SKETCHES_PER_TASK, graph.edge_count // (2 * tasks)
    )
    hubs = [row.node for row in graph.nodes.filter(is_hub).select("node").collect()]
    task_id = F.pmod(
        F.hash("receiver", F.when(F.col("receiver").isin(hubs), F.col("sender"))),
        F.lit(tasks),
    )
    split_counts = graph.nodes.filter(
        F.col("out_degree") > _RECEIVERS_PER_ROW
    ).selectExpr("node AS sender", f"ceil(out_degree / {_RECEIVERS_PER_ROW}) AS parts")
    return materialize(
        join_lookup(graph.edges, split_counts, ["sender"])
        .select(
            "sender",
            "receiver",
            task_id.alias("task"),
            F.expr("pmod(xxhash64(receiver), nvl(parts, 1)) AS part"),
        )
        .repartition(tasks, "sender", "part")
        .groupBy("sender", "part", "task")
        .agg(F.collect_list("receiver").alias("receivers"))
        .groupBy("sender", "part")
        .agg(F.collect_list(F.struct("task", "receivers")).alias("lists"))
        .withColumnRenamed("part", "receiver")
    )


def _union_incoming_sketches(messages: DataFrame, tasks: int) -> DataFrame:
    """Union each node's incoming sketches into ``(node, news)``. A salted hub gets one row per task it spans."""
    return (
        messages.sortWithinPartitions("size")
        .select(F.inline("lists"), "ball")
        .repartitionById(tasks, "task")
        .select("task", F.explode("receivers").alias("node"), "ball")
        .groupBy("task", "node")
        .agg(F.hll_union_agg("ball").alias("news"))
        .drop("task")
        .sortWithinPartitions(F.hll_sketch_estimate("news"))
    )


def _update_sketches(
    history: DataFrame, news: DataFrame, distance: int, tasks: int
) -> DataFrame:
    """Merge incoming sketches into each node's latest row, setting ``step`` to ``distance`` if the sketch changed."""
    latest_row = F.max_by(F.struct(*history.columns), "step").alias("last")
    return (
        history.unionByName(news, allowMissingColumns=True)
        .repartition(tasks, "node")
        .groupBy("node")
        .agg(
            latest_row, F.expr("if(count(news) > 0, hll_union_agg(news), NULL) AS news")
        )
        .selectExpr("last.*", "explode(array(hll_union(last.ball, news))) AS grown")
        .withColumn("changed", _content(F.col("grown")) != _content(F.col("ball")))
        .selectExpr(
            "*",
            "if(changed, greatest(hll_sketch_estimate(grown) - size, 0), 0) AS gain",
        )
        .selectExpr(
            "node",
            "out_degree",
            f"if(changed, {distance}, step) AS step",
            "if(changed, grown, ball) AS ball",
            "size + gain AS size",
            f"centrality + gain / {distance} AS centrality",
        )
        .sortWithinPartitions("size")
    )


@contextmanager
def _in_memory_aggregation(spark: SparkSession) -> Iterator[None]:
    """Temporarily raise the sort-based aggregation threshold so a task can keep one sketch per node in memory.

    Spark would otherwise sort and spill one sketch per edge.
    """
    previous_threshold = spark.conf.get(_AGG_FALLBACK_THRESHOLD_KEY)
    spark.conf.set(_AGG_FALLBACK_THRESHOLD_KEY, str(_SKETCHES_PER_TASK * 5 // 4))
    try:
        yield
    finally:
        spark.conf.set(_AGG_FALLBACK_THRESHOLD_KEY, previous_threshold)


class _NodeChangeLog:
    """Node state stored as a few materialized runs of changes, from which ``latest`` selects each node's current row.

    A run is compacted with later runs only once they are several times its size, so small updates never rewrite a
    large state.
    """

    def __init__(self, latest: Callable[[DataFrame], DataFrame]):
        self._latest = latest
        self._runs: list[tuple[Stage, int]] = []

    def append(self, changes: DataFrame) -> DataFrame | None:
        """Materialize the changes as a new run and return them for the next step, or None if there are none."""
        self._runs.append(new_run := _materialize_and_count(changes))
        sizes = [size for _, size in self._runs[:-1]]
        merge_start = next(
            (
                i
                for i, size in enumerate(sizes)
                if _GROWTH_BEFORE_MERGE * size <= sum(sizes[i:])
            ),
            None,
        )
        if (
            merge_start is not None
            and len(runs_to_merge := self._runs[merge_start:-1]) >= _GROWTH_BEFORE_MERGE
        ):
            self._runs[merge_start:-1] = [
                _materialize_and_count(self._latest(_union(runs_to_merge)))
            ]
            for stage, _ in runs_to_merge:
                stage.release()
        stage, size = new_run
        return stage.rows if size else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace all runs with a full snapshot of node state and return the materialized rows."""
        stale_runs, self._runs = self._runs, [_materialize_and_count(rows)]
        for stage, _ in stale_runs:
            stage.release()
        return _union(self._runs)

    def history(self, among: Lookup | None = None) -> DataFrame:
        """Return all stored rows, optionally filtered to the nodes in ``among``. A small lookup needs no shuffle."""
        rows = _union(self._runs)
        return (
            rows if among is None else join_lookup(rows, among, ["node"], "left_semi")
        )

    def rows(self, among: Lookup | None = None) -> DataFrame:
        """Return the latest row for each node in :meth:`history`."""
        return self._latest(self.history(among))


def _materialize_and_count(rows: DataFrame) -> tuple[Stage, int]:
    stage, metrics = run_with_metrics(write_stage, rows, count=F.count("*"))
    return stage, metrics["count"]


def _union(runs: list[tuple[Stage, int]]) -> DataFrame:
    return reduce(DataFrame.unionByName, (stage.rows for stage, _ in runs))


def _get_latest_node_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("node")
        .agg(F.max_by(F.struct(*rows.columns), "step").alias("last"))
        .select("last.*")
    )


def _content(sketch: Column) -> Column:
    """Return a comparable representation of a sketch, excluding its metadata.

    In the DataSketches format, a dense sketch has a ten-word preamble before its registers. A sparse sketch is a set
    of hashes, whose count is given by its estimate.
    """
    has_registers = F.substring(sketch, 1, 1) == F.lit(bytes([10]))
    hash_count = F.hll_sketch_estimate(sketch).cast("string").cast("binary")
    return F.when(has_registers, F.substr(sketch, F.lit(41))).otherwise(hash_count)
