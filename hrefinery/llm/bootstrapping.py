"""Entity set expansion by bootstrapping over a pattern-instance graph (Brin, 1998; Agichtein and Gravano, 2000)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.workspace import materialize, run_with_metrics

_Z_SQUARED = 1.96**2
# Quantising to multiples of a power of two makes sums exact in any order, so results do not depend on partitioning.
_CONFIDENCE_STEPS = 1024


def discover_instances(
    edges: DataFrame, seeds: DataFrame, min_confidence: float
) -> DataFrame:
    """Return ``(value, kind, confidence)`` for the instances discovered from ``seeds``, excluding the seeds.

    ``edges`` is ``(pattern, value)`` and ``seeds`` is ``(value, kind)``. Both are deduplicated, so duplicate documents
    add no evidence. A pattern's confidence in a kind is the lower bound of the 95% Wilson interval for the fraction of
    its instances with that kind, each weighted by its own confidence. Patterns that reach ``min_confidence`` propagate
    kind and confidence to their other instances; the highest confidence is used, with ties going to the kind that sorts
    last. Confidence therefore decays with each hop from the seeds. Iteration stops when no new instances are found.
    """
    edges = materialize(edges.distinct())
    # Prune patterns that would miss the threshold even if all but one of their instances were seeds.
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    viable_patterns = pattern_counts.filter(
        _wilson_bound(F.col("instances") - 1, F.col("instances")) >= min_confidence
    )
    edges = materialize(join_lookup(edges, viable_patterns, ["pattern"], "inner"))

    seed_instances = (
        seeds.select("value", "kind").distinct().withColumn("confidence", F.lit(1.0))
    )
    discovered = seed_instances.limit(0)
    while True:
        known = prepare_lookup(seed_instances.unionByName(discovered))
        confidence = _wilson_bound(F.sum("confidence"), F.col("instances")).alias(
            "confidence"
        )
        scores = (
            join_lookup(edges, known, ["value"], "inner")
            .groupBy("pattern", "instances", "kind")
            .agg(confidence)
        )
        accepted_patterns = scores.filter(F.col("confidence") >= min_confidence).drop(
            "instances"
        )
        accepted_patterns = prepare_lookup(accepted_patterns, patterns=F.count("*"))
        if not accepted_patterns.figures["patterns"]:
            return discovered
        candidates = join_lookup(
            join_lookup(edges, accepted_patterns, ["pattern"], "inner"),
            known,
            ["value"],
            "left_anti",
        )
        best = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_instances, metrics = run_with_metrics(
            materialize,
            best.select("value", "best.kind", "best.confidence"),
            count=F.count("*"),
        )
        if not metrics["count"]:
            return discovered
        discovered = discovered.unionByName(new_instances)


def _wilson_bound(successes: Column, trials: Column) -> Column:
    margin = F.sqrt(
        _Z_SQUARED * (successes * (1 - successes / trials) + _Z_SQUARED / 4)
    )
    lower_bound = (successes + _Z_SQUARED / 2 - margin) / (trials + _Z_SQUARED)
    return F.floor(lower_bound * _CONFIDENCE_STEPS) / _CONFIDENCE_STEPS
