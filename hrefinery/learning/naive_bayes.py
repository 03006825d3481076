"""Naive Bayes implemented with joins and aggregations.

Features are stored as rows, so a site with millions of them is never collected into a single vector and the
vocabulary size is unbounded. Scores are summed as fixed-point integers, so results are exactly reproducible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.workspace import materialize, run_with_metrics, compute_num_partitions

_FIXED_POINT_SCALE = 1_000_000
_ROWS_PER_TASK = 500_000


def classify(
    features: DataFrame, labels: DataFrame, smoothing: float = 30.0
) -> DataFrame:
    """Return each site with a ``guesses`` array of ``(label, probability)``, sorted by descending probability.

    ``features`` is ``(site, feature)`` and ``labels`` is ``(site, label)`` for the training sites. Each feature's
    label counts are smoothed with ``smoothing`` pseudo-observations that follow the class priors, which limits the
    influence of rare features. Features are strongly correlated, so probabilities are tempered by the feature count.

    Rows are partitioned by site before the votes are exploded, so each task aggregates only its own sites, and
    the partition count scales with the input. Sites with too many features for one task are salted across all tasks.
    """
    spark = features.sparkSession
    training = prepare_lookup(labels, total=F.count("*"), labels=F.collect_set("label"))
    classes = list(training.figures["labels"] or ())
    skewed_sites = F.collect_list(
        F.when(F.col("count") > _ROWS_PER_TASK, F.col("site"))
    )
    sizes, metrics = run_with_metrics(
        materialize,
        features.groupBy("site").count(),
        rows=F.sum("count"),
        crowded=skewed_sites,
    )
    num_partitions = compute_num_partitions(
        spark, max(metrics["rows"] or 0, sizes.count() * len(classes)), _ROWS_PER_TASK
    )
    priors = training.rows.groupBy("label").agg(
        (F.count("*") / F.lit(training.figures["total"])).alias("prior")
    )
    counts = (
        join_lookup(features, training, ["site"], "inner")
        .groupBy("feature", "label")
        .count()
    )
    # The likelihood term shared by all labels cancels out, which keeps the model sparse.
    score_expr = (
        f"bigint({_FIXED_POINT_SCALE} * log1p(count / ({smoothing} * prior))) AS score"
    )
    model = join_lookup(counts, priors, ["label"], "inner").selectExpr(
        "feature", "label", score_expr
    )
    # Pack each vote into one integer for the shuffle: score * base + label index.
    base = max(len(classes), 1)
    label_array = F.lit(classes).cast(ArrayType(labels.schema["label"].dataType))
    packed_vote = (
        F.col("score") * base + F.array_position(label_array, F.col("label")) - 1
    )
    feature_votes = (
        model.repartition(num_partitions, "feature")
        .groupBy("feature")
        .agg(F.collect_list(packed_vote).alias("votes"))
    )
    votes = (
        join_lookup(features, feature_votes, ["feature"], "inner", tasks=num_partitions)
        .withColumn(
            "slice",
            F.when(
                F.col("site").isin(metrics["crowded"]),
                F.hash("feature") % num_partitions,
            ),
        )
        .repartition(
            num_partitions,
            *(partition_keys := ["site", "slice"] if metrics["crowded"] else ["site"]),
        )
        .select(*partition_keys, F.explode("votes").alias("vote"))
        .groupBy(*partition_keys, F.expr(f"int(vote % {base}) AS place"))
        .agg(F.expr(f"sum(vote div {base}) AS score"))
        .select("site", label_array[F.col("place")].alias("label"), "score")
    )
    prior_scores = (
        sizes.withColumn(
            "labels", priors.agg(F.collect_list(F.struct("label", "prior"))).scalar()
        )
        .select("site", "count", F.inline("labels"))
        .selectExpr(
            "site",
            "label",
            f"bigint({_FIXED_POINT_SCALE} * ln(prior)) AS score",
            "count",
        )
    )
    return (
        prior_scores.unionByName(votes, allowMissingColumns=True)
        .repartition(num_partitions, "site")
        .groupBy("site", "label")
        .agg(F.expr(f"-sum(score) / {_FIXED_POINT_SCALE} / sqrt(max(count)) AS cost"))
        .groupBy("site")
        .agg(F.expr("sort_array(collect_list(struct(cost, label))) AS costs"))
        .selectExpr(
            "site",
            "transform(costs, c -> struct(c.label, exp(costs[0].cost - c.cost) AS odds)) AS options",
        )
        .selectExpr(
            "*", "aggregate(options, 0D, (total, o) -> total + o.odds) AS total"
        )
        .selectExpr(
            "site",
            "transform(options, o -> struct(o.label, o.odds / total AS probability)) AS guesses",
        )
    )
