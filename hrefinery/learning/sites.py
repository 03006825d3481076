"""Predict the site categories and advertising flags that are missing from the lookup tables.

About a quarter of the sites are held out: their labels are excluded from training so that they can
be used for evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.learning.naive_bayes import classify
from hrefinery.operators.categories import get_directory_categories
from hrefinery.operators.enrichment import with_ad_flag
from hrefinery.operators.suffixes import SuffixList
from hrefinery.workspace import materialize, compute_num_partitions

_NAME_NGRAM_SIZE = 4
_LINKS_PER_TASK = 250_000
# Unpivot each link into (site, kind, value) features for its source and target sites.
_LINK_FEATURES = """stack(5,
    target, 'section', target_section,
    target, 'parameter', parameter,
    target, 'from', source,
    source, 'section', source_section,
    source, 'to', target)"""


def is_held_out() -> Column:
    """Return whether ``site`` is in the holdout set. The split depends only on the name, so it is stable."""
    return F.substring(F.md5("site"), 1, 1).isin("0", "1", "2", "3")


def extract_site_features(
    links: DataFrame, suffixes: SuffixList
) -> tuple[DataFrame, DataFrame]:
    """Return the linked sites and the distinct ``(site, feature)`` rows, where each feature is a 64-bit hash.

    Features are a site's URL sections, the first query parameter of its inbound links, its neighbours in the
    link graph, its log-scaled in-degree and out-degree, its suffix and the character n-grams of its name.
    """
    site_links = suffixes.split(
        suffixes.split(links, "source_url", site="source"), "target_url", site="target"
    )
    link_attributes = site_links.select(
        "source",
        "target",
        urls.extract_subsection(urls.path("source_url"), "loose").alias(
            "source_section"
        ),
        urls.extract_subsection(urls.path("target_url"), "loose").alias(
            "target_section"
        ),
        F.regexp_extract("target_url", r"\?([^=&#]*+)", 1).alias("parameter"),
    )
    # Deduplication keeps every feature a task has seen in memory, so bound the number of links per task.
    num_partitions = compute_num_partitions(
        links.sparkSession, links.count(), _LINKS_PER_TASK
    )
    link_features = materialize(
        link_attributes.repartition(num_partitions, "source", "target")
        .selectExpr(f"{_LINK_FEATURES} AS (site, kind, value)")
        .dropna()
        .selectExpr("site", "kind", "xxhash64(kind, value) AS feature")
        .distinct()
    )
    sites = materialize(
        link_features.groupBy("site")
        .agg(
            F.expr("any(kind = 'parameter') AS is_linked"),
            F.expr(
                "xxhash64('referrers', floor(log2(1 + count_if(kind = 'from')))) AS referrers"
            ),
            F.expr(
                "xxhash64('targets', floor(log2(1 + count_if(kind = 'to')))) AS targets"
            ),
        )
        .filter("is_linked")
    )
    named_sites = sites.selectExpr(
        "*", "concat('^', substring_index(site, '.', 1), '$') AS name"
    )
    ngrams = f"transform(sequence(1, length(name) - 2), i -> xxhash64('name', substring(name, i, {_NAME_NGRAM_SIZE})))"
    suffix = "xxhash64('suffix', substring(site, length(name)))"
    site_features = named_sites.selectExpr(
        "site", f"explode(array_union({ngrams}, array(referrers, targets, {suffix})))"
    )
    return sites.select("site"), link_features.drop("kind").union(site_features)


def predict_categories(
    links: DataFrame, suffixes: SuffixList, directory: DataFrame
) -> DataFrame:
    """Return every linked site with its directory category, if any, and its predicted category."""
    sites, features = extract_site_features(links, suffixes)
    site_categories = sites.join(
        get_directory_categories(directory), "site", "left"
    ).select(
        "site",
        F.col("directory_category").alias("known_category"),
        is_held_out().alias("held_out"),
    )
    labels = site_categories.filter(
        "NOT held_out AND known_category IS NOT NULL"
    ).selectExpr("site", "known_category AS label")
    predictions = classify(features, labels).selectExpr(
        "site",
        "guesses[0].label AS predicted_category",
        "guesses[0].probability AS confidence",
    )
    return site_categories.join(predictions, "site", "left").fillna({"confidence": 0.0})


def score_ad_sites(
    links: DataFrame, suffixes: SuffixList, ad_sites: DataFrame
) -> DataFrame:
    """Return every linked site with an ``ad_score`` from 0 to 1. High-scoring unlisted sites show gaps in the list."""
    sites, features = extract_site_features(links, suffixes)
    site_flags = (
        with_ad_flag(sites, ad_sites)
        .toDF("site", "listed")
        .withColumn("held_out", is_held_out())
    )
    labels = site_flags.filter("NOT held_out").selectExpr("site", "listed AS label")
    predictions = classify(features, labels).select("site", F.inline("guesses"))
    scores = predictions.filter("label").selectExpr("site", "probability AS ad_score")
    return site_flags.join(scores, "site", "left").fillna({"ad_score": 0.0})
