"""Categorize sites using a directory, user-defined patterns and built-in name heuristics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.operators.joins import prepare_lookup

# Categories inferred from a site's suffix or a keyword in its name. The first match wins.
_CATEGORY_BY_SUFFIX = {".edu": "Education", ".gov": "Government", ".org": "Non-Profit"}
_CATEGORY_BY_KEYWORD = {
    "shop": "E-Commerce",
    "store": "E-Commerce",
    "blog": "Blog",
    "news": "News",
}

_PATTERN_KEY_LENGTH = 4


def categorize_sites(
    sites: DataFrame, directory: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each distinct site's directory, pattern and heuristic categories, and the first non-null one."""
    return (
        _match_pattern_categories(sites, rules)
        .join(get_directory_categories(directory), "site", "left")
        .select(
            "site",
            "directory_category",
            "pattern_category",
            _infer_category_from_name().alias("heuristic_category"),
        )
        .withColumn(
            "category",
            F.coalesce("directory_category", "pattern_category", "heuristic_category"),
        )
    )


def get_directory_categories(directory: DataFrame) -> DataFrame:
    """Return each site's lexicographically first non-empty category as ``directory_category``."""
    return (
        directory.filter("category != ''")
        .groupBy("site")
        .agg(F.min("category").alias("directory_category"))
    )


def _match_pattern_categories(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the category of the first rule whose pattern is a literal substring of each site.

    Site n-grams are joined to pattern prefixes, so the cost per site scales with its length rather than
    the number of rules. The first n-gram is always retained so that unmatched sites stay in the result.
    """
    rule_lookup = prepare_lookup(
        rules.withColumn("key", F.substring("pattern", 1, _PATTERN_KEY_LENGTH)),
        sizes=F.collect_set(F.length("key")),
    )
    return (
        sites.selectExpr(
            "site", "explode(sequence(1, greatest(length(site), 1))) AS start"
        )
        .withColumn(
            "size", F.explode(F.lit(sorted(rule_lookup.figures["sizes"]) or [0]))
        )
        .join(
            rule_lookup.for_join(),
            F.expr("substring(site, start, size) = key AND contains(site, pattern)"),
            "left",
        )
        .filter("priority IS NOT NULL OR start = 1")
        .groupBy("site")
        .agg(F.min("priority").alias("priority"))
        .join(rule_lookup.for_join(), "priority", "left")
        .selectExpr("site", "category AS pattern_category")
    )


def _infer_category_from_name() -> Column:
    site = F.col("site")
    return F.coalesce(
        *(
            F.when(site.endswith(suffix), category)
            for suffix, category in _CATEGORY_BY_SUFFIX.items()
        ),
        *(
            F.when(site.contains(keyword), category)
            for keyword, category in _CATEGORY_BY_KEYWORD.items()
        ),
    )
