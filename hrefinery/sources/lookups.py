"""Readers for manually maintained lookup files: the ad site list, category rules and the public suffix list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.functions import variants

AD_LIST_FILE = "ad_domains.json"
CATEGORY_RULES_FILE = "content_categories.json"

# Advertising networks to flag when the user provides no ad list.
DEFAULT_AD_SITES = (
    "adcolony.com",
    "adform.net",
    "adnxs.com",
    "adroll.com",
    "adsrvr.org",
    "adtechus.com",
    "advertising.com",
    "doubleclick.net",
    "googleadservices.com",
)

_PRIVATE_SECTION_MARKER = "// ===BEGIN PRIVATE DOMAINS==="


def read_lookup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files in a folder as ``(file_name, content)``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return files.select("_metadata.file_name", F.col("value").alias("content"))


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format as ``(suffix_rule, list_section)``."""
    sections = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", _PRIVATE_SECTION_MARKER))
    )
    return sections.select(
        F.explode(F.regexp_extract_all("col", F.lit(r"(?m)^(?!//)(\S+)"), 1)).alias(
            "suffix_rule"
        ),
        F.when(F.col("pos") == 0, "icann").otherwise("private").alias("list_section"),
    )


def ad_sites(lookup_files: DataFrame) -> DataFrame:
    """Return the ad list's distinct strings as ``ad_site``, without normalization.

    The defaults apply only if the file is missing.
    """
    variants.allow_duplicate_json_keys(lookup_files.sparkSession)
    content = F.col("content")
    sites = F.when(content.isNull(), F.lit(list(DEFAULT_AD_SITES))).otherwise(
        F.transform(
            variants.parse_json_as(content, "array<variant>"), variants.string_value
        )
    )
    return (
        lookup_files.filter(F.col("file_name") == AD_LIST_FILE)
        .agg(F.max("content").alias("content"))
        .select(F.explode(F.array_distinct(F.array_compact(sites))).alias("ad_site"))
    )


def category_rules(lookup_files: DataFrame) -> DataFrame:
    """Parse the category rules into ``(priority, pattern, category)``, numbered from 1 in file order.

    A duplicate pattern keeps the position of its first occurrence and the category of its last. Rules with a
    non-string category are dropped.
    """
    variants.allow_duplicate_json_keys(lookup_files.sparkSession)
    content = F.col("content")
    parsed = lookup_files.filter(F.col("file_name") == CATEGORY_RULES_FILE).select(
        F.array_distinct(F.json_object_keys(content)).alias("patterns"),
        variants.parse_json_as(content, "map<string, variant>").alias("categories"),
    )
    rules = F.transform(
        "patterns",
        lambda pattern: F.struct(
            pattern.alias("pattern"),
            variants.string_value(F.try_element_at("categories", pattern)).alias(
                "category"
            ),
        ),
    )
    valid_rules = F.filter(rules, lambda rule: rule.category.isNotNull())
    return parsed.select(F.posexplode(valid_rules)).selectExpr(
        "pos + 1 AS priority", "col.pattern", "col.category"
    )
