"""Per-link columns that need no lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.functions.keys import row_key


def with_url_features(links: DataFrame, rules: urls.Rules = "strict") -> DataFrame:
    """Add ``is_homepage`` and ``subsection`` of the ``target_url``."""
    path = F.col("_path")
    # As a plain column, the path would be worked out again inside every filter on the features.
    return (
        links.withColumn("_path", F.explode(F.array(urls.path("target_url"))))
        .withColumns(
            {
                "is_homepage": urls.is_homepage(path, rules),
                "subsection": urls.extract_subsection(path, rules),
            }
        )
        .drop("_path")
    )


def with_blank_attributes(links: DataFrame) -> DataFrame:
    """Add whichever of the site attributes are absent: no country, no category and not advertising."""
    unknown = F.lit(None).cast("string")
    blanks = {"country": unknown, "category": unknown, "is_ad_based": F.lit(False)}
    return links.select(
        "*",
        *(
            blank.alias(name)
            for name, blank in blanks.items()
            if name not in links.columns
        )
    )


def union_formats(wat_links: DataFrame, warc_links: DataFrame) -> DataFrame:
    """The links of both formats in one schema, with a ``link_key`` made from where each was found."""
    from_wat = wat_links.withColumnRenamed("line_no", "record_pos").selectExpr(
        "'wat' AS archive_kind", "*"
    )
    both = from_wat.unionByName(warc_links.selectExpr("'warc' AS archive_kind", "*"))
    return both.withColumn(
        "link_key", row_key("archive_kind", "file_name", "record_pos", "link_pos")
    )
