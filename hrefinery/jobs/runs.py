"""Ad hoc batch jobs that load links and metrics from archives. Each run is a single load and returns its load ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.jobs.deliveries import read_requested_wat_files
from hrefinery.jobs.selection import (
    report_missing_files,
    filter_by_files,
    write_rejects,
)
from hrefinery.jobs.validation import quarantine_unreadable_pages
from hrefinery.operators import html_links, summary, wat_links
from hrefinery.operators.enrichment import enrich_links
from hrefinery.operators.features import union_formats, with_url_features
from hrefinery.schemas import (
    ENRICHED_WAT_LINKS,
    SUMMARY_INPUT,
    WARC_LINK_KEY,
    WARC_LINKS,
    WAT_LINK_KEY,
)
from hrefinery.sinks.database import Database, new_load_id
from hrefinery.sinks.datasets import (
    SOURCE_BUCKETS,
    TARGET_BUCKETS,
    BucketedLinks,
    read_dataset,
)
from hrefinery.sinks.summary_files import save_summary, write_report
from hrefinery.sources import manifest, warc
from hrefinery.workspace import (
    checkpoint,
    materialize,
    run_with_metrics,
    temporary_stages,
)

DEFAULT_WARC_BYTES = 100 * 1024 * 1024


def run_full_crawl(
    crawl: Crawl, output: str, database: Database, file_count: int | None = None
) -> str:
    """Build enriched links and their full summary from the manifest's first ``file_count`` WAT files (all if None).

    Overwrites ``links``, ``metrics.parquet`` and the report in ``output``, and appends to the database.
    """
    files = manifest.get_segment_file_names(
        crawl.spark, manifest.get_first_segments(crawl.manifest, "wat", file_count)
    )
    with temporary_stages():
        enriched, _ = _build_enriched_links(crawl, files, output)
        enriched.write.parquet(f"{output}/links", mode="overwrite")
    links = read_dataset(crawl.spark, f"{output}/links", ENRICHED_WAT_LINKS)
    metrics = checkpoint(summary.full_summary(links))
    save_summary(metrics, output)
    write_report(metrics, output)
    load_id = new_load_id()
    database.load(load_id, links, WAT_LINK_KEY, summary.to_json(metrics))
    return load_id


def get_listed_links_dataset(spark: SparkSession, output: str) -> BucketedLinks:
    """Return the dataset that :func:`run_listed_segments` appends to."""
    schema = f"{ENRICHED_WAT_LINKS}, load_id string"
    return BucketedLinks(
        spark, f"{output}/links_by_target", schema, "target_domain", TARGET_BUCKETS
    )


def run_listed_segments(
    crawl: Crawl, segments: str | DataFrame, output: str, database: Database
) -> str:
    """Append the enriched links from the given WAT files, and their compact summary, to a dataset and a database.

    ``segments`` is a JSON array of URLs or a DataFrame with a ``url`` column. Missing and corrupt files are reported
    and skipped.
    """
    load_id = new_load_id()
    dataset = get_listed_links_dataset(crawl.spark, output)
    with temporary_stages():
        enriched, link_count = _build_enriched_links(
            crawl, manifest.get_segment_file_names(crawl.spark, segments), output
        )
        dataset.append(enriched.withColumn("load_id", F.lit(load_id)), count=link_count)
    links = dataset.read().filter(F.col("load_id") == load_id)
    database.load(
        load_id, links, WAT_LINK_KEY, summary.to_json(summary.compact_summary(links))
    )
    return load_id


def get_warc_links_dataset(spark: SparkSession, output: str) -> BucketedLinks:
    """Return the dataset that :func:`run_warc_segments` appends to."""
    schema = f"{WARC_LINKS}, output_name string, load_id string"
    return BucketedLinks(
        spark, f"{output}/links_by_source", schema, "source_domain", SOURCE_BUCKETS
    )


def run_warc_segments(
    crawl: Crawl,
    segments: str | DataFrame,
    output: str,
    database: Database,
    max_bytes: int | None = DEFAULT_WARC_BYTES,
) -> str:
    """Append raw external links from the first ``max_bytes`` of each given WARC file to a dataset and a database.

    If ``max_bytes`` is None, files are read in full. Corrupt files are read up to the point of corruption. Corrupt
    files, files truncated by the limit and records that could not be decoded are listed in ``<output>/problems``.
    Pages without a URL are skipped.
    """
    files = manifest.get_segment_file_names(crawl.spark, segments)
    report_missing_files(files, crawl.table("warc_files"), output)
    scanned = warc.read_html_pages(
        filter_by_files(crawl.warc_files, files),
        max_bytes=max_bytes,
        with_problems=True,
    )
    load_id = new_load_id()
    with temporary_stages():
        pages = materialize(html_links.extract_hrefs(scanned))
        problems = pages.filter("problem IS NOT NULL").select(
            "file_name", "record_pos", "problem"
        )
        write_rejects(
            problems, f"{output}/problems", "damaged or cut files and failed records"
        )
        links = materialize(
            html_links.external_links(pages.filter("source_url != ''"), crawl.suffixes)
        )
        output_links = links.withColumns(
            {
                "output_name": manifest.output_name("file_name"),
                "load_id": F.lit(load_id),
            }
        )
        get_warc_links_dataset(crawl.spark, output).append(
            output_links, sort_by=["output_name"]
        )
        database.load_raw(load_id, links, WARC_LINK_KEY)
    return load_id


def store_all_links(crawl: Crawl, output: str) -> DataFrame:
    """Overwrite ``<output>/archive_links`` with the links from every WAT and WARC file, and return it.

    Corrupt WARC files, and records that are too large or cannot be decoded, are listed in ``<output>/problems``.
    """
    scanned = warc.read_html_pages(crawl.warc_files, with_problems=True)
    pages = quarantine_unreadable_pages(html_links.extract_hrefs(scanned), output)
    links = union_formats(
        wat_links.external_links(crawl.wat_lines, crawl.suffixes),
        html_links.external_links(pages, crawl.suffixes),
    )
    path = f"{output}/archive_links"
    links.withColumn("created_at", F.current_timestamp()).write.parquet(
        path, mode="overwrite"
    )
    return read_dataset(
        crawl.spark,
        path,
        f"archive_kind string, {WARC_LINKS}, link_key string, created_at timestamp",
    )


def recompute_summary(dataset_path: str, database: Database) -> str:
    """Append the full summary of a Parquet dataset of links to the database's snapshots.

    Rows with a ``load_id`` are included only if that load is marked as completed in the database.
    """
    links = database.spark.read.schema(f"{SUMMARY_INPUT}, load_id string").parquet(
        dataset_path
    )
    return append_summary(database.of_completed_loads(links), database)


def append_summary(links: DataFrame, database: Database) -> str:
    """Append the full summary of the given links to the database's snapshots."""
    load_id = new_load_id()
    database.add_metrics(load_id, summary.to_json(summary.full_summary(links)))
    return load_id


def _build_enriched_links(
    crawl: Crawl, files: DataFrame, output: str
) -> tuple[DataFrame, int]:
    """Return the files' links, enriched with strict URL features and site attributes, and the link count.

    Counts of skipped lines are written to ``<output>/file_quality``.
    """
    delivery = read_requested_wat_files(crawl, files, output)
    classified = wat_links.classify_link_elements(delivery.lines, crawl.suffixes)
    elements, metrics = run_with_metrics(
        materialize, classified, links=F.expr("count_if(outcome = 'kept')")
    )
    report_missing_files(
        files,
        elements.select("file_name").union(delivery.broken.select("file_name")),
        output,
    )
    wat_links.compute_file_quality(elements).write.parquet(
        f"{output}/file_quality", mode="overwrite"
    )
    links = with_url_features(wat_links.select_external_links(elements))
    return (
        enrich_links(links, crawl.suffixes, crawl.lookups).drop("target_site"),
        metrics["links"],
    )
