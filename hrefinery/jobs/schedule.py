"""Daily pipeline: publish a segment list, load its new files and report on the whole store.

Every step is idempotent, so any scheduler can call it and safely retry after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.crawl import Crawl
from hrefinery.jobs.deliveries import Delivery, read_requested_wat_files
from hrefinery.jobs.selection import report_missing_files, filter_by_files
from hrefinery.operators import summary, wat_links
from hrefinery.operators.enrichment import SiteLookups, fill_blank_attributes
from hrefinery.operators.features import with_blank_attributes, with_url_features
from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.schemas import TABLE_SCHEMAS
from hrefinery.sinks.database import Database
from hrefinery.sinks.datasets import read_dataset
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sinks.stores import open_segment_table
from hrefinery.sinks.summary_files import write_report
from hrefinery.sinks.versioned import VersionedTable
from hrefinery.sources.manifest import (
    DEFAULT_BASE_URL,
    parse_numbered_entries,
    get_segment_file_names,
)
from hrefinery.sources.tables import table_path
from hrefinery.streaming.batches import merge_batch
from hrefinery.workspace import checkpoint, run_with_metrics

DEFAULT_SEGMENT_COUNT = 3


def collect_segments(
    manifest: DataFrame,
    output: str,
    count: int | None = DEFAULT_SEGMENT_COUNT,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Overwrite ``<output>/segments`` with the first ``count`` WAT entries (all if None), and return it."""
    segments = parse_numbered_entries(
        manifest.filter("archive_kind = 'wat'"), base_url
    ).select("pos", "url")
    if count is not None:
        segments = segments.filter(F.col("pos") <= count)
    segments, metrics = run_with_metrics(checkpoint, segments, total=F.count("*"))
    metadata_cols = {
        "total_segments": F.lit(metrics["total"]).cast("bigint"),
        "collected_at": F.current_timestamp(),
    }
    segment_table = open_segment_table(manifest.sparkSession, f"{output}/segments")
    segment_table.replace(segments.withColumns(metadata_cols).orderBy("pos"))
    return segment_table.read()


def load_new_files(
    delivery: Delivery,
    suffixes: SuffixList,
    store: IngestStore,
    database: Database | None = None,
) -> None:
    """Load links and metrics from the delivered files that are not yet in the store.

    Links are written with loose URL features and blank site attributes, which :func:`backfill_store` can fill later.
    Raises ``ValueError`` if an already loaded file has new lines, since this means it was only partially loaded.
    """
    loaded_files = store.files().selectExpr("file_name", "extent AS stored", "load_no")
    has_unseen_lines = """extent != stored AND (
        extent.first_line < stored.first_line OR extent.last_line > stored.last_line
        OR stored.lines <= stored.last_line - stored.first_line)"""
    files, metrics = run_with_metrics(
        checkpoint,
        delivery.files.join(loaded_files, "file_name", "left"),
        new=F.expr("count_if(load_no IS NULL)"),
        split=F.expr(f"min(if({has_unseen_lines}, file_name, NULL))"),
    )
    if metrics["split"] is not None:
        raise ValueError(
            f"more lines of {metrics['split']} arrived after it was stored; deliver each file whole"
        )
    if metrics["new"]:
        files = files.filter("load_no IS NULL").select("file_name", "extent")
        links = wat_links.external_links(
            filter_by_files(delivery.lines, files), suffixes
        )
        store.add(files, with_blank_attributes(with_url_features(links, "loose")))
    if database is not None:
        store.copy_to(database)


def load_segments(
    crawl: Crawl,
    segments: str | DataFrame,
    store: IngestStore,
    database: Database | None = None,
) -> DataFrame:
    """Load the listed WAT files that are not yet in the store, without opening any others.

    Missing and corrupt files are left for a later run. ``segments`` is a JSON array of URLs, a JSON object with a
    ``segments`` key, or a DataFrame with a ``url`` column. Returns each listed file's ``status`` (loaded,
    already_loaded, broken or missing), and its stored ``links`` and ``metric_value``.
    """
    files = get_segment_file_names(crawl.spark, segments)
    previous_load_count = store.load_count()
    delivery = read_requested_wat_files(
        crawl, files.join(store.files(), "file_name", "left_anti"), store.path
    )
    load_new_files(delivery, crawl.suffixes, store, database)
    outcomes = store.files().unionByName(delivery.broken, allowMissingColumns=True)
    report_missing_files(files, outcomes, store.path)
    status = f"""CASE WHEN load_no > {previous_load_count} THEN 'loaded' WHEN load_no IS NOT NULL THEN 'already_loaded'
                      WHEN problem IS NOT NULL THEN 'broken' ELSE 'missing' END AS status"""
    return files.join(outcomes, "file_name", "left").selectExpr(
        "file_name", status, "links", "metric_value"
    )


def backfill_store(
    store: IngestStore,
    suffixes: SuffixList,
    lookups: SiteLookups,
    all_loads: bool = False,
) -> None:
    """Backfill site attributes for links loaded since the last backfill, in a single commit.

    With ``all_loads``, earlier links with blank attributes are looked up again. Use it after extending the lookups.
    """
    last_backfilled = max(0, store.enriched.version().last_batch_id)
    load_count = store.load_count()
    if all_loads or load_count > last_backfilled:
        links = (
            store.links() if all_loads else store.loaded_links(after=last_backfilled)
        ).filter(F.col("load_no") <= load_count)
        enriched = fill_blank_attributes(links, suffixes, lookups).drop("backfilled")
        store.enriched.replace(
            enriched, partitions=None if all_loads else [], batch_id=load_count
        )


def summarise_store(store: IngestStore) -> DataFrame:
    """Return the store's full summary. Counters are updated incrementally, so only newly loaded links are read.

    A backfill modifies links that were already counted, so the counters are rebuilt after each one.
    """
    path = f"{store.path}/tallies/backfill={store.enriched.version().number}"
    counters = VersionedTable(store.spark, path, summary.COUNTER_SCHEMA)
    load_count = store.load_count()
    is_new_load = F.col("load_no").between(
        counters.version().last_batch_id + 1, load_count
    )
    merge_batch(
        counters,
        lambda: summary.to_counters(store.links().filter(is_new_load)),
        load_count,
        summary.add_up,
    )
    return summary.full_summary_from_counters(counters.read())


def run_daily(
    crawl: Crawl,
    store: IngestStore,
    database: Database | None = None,
    count: int | None = DEFAULT_SEGMENT_COUNT,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Run the daily pipeline. The segment list and the report are written to the store's folder."""
    segments = collect_segments(crawl.manifest, store.path, count, base_url)
    load_segments(crawl, segments, store, database)
    write_report(summarise_store(store), store.path)


def export_tables(store: IngestStore, output: str) -> None:
    """Incrementally export new loads to the ``stored_links`` and ``crawl_links`` tables for analytics and streaming.

    Links without a crawl date go only to ``stored_links``. Exported rows are never updated, so backfill first.
    """
    for table_name, condition in {
        "stored_links": "true",
        "crawl_links": "crawl_date IS NOT NULL",
    }.items():
        exported = read_dataset(
            store.spark, table_path(output, table_name), TABLE_SCHEMAS[table_name]
        )
        watermark_micros, max_link_id = exported.selectExpr(
            "unix_micros(max(created_at))", "nvl(max(link_id), -1)"
        ).first()
        loads = store.files().select("load_no", "created_at").distinct()
        new_loads = prepare_lookup(
            loads.filter(F.unix_micros("created_at") > (watermark_micros or 0)),
            first=F.min("load_no"),
        )
        links = (
            store.links()
            .filter(F.col("load_no") >= F.lit(new_loads.figures["first"]))
            .filter(condition)
        )
        new_links = join_lookup(links, new_loads, ["load_no"], "inner")
        new_links = new_links.withColumn(
            "link_id", max_link_id + 1 + F.monotonically_increasing_id()
        )
        new_links.select(*exported.columns).write.parquet(
            table_path(output, table_name), mode="append"
        )
