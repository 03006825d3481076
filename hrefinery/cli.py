"""Command-line interface with one subcommand per job. Any failure exits with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hrefinery.crawl import Crawl
from hrefinery.jobs import (
    archive_index,
    compaction,
    maintenance,
    registers,
    runs,
    schedule,
    validation,
)
from hrefinery.plans import (
    audits,
    graph,
    manifests,
    metrics,
    sites,
    storage,
    streams,
    warc,
    wat,
)
from hrefinery.plans import runs as run_queries
from hrefinery.sinks import stores
from hrefinery.sinks.database import Database, open_database
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.lookups import read_lookup_folder, read_suffix_list
from hrefinery.sources.manifest import (
    DEFAULT_BASE_URL,
    parse_segment_list,
    read_manifest_file,
)
from hrefinery.sources.tables import list_files
from hrefinery.streaming import maintained
from hrefinery.streaming.ingest import ingest_wat_lines
from hrefinery.workspace import temporary_stages

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIB = 1024 * 1024
_PARTITIONED_STORES = {
    "by-target": stores.target_link_store,
    "monthly": stores.raw_link_store,
    "loaded": stores.loaded_link_store,
    "metrics": stores.domain_metrics_store,
}


def _segment_list(text: str) -> str:
    try:
        parse_segment_list(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in :mod:`hrefinery.plans`, keyed by name."""
    return {
        name: function
        for module in (
            manifests,
            wat,
            warc,
            sites,
            metrics,
            storage,
            run_queries,
            streams,
            graph,
            audits,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_INPUT_OPTIONS = {
    "tables": "folder that holds the input tables as <name>.parquet",
    "manifest": "text manifest of WAT files, in place of the table crawl_manifest",
    "wat-folder": "folder of gzipped WAT files, in place of the table wat_lines",
    "warc-folder": "folder of WARC files, in place of the table warc_files",
    "lookup-folder": "folder of JSON lookup files, in place of the table lookup_files",
    "suffix-list": "Public Suffix List file, in place of the table suffix_rules",
}

# A command's keyword-only parameters become its CLI options; those without a default are required.
_OPTIONS = {
    "output": {"help": "folder for the results"},
    "store": {"help": "folder of the store that is read and changed"},
    "database": {"help": "JDBC URL, or a folder for the same tables as Parquet"},
    "dataset": {"help": "Parquet dataset of links"},
    "folder": {"help": "folder of archive files"},
    "segments": {
        "type": _segment_list,
        "help": "JSON array of URLs, or an object with one under 'segments'",
    },
    "files": {
        "type": _number_or_all,
        "help": "how many entries of the manifest to take, or 'all'",
    },
    "base_url": {"help": "what the manifest's paths are relative to"},
    "max_mib": {
        "type": _number_or_all,
        "help": "MiB to read of each archive, or 'all'",
    },
    "file_mib": {"type": int, "help": "size in MiB that merged files should have"},
    "layout": {
        "choices": list(_PARTITIONED_STORES),
        "help": "what kind of store it is",
    },
    "index": {"help": "output folder of index-warc"},
    "url": {"help": "the target URI of the records"},
    "all_loads": {
        "action": "store_true",
        "help": "also look up the links that earlier backfills left blank",
    },
    "lenient": {"action": "store_true", "help": "skip unreadable files"},
    "domain": {"help": "a domain label"},
    "day": {"type": date.fromisoformat, "help": "a date like 2024-07-01"},
    "first_month": {
        "type": date.fromisoformat,
        "help": "a date in the first of the twelve months",
    },
    "retention_days": {"type": int, "help": "age at which a link expires"},
    "files_per_batch": {
        "type": int,
        "help": "most Parquet files in one batch of the stream",
    },
    "table": {"choices": ["daily-counts", "summary", "sites", "page-links"]},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def full_run(
    crawl: Crawl, *, output: str, database: Database, files: int | None = None
) -> None:
    """Process all or the first N WAT files in the manifest into enriched links, metrics and a report."""
    runs.run_full_crawl(crawl, output, database, files)


def listed_run(crawl: Crawl, *, segments: str, output: str, database: Database) -> None:
    """Process a list of WAT files into enriched links and a compact summary."""
    runs.run_listed_segments(crawl, segments, output, database)


def warc_run(
    crawl: Crawl,
    *,
    segments: str,
    output: str,
    database: Database,
    max_mib: int | None = 100,
) -> None:
    """Extract raw external links from a list of WARC files."""
    runs.run_warc_segments(
        crawl, segments, output, database, None if max_mib is None else max_mib * _MIB
    )


def index_warc(crawl: Crawl, *, folder: str, output: str) -> None:
    """Write the external links and a record index for a folder of WARC archives."""
    archive_index.index_warc_folder(crawl.spark, folder, output, crawl.suffixes)


def fetch_record(
    crawl: Crawl, *, index: str, url: str, output: str | None = None
) -> None:
    """Fetch the indexed records for a URL by byte range."""
    index_df = archive_index.read_index(crawl.spark, index)
    _write_or_show(
        archive_index.fetch_records(index_df.filter(index_df.target_uri == url)), output
    )


def recompute(
    crawl: Crawl,
    *,
    database: Database,
    dataset: str | None = None,
    store: str | None = None,
) -> None:
    """Recompute the full summary of a link dataset or the daily ingest store and append it to the database."""
    if (dataset is None) == (store is None):
        raise ValueError("give either --dataset or --store")
    if store:
        runs.append_summary(IngestStore(crawl.spark, store).links(), database)
    else:
        runs.recompute_summary(dataset, database)


def collect(
    crawl: Crawl,
    *,
    output: str,
    files: int | None = 3,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Publish the first N WAT files in the manifest as the segment list."""
    schedule.collect_segments(crawl.manifest, output, files, base_url)


def load_segments(
    crawl: Crawl, *, segments: str, store: str, database: Database | None = None
) -> None:
    """Load links and metrics for the listed WAT files that are not yet in the store."""
    schedule.load_segments(crawl, segments, IngestStore(crawl.spark, store), database)


def daily(
    crawl: Crawl,
    *,
    store: str,
    database: Database | None = None,
    files: int | None = 3,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Collect segments, load the new ones and report on the whole store."""
    schedule.run_daily(
        crawl, IngestStore(crawl.spark, store), database, files, base_url
    )


def export(crawl: Crawl, *, store: str, output: str) -> None:
    """Append new loads from the daily ingest store to the stored_links and crawl_links tables."""
    schedule.export_tables(IngestStore(crawl.spark, store), output)


def import_wat(
    crawl: Crawl, *, folder: str, output: str, lenient: bool = False
) -> None:
    """Append a folder of WAT files to the wat_lines table in the output folder."""
    validation.import_wat_folder(crawl.spark, folder, output, lenient)


def ingest(
    crawl: Crawl,
    *,
    store: str,
    database: Database | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally load the WAT lines added since the last run."""
    ingest_wat_lines(crawl, IngestStore(crawl.spark, store), database, files_per_batch)


def maintain(
    crawl: Crawl, *, table: str, store: str, files_per_batch: int | None = None
) -> None:
    """Incrementally merge the links added since the last run into a derived table."""
    links = crawl.stream(
        "stored_links" if table == "summary" else "crawl_links", files_per_batch
    )
    match table:
        case "daily-counts":
            maintained.maintain_daily_counts(links, store)
        case "summary":
            maintained.maintain_summary(links, store)
        case "sites":
            maintained.update_site_dimension(
                links, store, crawl.suffixes, crawl.lookups
            )
        case "page-links":
            maintained.maintain_page_links(links, store)


def upsert_metrics(
    crawl: Crawl, *, store: str, domain: str | None = None, day: date | None = None
) -> None:
    """Recompute daily link counts per domain and upsert them into a metrics store seeded from domain_metrics."""
    metrics_store = stores.domain_metrics_store(
        crawl.spark, store, crawl.table_if_present("domain_metrics")
    )
    registers.upsert_domain_metrics(crawl.links, metrics_store, domain, day)


def refresh_profiles(crawl: Crawl, *, store: str) -> None:
    """Merge updated link profiles into a domain register seeded from known_domains."""
    register = stores.domain_register(
        crawl.spark, store, crawl.table_if_present("known_domains")
    )
    registers.refresh_domain_profiles(crawl.stored_links, register)


def backfill(crawl: Crawl, *, store: str, all_loads: bool = False) -> None:
    """Backfill missing link attributes in the daily ingest store, or in a store seeded from stored_links."""
    if (daily_store := IngestStore(crawl.spark, store)).load_count():
        schedule.backfill_store(daily_store, crawl.suffixes, crawl.lookups, all_loads)
    else:
        link_store = stores.loaded_link_store(
            crawl.spark, store, crawl.table_if_present("stored_links")
        )
        maintenance.backfill_attributes(link_store, crawl.suffixes, crawl.lookups)


def drop_repeats(crawl: Crawl, *, store: str) -> None:
    """Deduplicate a link store seeded from stored_links, keeping only the first load of each file."""
    link_store = stores.loaded_link_store(
        crawl.spark, store, crawl.table_if_present("stored_links")
    )
    maintenance.deduplicate_loads(link_store)


def store_monthly(crawl: Crawl, *, store: str, first_month: date) -> None:
    """Append the raw links to twelve monthly partitions."""
    maintenance.store_by_month(
        crawl.links, stores.raw_link_store(crawl.spark, store), first_month
    ).show()


def store_by_target(crawl: Crawl, *, store: str) -> None:
    """Append the stored links to a store partitioned by target domain."""
    stores.target_link_store(crawl.spark, store).append(crawl.stored_links)


def compact(
    crawl: Crawl,
    *,
    store: str,
    layout: str,
    file_mib: int = compaction.DEFAULT_FILE_BYTES // _MIB,
) -> None:
    """Compact small files in a partitioned store and print each partition's file count before and after."""
    report = compaction.compact(
        _PARTITIONED_STORES[layout](crawl.spark, store), file_mib * _MIB
    )
    for row in report.orderBy("store_partition").collect():
        print(*row)


def fetch_day(
    crawl: Crawl, *, store: str, domain: str, day: date, output: str | None = None
) -> None:
    """Fetch a domain's inbound and outbound links for one day from a monthly store."""
    _write_or_show(
        maintenance.fetch_domain_day(
            stores.raw_link_store(crawl.spark, store), domain, day
        ),
        output,
    )


def expire(
    crawl: Crawl,
    *,
    store: str,
    day: date | None = None,
    retention_days: int = maintenance.DEFAULT_RETENTION_DAYS,
) -> None:
    """Apply the retention policy to a monthly store and print the folders it no longer needs."""
    link_store = stores.raw_link_store(crawl.spark, store)
    maintenance.expire_links(link_store, day or date.today(), retention_days)
    for folder in link_store.retired_folders():
        print(folder)


def query(crawl: Crawl, *, name: str, output: str | None = None) -> None:
    """Run a predefined query on the tables folder; show the first rows or write the full result as Parquet."""
    if crawl.given:
        raise ValueError("ready-made queries read only --tables")
    _write_or_show(get_named_queries()[name](crawl.spark, crawl.folder), output)


_COMMANDS = (
    full_run,
    listed_run,
    warc_run,
    index_warc,
    fetch_record,
    recompute,
    collect,
    load_segments,
    daily,
    export,
    import_wat,
    ingest,
    maintain,
    upsert_metrics,
    refresh_profiles,
    backfill,
    drop_repeats,
    store_monthly,
    store_by_target,
    compact,
    fetch_day,
    expire,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = (
        SparkSession.builder.appName("hrefinery")
        .config(map=_SESSION_CONFIG)
        .getOrCreate()
    )
    command = options.pop("command")
    crawl = _build_crawl(
        spark, *(options.pop(name.replace("-", "_")) for name in _INPUT_OPTIONS)
    )
    if options.get("database"):
        options["database"] = open_database(spark, options["database"])
    with temporary_stages():
        command(crawl, **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hrefinery", description="Link analytics for web-crawl archives."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_OPTIONS[parameter.name],
                    **kwargs,
                )
        input_group = subparser.add_argument_group("inputs")
        for option, description in _INPUT_OPTIONS.items():
            input_group.add_argument(f"--{option}", metavar="PATH", help=description)
    return parser


def _build_crawl(
    spark: SparkSession,
    tables_folder: str | None,
    manifest_path: str | None,
    wat_folder: str | None,
    warc_folder: str | None,
    lookup_folder: str | None,
    suffix_list_path: str | None,
) -> Crawl:
    table_overrides = {}
    if manifest_path:
        table_overrides["crawl_manifest"] = read_manifest_file(
            spark, manifest_path, "wat"
        )
    if warc_folder:
        table_overrides["warc_files"] = list_files(spark, warc_folder)
    if lookup_folder:
        table_overrides["lookup_files"] = read_lookup_folder(spark, lookup_folder)
    if suffix_list_path:
        table_overrides["suffix_rules"] = read_suffix_list(spark, suffix_list_path)
    return Crawl(spark, tables_folder, wat_folder, **table_overrides)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)
