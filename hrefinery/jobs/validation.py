"""Ingestion checks that keep valid input and quarantine invalid input with the rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrefinery.jobs.deliveries import read_complete_wat_files
from hrefinery.jobs.selection import write_rejects
from hrefinery.operators import wat_links
from hrefinery.operators.joins import join_lookup, prepare_lookup
from hrefinery.operators.suffixes import SuffixList
from hrefinery.sources import warc, wat
from hrefinery.sources.tables import read_table, table_path
from hrefinery.workspace import materialize


def import_wat_folder(
    spark: SparkSession, folder: str, output: str, lenient: bool = False
) -> DataFrame:
    """Append the lines from a folder of WAT files to the table ``<output>/wat_lines.parquet`` and return it.

    A file that cannot be fully decompressed fails the import before anything is written. If ``lenient`` is set,
    the entire file is skipped instead and listed in ``<output>/skipped_files``.
    """
    lines, _, corrupt_files = read_complete_wat_files(
        wat.list_wat_folder(spark, folder)
    )
    if not lenient and (first_failure := corrupt_files.first()):
        raise ValueError(
            f"{first_failure.file_name} cannot be read: {first_failure.problem}"
        )
    write_rejects(corrupt_files, f"{output}/skipped_files", "skipped files")
    lines.write.parquet(table_path(output, "wat_lines"), mode="append")
    return read_table(spark, output, "wat_lines")


def quarantine_wat_lines(
    lines: DataFrame, suffixes: SuffixList, output: str
) -> DataFrame:
    """Write the rejected lines with their text to ``<output>/quarantine``, and return every line's status."""
    results = materialize(wat_links.validate_lines(lines, suffixes))
    write_rejects(
        results.filter(F.col("status").isin(*wat_links.ERROR_STATUSES)),
        f"{output}/quarantine",
        "rejected lines",
    )
    return results.drop("line")


def check_warc_files(files: DataFrame, output: str) -> DataFrame:
    """List the files that must be refetched in ``<output>/refetch``, and return every file's validation result."""
    results = materialize(warc.validate_files(files))
    invalid_files = results.filter("status != 'ok'").select("file_name", "status")
    write_rejects(invalid_files, f"{output}/refetch", "files to fetch again")
    return results


def quarantine_unreadable_pages(scanned: DataFrame, output: str) -> DataFrame:
    """List the scanned records and files with a ``problem`` in ``<output>/problems``, and return the valid pages."""
    records = materialize(scanned)
    problems = records.filter("problem IS NOT NULL").select(
        "file_name", "record_pos", "problem"
    )
    write_rejects(
        problems, f"{output}/problems", "damaged or cut files and failed records"
    )
    return records.filter("problem IS NULL").drop("problem")


def separate_orphan_links(
    links: DataFrame, known_domains: DataFrame, output: str
) -> DataFrame:
    """Write links whose source is in ``known_domains`` to ``<output>/accepted`` and the rest to ``<output>/orphans``.

    Returns the stored orphan links.
    """
    domain_lookup = prepare_lookup(known_domains.selectExpr("domain AS source_domain"))
    join_lookup(links, domain_lookup, ["source_domain"], "left_semi").write.parquet(
        f"{output}/accepted", mode="overwrite"
    )
    orphans = join_lookup(links, domain_lookup, ["source_domain"], "left_anti")
    return write_rejects(
        orphans, f"{output}/orphans", "links from unregistered domains"
    )
