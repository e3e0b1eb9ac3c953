"""Jobs that plan the next run from the dictionary, the company table and the visit log."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.directory import CRAWL_DEPTH, DEFAULT_SITE, Site
from firmlake.functions.codes import compose_code, listing_url, outward_of
from firmlake.plans.crawl.links import LinkGraph
from firmlake.plans.crawl.urls import with_url_codes
from firmlake.plans.worklists import planning, progress
from firmlake.sources.company_table import read_current_companies
from firmlake.sources.dictionary import (
    find_malformed_files,
    parse_file_entries,
    read_saved_files,
    write_saved_files,
)
from firmlake.sources.scratch import resolve_output_folder
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish, publish_compacted


def _read_dictionary_entries(snapshot: Snapshot) -> DataFrame:
    return parse_file_entries(snapshot.read("postcode_files"))


def read_postcode_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_path: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Flatten the saved dictionaries into postcodes and their URLs, and report malformed files in ``broken_files``.

    Reads the JSON files at ``files_path`` if given, otherwise the snapshot's ``postcode_files`` table.
    """
    files = (
        read_saved_files(spark, files_path)
        if files_path
        else Snapshot(spark, data_dir).read("postcode_files")
    )
    publish_compacted(
        find_malformed_files(files),
        f"{resolve_output_folder(spark, out_dir)}/broken_files",
    )
    return parse_file_entries(files).withColumn("url", listing_url("code", site))


def consolidate_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate the overlapping saved dictionaries into ``dictionary_files``.

    The files are partitioned by postal area. Returns the lower-cased codes read back from the output.
    """
    code_pairs = _read_dictionary_entries(Snapshot(spark, data_dir)).selectExpr(
        "lower(outward) AS outward", "lower(inward) AS inward"
    )
    files = write_saved_files(
        code_pairs.distinct(),
        f"{resolve_output_folder(spark, out_dir)}/dictionary_files",
    )
    return parse_file_entries(files).select("outward", "inward")


def stored_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postcodes in the company table with their company counts."""
    company_counts = planning.count_companies_per_postcode(
        Snapshot(spark, data_dir).read("company_store")
    )
    return company_counts.select(
        "postcode", outward_of("postcode").alias("outward"), "companies"
    )


def pending_postcodes(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Find the dictionary entries that a resumed run still has to process."""
    snapshot = Snapshot(spark, data_dir)
    return planning.get_pending_entries(
        _read_dictionary_entries(snapshot).drop("inward"),
        read_current_companies(snapshot, table_path),
    )


def outward_work_list(
    spark: SparkSession, data_dir: str, marker: str = planning.RESUME_MARKER
) -> DataFrame:
    """Number the outward codes to process in descending order, resuming from ``marker``."""
    return planning.number_descending(
        planning.outward_codes(
            _read_dictionary_entries(Snapshot(spark, data_dir)), marker
        )
    )


def dictionary_changes(
    spark: SparkSession,
    data_dir: str,
    depth: int = CRAWL_DEPTH,
    site: Site = DEFAULT_SITE,
    table_path: str | None = None,
) -> DataFrame:
    """Compare a new crawl of the browse pages with the saved dictionaries to find added and removed postcodes."""
    snapshot = Snapshot(spark, data_dir)
    leaves = with_url_codes(
        LinkGraph(snapshot.read("browse_pages"), site).distinct_leaves(depth)
    )
    crawled_codes = leaves.filter("reason IS NULL").select(
        compose_code("outward", "inward").alias("code")
    )
    return planning.find_changed_postcodes(
        crawled_codes,
        _read_dictionary_entries(snapshot),
        read_current_companies(snapshot, table_path),
    )


def code_page_lookup(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Classify each dictionary postcode's listing as populated, empty, failed or never fetched."""
    snapshot = Snapshot(spark, data_dir)
    return progress.look_up_pages(
        _read_dictionary_entries(snapshot), snapshot.read("listing_pages"), site
    )


def partly_stored_postcodes(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Find postcodes that a resumed run would skip although fewer companies are stored than advertised."""
    snapshot = Snapshot(spark, data_dir)
    return progress.find_incomplete_postcodes(
        read_current_companies(snapshot, table_path), snapshot.read("code_visits")
    )


def processed_code_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``ledger`` of attempted codes, so that a restart retries failures but not empty codes."""
    snapshot = Snapshot(spark, data_dir)
    ledger = progress.build_ledger(
        snapshot.read("code_visits"), snapshot.read("listing_rows")
    )
    return publish(ledger, f"{resolve_output_folder(spark, out_dir)}/ledger")


def revisit_queue(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """List the postcodes that need a visit, including partially loaded ones and excluding those known to be empty."""
    snapshot = Snapshot(spark, data_dir)
    companies = read_current_companies(snapshot, table_path)
    return progress.find_codes_to_revisit(
        _read_dictionary_entries(snapshot), companies, snapshot.read("code_visits")
    )
