"""Jobs that write the company table.

The table is stored in ``companies`` under the output folder unless ``table_path`` overrides the location. It
is initialised from the snapshot's ``company_store``, which is never modified, and each run adds a version.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmlake.concurrency import meanwhile
from firmlake.directory import CRAWL_DEPTH, DEFAULT_SITE, Site
from firmlake.operators.merge import upsert
from firmlake.plans.crawl.jobs import build_postcode_dictionary
from firmlake.plans.loads import from_rows, repairs
from firmlake.plans.loads.from_pages import get_latest_listed_records
from firmlake.plans.loads.strict import validate_and_load_visits
from firmlake.plans.worklists import planning, progress
from firmlake.sources.company_table import (
    CompanyTable,
    read_current_companies,
    create_empty_companies,
    read_stored_companies,
)
from firmlake.sources.dictionary import (
    PostcodeDictionary,
    find_malformed_files,
    parse_file_entries,
    read_saved_files,
)
from firmlake.sources.scratch import resolve_output_folder, stage
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import VersionedTable, publish, publish_compacted
from firmlake.streaming.companies import ingest_pages
from firmlake.streaming.feed import Feed

# Page arrival cutoff for the interrupted run in a restart simulation.
DRILL_CUTOFF_TIME = datetime(2024, 7, 8, tzinfo=UTC)

# Page arrival time at which ingestion switches from the outward batch load to streaming.
HANDOVER_TIME = datetime(2024, 7, 8, tzinfo=UTC)


def _open_company_table(
    snapshot: Snapshot, out: str, table_path: str | None, **origin: str
) -> CompanyTable:
    return CompanyTable(
        snapshot.spark, table_path or f"{out}/companies", snapshot, origin
    )


@contextmanager
def _open_dictionary_entries(
    snapshot: Snapshot, out: str, dictionary_path: str | None
) -> Iterator[DataFrame]:
    """Yield entries from ``dictionary_path`` (a built dictionary or saved files), defaulting to the snapshot's files.

    Malformed files are quarantined in the background while the caller processes the valid entries.
    """
    spark = snapshot.spark
    if (
        dictionary_path
        and (dictionary := PostcodeDictionary(spark, dictionary_path)).exists()
    ):
        yield dictionary.entries()
        return
    files = (
        read_saved_files(spark, dictionary_path)
        if dictionary_path
        else snapshot.read("postcode_files")
    )
    with meanwhile(
        spark,
        lambda: publish_compacted(find_malformed_files(files), f"{out}/broken_files"),
    ):
        yield parse_file_entries(files)


@dataclass(frozen=True)
class _PageLoader:
    """Runs the outward-code and full-postcode loads for the dictionary ``entries``, from ``pages`` into one table."""

    table: CompanyTable
    pages: DataFrame
    entries: DataFrame
    strict: bool = False

    def outward(self, report_dir: str, marker: str | None = None) -> DataFrame:
        return self._load(
            "outward",
            self.table.read(),
            planning.outward_codes(self.entries, marker),
            report_dir,
        )

    def full(self, report_dir: str) -> DataFrame:
        stored = self.table.read()
        return self._load(
            "full", stored, planning.pending_codes(self.entries, stored), report_dir
        )

    def both(self, out: str) -> DataFrame:
        self.outward(f"{out}/outward")
        return self.full(f"{out}/full")

    def _load(
        self, name: str, stored: DataFrame, codes: DataFrame, report_dir: str
    ) -> DataFrame:
        records = get_latest_listed_records(self.pages, codes, report_dir, self.strict)
        return self.table.write(
            upsert(stored, records.withColumn("loaded_by", lit(name)), "company")
        )


def load_outward_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
    marker: str | None = planning.RESUME_MARKER,
    strict: bool = False,
) -> DataFrame:
    """Load the companies listed under the dictionary's outward codes, from ``marker`` downwards.

    Also writes the ``broken_files``, ``rejected_pages``, ``cell_faults`` and ``coverage`` reports.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path)
    pages = snapshot.read("listing_pages")
    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        return _PageLoader(table, pages, entries, strict).outward(out, marker)


def load_full_postcodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the companies for every dictionary postcode that is not yet in the table.

    Progress is derived from the table itself, so rerunning the job resumes it. Also writes the
    ``broken_files``, ``rejected_pages``, ``cell_faults`` and ``coverage`` reports.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path)
    pages = snapshot.read("listing_pages")
    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        return _PageLoader(table, pages, entries, strict).full(out)


def resume_full_postcode_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stopped_at: datetime = DRILL_CUTOFF_TIME,
) -> DataFrame:
    """Simulate an interrupted and restarted full-postcode load, and return row counts per postcode at each stage.

    The first run reads only the pages that arrived before ``stopped_at``. The restart skips every postcode
    that already has at least one row, even if it was only partially loaded.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, None)
    pages = snapshot.read("listing_pages")
    pages_before_cutoff = pages.filter(col("loaded_at") < stopped_at)
    with _open_dictionary_entries(snapshot, out, None) as entries:
        table_states = {
            "rows_before": table.read(),
            "rows_after_stop": _PageLoader(table, pages_before_cutoff, entries).full(
                out
            ),
            "rows_after_restart": _PageLoader(table, pages, entries).full(out),
        }
    postcodes = planning.get_distinct_postcodes(entries)
    for name, companies in table_states.items():
        counts = planning.count_companies_per_postcode(companies).withColumnRenamed(
            "companies", name
        )
        postcodes = postcodes.join(counts, "postcode", "left")
    return postcodes.fillna(0).selectExpr("*", "rows_after_stop = 0 AS redone")


def rebuild_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = CRAWL_DEPTH,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build a new company table from fetched pages: dictionary, outward codes, then missing postcodes.

    ``loaded_by`` identifies the load that last wrote each row. Versions 0, 1 and 2 of ``companies`` are the
    empty table and the results of the two loads, so a restart with the same output folder uses the version
    to skip completed stages. Each load's reports are written under ``outward`` or ``full``.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    dictionary = PostcodeDictionary(spark, f"{out}/dictionary")
    if not dictionary.exists():
        build_postcode_dictionary(spark, data_dir, out, depth, site)

    table = CompanyTable(
        spark, f"{out}/companies", origin={"loaded_by": "string(NULL)"}
    )
    if not table.exists():
        table.write(create_empty_companies(spark))
    loader = _PageLoader(table, snapshot.read("listing_pages"), dictionary.entries())
    if table.version() == 0:
        loader.outward(f"{out}/outward")
    return loader.full(f"{out}/full") if table.version() == 1 else table.read()


def strict_page_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
) -> DataFrame:
    """Load all outward codes, then the missing postcodes, rejecting all records of any visit that fails validation.

    ``visit_id`` identifies the visit that last wrote each row. Each load's reports are written under ``outward`` or
    ``full``, including ``failed_visits`` with the failure reasons and ``failed_records`` with all their records.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path, visit_id="bigint(NULL)")
    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        return _PageLoader(
            table, snapshot.read("listing_pages"), entries, strict=True
        ).both(out)


def ingest_into_one_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
    handover: datetime = HANDOVER_TIME,
) -> DataFrame:
    """Run an outward load, the page stream and a full-postcode load sequentially against one company table.

    The outward load reads the pages that arrived before ``handover``, the stream reads the rest, and the final load
    reads all pages. ``loaded_by`` identifies the job that last wrote each row. ``started`` records the initial table
    version, so a restart with the same output folder can determine which loads have completed. Each job's reports
    are written under ``outward``, ``streamed`` or ``full``.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path, loaded_by="'store'")
    pages = snapshot.read("listing_pages")
    start_version_table = VersionedTable(spark, f"{out}/started", "version int")
    version = table.written_version()
    if not start_version_table.versions():
        start_version_table.write(
            spark.range(1, numPartitions=1).select(lit(version).alias("version"))
        )
    completed_loads = version - start_version_table.read().first().version
    is_before_handover = col("loaded_at") < handover

    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        if completed_loads == 0:
            _PageLoader(table, pages.filter(is_before_handover), entries).outward(
                f"{out}/outward"
            )
        if completed_loads <= 1:
            feed = Feed(spark, data_dir, f"{out}/streamed")
            ingest_pages(
                feed, feed.stream("listing_pages").filter(~is_before_handover), table
            )
            return _PageLoader(table, pages, entries).full(f"{out}/full")
    return table.read()


def report_area_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
) -> DataFrame:
    """Write ``area_progress``, which reports additions since the snapshot and pending work per postal area."""
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        report = progress.compute_area_progress(
            entries,
            read_stored_companies(snapshot),
            read_current_companies(snapshot, table_path),
        )
        return publish(report, f"{out}/area_progress")


def load_and_report_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
    dictionary_path: str | None = None,
) -> DataFrame:
    """Load all outward codes, then the missing postcodes, and report progress per area from the written table."""
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table_path = table_path or f"{out}/companies"
    with _open_dictionary_entries(snapshot, out, dictionary_path) as entries:
        _PageLoader(
            _open_company_table(snapshot, out, table_path),
            snapshot.read("listing_pages"),
            entries,
        ).both(out)
    return report_area_progress(spark, data_dir, out, table_path, dictionary_path)


def repair_money_units(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Correct stored amounts understated by a misparsed unit such as 'bn' or 'K', logging each fix to ``repairs``.

    Corrections come from listing rows with the same registration number and accounts date. The new table
    version lists each company's corrected columns in ``repaired``. Rerunning the job makes no further repairs.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(
        snapshot, out, table_path, repaired="CAST(array() AS array<string>)"
    )
    stored = table.read().drop("repaired")
    repair_log = publish(
        repairs.build_repair_log(stored, snapshot.read("listing_rows")),
        f"{out}/repairs",
    )
    return table.write(repairs.apply_repairs(stored, repair_log))


def upsert_company_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Upsert the latest extracted record for each company into the company table, keyed by name.

    Rows without a name are written to ``nameless_rows``.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path)
    rows = snapshot.read("listing_rows")
    with meanwhile(
        spark,
        lambda: publish(from_rows.get_rows_missing_name(rows), f"{out}/nameless_rows"),
    ):
        return table.write(
            upsert(
                table.read(),
                stage(from_rows.get_latest_records(rows), "newest-records"),
                "company",
            )
        )


def insert_new_companies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Insert the earliest record for each company that is not yet stored, and return the inserted records.

    Existing rows are left unchanged. Rows without a name are written to ``nameless_rows``.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    table = _open_company_table(snapshot, out, table_path)
    rows = snapshot.read("listing_rows")
    stored = table.read()
    with meanwhile(
        spark,
        lambda: publish(from_rows.get_rows_missing_name(rows), f"{out}/nameless_rows"),
    ):
        new_records = stage(from_rows.get_new_company_records(rows, stored), "added")
        table.write(stored.unionByName(new_records.drop("row_id")))
    return new_records


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that upserting the extracted rows would produce, without writing the table."""
    snapshot = Snapshot(spark, data_dir)
    return from_rows.detect_changes(
        read_stored_companies(snapshot),
        from_rows.get_latest_records(snapshot.read("listing_rows")),
    )


def rekey_by_reg_no(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey by registration number, keeping companies that share a name separate and deduplicating renamed ones.

    Writes ``companies_by_reg_no`` and ``unnumbered_records``.
    """
    snapshot = Snapshot(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    rows = snapshot.read("listing_rows")
    stored = read_stored_companies(snapshot)
    with meanwhile(
        spark,
        lambda: publish_compacted(
            from_rows.get_records_missing_reg_no(rows, stored),
            f"{out}/unnumbered_records",
        ),
    ):
        return publish(
            from_rows.deduplicate_by_reg_no(rows, stored), f"{out}/companies_by_reg_no"
        )


def load_whole_visits_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a visit's records only if all of them are valid. Writes ``records`` and ``failed_records``."""
    return validate_and_load_visits(
        Snapshot(spark, data_dir).read("listing_rows"),
        resolve_output_folder(spark, out_dir),
    )
