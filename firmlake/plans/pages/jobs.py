"""Jobs that process fetched listing pages. All of them deduplicate pages delivered more than once."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.directory import MAX_READS
from firmlake.operators.ranking import deduplicate_by_id, drop_rare_duplicates
from firmlake.plans.pages.collection import (
    extract_distinct_company_rows,
    compute_collection_coverage,
    stage_parsed,
    get_rejected_pages,
    extract_visits,
)
from firmlake.plans.pages.layouts import summarize_layouts
from firmlake.plans.pages.parsing import (
    extract_company_rows,
    explode_grid_rows,
    parse_pages,
    recovered_grid,
    sort_buttons,
)
from firmlake.sources.scratch import resolve_output_folder
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("listing_pages")


def _read_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_id(
        parse_pages(_pages(spark, data_dir)).select("page_id", "grid"), "page_id"
    )


def advertised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's advertised company count, or the reason it cannot be parsed."""
    counts = parse_pages(Snapshot(spark, data_dir).read("listing_pages")).selectExpr(
        "page_id",
        "header_text",
        "company_count",
        "count_fault AS reason",
        "coalesce(company_count > 0, false) AS has_companies",
    )
    return counts.distinct()


def page_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's first table as ordered rows of cell texts, excluding the first and last columns."""
    return explode_grid_rows(_read_grids(spark, data_dir))


def raw_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each page's cells to the 32 raw company columns by header, regardless of the page's layout."""
    return extract_company_rows(_read_grids(spark, data_dir))


def sortable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sortable columns of each page's table: the header cells that contain a link."""
    pages = deduplicate_by_id(
        _pages(spark, data_dir).select("page_id", sort_buttons().alias("buttons")),
        "page_id",
    )
    buttons = pages.selectExpr("page_id", "posexplode(buttons) AS (button_no, button)")
    return buttons.select("page_id", "button_no", "button.*")


def page_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the pages into valid and quarantined sets, and return each rejected page's reason.

    Both sets, including HTML, are written in one pass to the ``verdict=good`` and ``verdict=rejected`` partitions
    of ``checked_pages``. They are committed together, so every page is in exactly one partition.
    """
    pages = drop_rare_duplicates(_pages(spark, data_dir), "page_id")
    validated = parse_pages(pages).select(*pages.columns, "reason")
    classified = validated.selectExpr(
        "*", "if(reason IS NULL, 'good', 'rejected') AS verdict"
    )
    written = publish(
        classified,
        f"{resolve_output_folder(spark, out_dir)}/checked_pages",
        partition_by="verdict",
    )
    return written.filter("verdict = 'rejected'").select(
        "page_id", "url", "visit_id", "reason"
    )


def recover_malformed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from tables that are truncated, contain a nested table or are missing end tags."""
    pages = _pages(spark, data_dir).select("page_id", recovered_grid().alias("grid"))
    return explode_grid_rows(deduplicate_by_id(pages, "page_id"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every observed table layout, with its missing, unknown and duplicate headers."""
    return summarize_layouts(_pages(spark, data_dir))


def collect_visit_companies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_reads: int = MAX_READS,
) -> DataFrame:
    """Merge each visit's differently sorted pages into one deduplicated list of raw company rows.

    Invalid pages are written to ``rejected_pages``; only their own rows are dropped from the visit.
    """
    parsed = stage_parsed(_pages(spark, data_dir))
    publish(
        get_rejected_pages(parsed),
        f"{resolve_output_folder(spark, out_dir)}/rejected_pages",
    )
    return extract_distinct_company_rows(parsed, extract_visits(parsed), max_reads)


def page_visit_coverage(
    spark: SparkSession, data_dir: str, max_reads: int = MAX_READS
) -> DataFrame:
    """Compare the number of companies extracted from each visit's pages with the advertised count."""
    parsed = stage_parsed(_pages(spark, data_dir))
    visits = extract_visits(parsed)
    return compute_collection_coverage(
        parsed,
        visits,
        extract_distinct_company_rows(parsed, visits, max_reads),
        max_reads,
    )
