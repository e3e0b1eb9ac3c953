"""Reporting jobs over the company table and the scraped listing rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.directory import MAX_READS, ROWS_PER_READ
from firmlake.plans.companies import (
    changes,
    directors,
    figures,
    filings,
    identity,
    places,
)
from firmlake.plans.pages.layouts import get_available_sort_columns
from firmlake.plans.records.legacy import get_latest_exports, parse_legacy_companies
from firmlake.sources.company_table import read_current_companies
from firmlake.sources.extracts import export_by_area
from firmlake.sources.scratch import resolve_output_folder, stage
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish

REPORT_DATE = date(2024, 1, 1)


def _load_companies(
    spark: SparkSession, data_dir: str, table_path: str | None
) -> DataFrame:
    return read_current_companies(Snapshot(spark, data_dir), table_path)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("listing_rows")


def balance_sheet_breaks(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Find records whose assets, liabilities and net assets do not reconcile, which suggests a misparsed unit."""
    return figures.find_balance_mismatches(_load_companies(spark, data_dir, table_path))


def area_financial_rollup(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Roll up company counts, net assets and turnover by postcode, outward code, postal area and overall."""
    return figures.totals_by_location(_load_companies(spark, data_dir, table_path))


def industry_profile(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Benchmark each industry and size band by company count, median financials and turnover growth."""
    return figures.industry_benchmarks(_load_companies(spark, data_dir, table_path))


def approx_financial_quantiles(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Estimate the distribution of net assets, turnover and total assets within each size band."""
    return figures.quantiles_by_size(_load_companies(spark, data_dir, table_path))


def overdue_accounts(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Count active companies with overdue accounts as of ``day``, by county."""
    return figures.overdue_by_county(_load_companies(spark, data_dir, table_path), day)


def top_companies_by_outward(
    spark: SparkSession,
    data_dir: str,
    count: int = ROWS_PER_READ,
    table_path: str | None = None,
) -> DataFrame:
    """List the companies with the highest net assets in each outward code."""
    return places.top_by_net_assets_per_outward(
        _load_companies(spark, data_dir, table_path), count
    )


def multi_order_sample(
    spark: SparkSession,
    data_dir: str,
    rows_per_leg: int = ROWS_PER_READ,
    max_legs: int = MAX_READS,
    table_path: str | None = None,
) -> DataFrame:
    """Sample each outward code as the union of its top rows under multiple sort orders, and report coverage."""
    return places.visible_per_outward(
        _load_companies(spark, data_dir, table_path), rows_per_leg, max_legs
    )


def sample_by_page_sorts(
    spark: SparkSession,
    data_dir: str,
    rows_per_leg: int = ROWS_PER_READ,
    max_legs: int = MAX_READS,
    table_path: str | None = None,
) -> DataFrame:
    """Sample each listing using the sort orders available on its page, and report coverage."""
    sort_options = stage(
        get_available_sort_columns(Snapshot(spark, data_dir).read("listing_pages")),
        "offered-sorts",
    )
    return places.visible_by_page_sorts(
        _load_companies(spark, data_dir, table_path),
        sort_options,
        rows_per_leg,
        max_legs,
    )


def shared_addresses(
    spark: SparkSession,
    data_dir: str,
    min_companies: int = 5,
    table_path: str | None = None,
) -> DataFrame:
    """Find addresses shared by many companies (e.g. formation agent offices), which skew local statistics."""
    return places.find_shared_addresses(
        _load_companies(spark, data_dir, table_path), min_companies
    )


def approx_companies_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct companies seen per area and month, merging the saved ``sketches`` to compute totals."""
    sketches = places.build_company_sketches(_rows(spark, data_dir))
    return places.estimate_distinct_companies(
        publish(sketches, f"{resolve_output_folder(spark, out_dir)}/sketches")
    )


def company_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple registration numbers, which cause data loss in a table keyed by name."""
    return identity.find_name_collisions(_rows(spark, data_dir))


def company_identity_groups(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Group registration numbers that are linked by shared, changed or reused names."""
    return identity.group_linked_reg_numbers(
        _load_companies(spark, data_dir, table_path), _rows(spark, data_dir)
    )


def similar_company_names(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    table_path: str | None = None,
) -> DataFrame:
    """Find companies with near-duplicate names within the same postcode."""
    return identity.find_near_duplicate_names(
        _load_companies(spark, data_dir, table_path), threshold
    )


def director_networks(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Find networks of companies connected through shared directors."""
    return directors.build_director_networks(
        _load_companies(spark, data_dir, table_path)
    )


def frequent_directors(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 1000,
    table_path: str | None = None,
) -> DataFrame:
    """Find directors, such as nominees, who hold more than ``1 / one_in`` of all board seats."""
    return directors.find_frequent_directors(
        _load_companies(spark, data_dir, table_path), one_in
    )


def company_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each company's name, status and address to ``history``."""
    return publish(
        changes.versions(_rows(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/history",
    )


def delisted_companies(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Find stored companies that are missing from the latest complete listing for their postcode."""
    visits = Snapshot(spark, data_dir).read("code_visits")
    return changes.find_delisted_companies(
        _load_companies(spark, data_dir, table_path), visits, _rows(spark, data_dir)
    )


def company_filing_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Write filing history and growth rates to ``filings``, merging legacy exports, the company table and listings."""
    exports = stage(
        parse_legacy_companies(Snapshot(spark, data_dir).read("legacy_records")).drop(
            "body"
        ),
        "legacy",
    )
    companies = _load_companies(spark, data_dir, table_path)
    history = filings.filing_history(
        get_latest_exports(exports), companies, _rows(spark, data_dir)
    )
    return publish(history, f"{resolve_output_folder(spark, out_dir)}/filings")


def export_company_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Export the company table to ``extracts`` as CSV partitioned by postal area, and read it back.

    Each run writes a new version that fully replaces the previous one, so readers never see stale areas.
    """
    return export_by_area(
        _load_companies(spark, data_dir, table_path),
        f"{resolve_output_folder(spark, out_dir)}/extracts",
    )
