"""Jobs over the extracted text rows. Every job deduplicates rows that were delivered more than once."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.concurrency import meanwhile
from firmlake.operators.ranking import deduplicate_by_id
from firmlake.plans.records import inspection
from firmlake.plans.records.formatting import parse_and_validate_records
from firmlake.plans.records.legacy import get_latest_exports, parse_legacy_companies
from firmlake.schema import CELL_COLUMNS, COMPANY_COLUMNS
from firmlake.sources.company_table import check_schema
from firmlake.sources.scratch import resolve_output_folder, stage
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish, publish_compacted


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("listing_rows")


def format_company_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each row's 32 text cells into a typed company record.

    Writes ``records``, including a ``faults`` column, and ``cell_faults``, that column exploded to one row per cell.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    validated = parse_and_validate_records(
        deduplicate_by_id(_rows(spark, data_dir), "row_id"), keep=["row_id"]
    )
    records = publish(
        check_schema(validated, keep=["row_id", "faults"]), f"{output_dir}/records"
    )
    publish_compacted(
        records.selectExpr("row_id", "inline(faults)"), f"{output_dir}/cell_faults"
    )
    return records.selectExpr("row_id", *COMPANY_COLUMNS)


def row_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the raw rows into valid and rejected rows, and return each invalid cell with its reason.

    Writes both in a single pass to the ``verdict=clean`` and ``verdict=rejected`` partitions of ``checked_rows``.
    """
    rows = deduplicate_by_id(_rows(spark, data_dir), "row_id")
    metadata_columns = [name for name in rows.columns if name not in CELL_COLUMNS]
    validated = parse_and_validate_records(rows, keep=metadata_columns).selectExpr(
        *metadata_columns,
        "cells.*",
        "faults",
        "if(size(faults) = 0, 'clean', 'rejected') AS verdict",
    )
    published = publish(
        validated,
        f"{resolve_output_folder(spark, out_dir)}/checked_rows",
        partition_by="verdict",
    )
    return published.filter("verdict = 'rejected'").selectExpr(
        "row_id", "inline(faults)"
    )


def import_legacy_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert legacy database exports to the company schema, keeping the latest export of each company.

    Writes ``companies`` and ``rejected_records``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    parsed = parse_legacy_companies(Snapshot(spark, data_dir).read("legacy_records"))
    records = stage(
        parsed.selectExpr(
            "* EXCEPT (body)", "if(reason IS NOT NULL, body, NULL) AS body"
        ),
        "legacy",
    )
    rejected = records.filter("reason IS NOT NULL").select(
        "record_id", "exported_at", "body", "reason"
    )
    latest_exports = get_latest_exports(records)
    with meanwhile(
        spark, lambda: publish_compacted(rejected, f"{output_dir}/rejected_records")
    ):
        publish(check_schema(latest_exports), f"{output_dir}/companies")
    return latest_exports.selectExpr(*COMPANY_COLUMNS, "record_id", "misfits")


def parse_money_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse money cells into whole pounds, both as stored and without floating-point error."""
    return inspection.inspect_money_cells(_rows(spark, data_dir))


def parse_date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse date cells into dates, and into a text format that passes unparseable values through."""
    return inspection.inspect_date_cells(_rows(spark, data_dir))


def parse_percent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the percent-change cells into fractions, with a reason for each unparseable cell."""
    return inspection.inspect_percent_cells(_rows(spark, data_dir))


def split_company_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the company cell into name and address, and derive the postcode from the address cell."""
    return inspection.parse_names_and_addresses(_rows(spark, data_dir))


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every raw column by month, to detect when the site stops populating one."""
    return inspection.profile_completeness(_rows(spark, data_dir))


def postcode_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose address does not match the requested postcode; an outward load misassigns their postcode."""
    return inspection.find_postcode_mismatches(
        Snapshot(spark, data_dir).read("listing_rows")
    )
