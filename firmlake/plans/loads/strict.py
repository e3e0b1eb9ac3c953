"""All-or-nothing loads that reject an entire visit if any cell is invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    collect_set,
    explode_outer,
    expr,
    get,
    lit,
)

from firmlake.concurrency import meanwhile
from firmlake.directory import MAX_READS
from firmlake.operators.joins import join_lookup
from firmlake.plans.records.formatting import parse_and_validate_records
from firmlake.plans.visits.reads import ROW_ORDER, deduplicate_visit_rows
from firmlake.schema import DATE_COLUMNS, HEADERS, MONEY_COLUMNS, PERCENT_COLUMNS
from firmlake.sources.scratch import stage
from firmlake.sources.tables import publish

# Columns required to parse and store a record.
_REQUIRED_COLUMNS = (
    "company",
    "address",
    *MONEY_COLUMNS,
    *DATE_COLUMNS,
    *PERCENT_COLUMNS,
)


def validate_and_load_visits(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the records of valid visits to ``records`` and all records of failed visits to ``failed_records``.

    Returns a validation summary per visit, including the number of its rows read back from ``records``.
    """
    records = stage(
        parse_and_validate_records(
            deduplicate_visit_rows(rows), keep=["visit_id", *ROW_ORDER]
        ).drop("cells"),
        "records",
    )
    failed_visits = stage(
        records.filter("size(faults) > 0").select("visit_id").distinct(),
        "failed-visits",
    )
    accepted_records, rejected_records = (
        join_lookup(records, failed_visits, "visit_id", how)
        for how in ("left_anti", "left_semi")
    )
    with meanwhile(
        rows.sparkSession,
        lambda: publish(rejected_records, f"{out_dir}/failed_records"),
    ):
        written_records = publish(accepted_records.drop("faults"), f"{out_dir}/records")
    visit_stats = records.groupBy("visit_id").agg(
        expr("count(*) AS records"),
        expr("count_if(size(faults) > 0) AS bad_records"),
        expr(
            "min_by(row_id, (read_no, row_no, row_id)) FILTER (WHERE size(faults) > 0) AS first_bad_row_id"
        ),
    )
    return visit_stats.join(
        written_records.groupBy("visit_id").count(), "visit_id", "left"
    ).selectExpr(
        "* EXCEPT (count)",
        "bad_records = 0 AS accepted",
        "coalesce(count, 0) AS written",
    )


def _find_failed_visits(
    parsed_pages: DataFrame, visits: DataFrame, records: DataFrame
) -> DataFrame:
    required_headers = lit([HEADERS[name] for name in _REQUIRED_COLUMNS])
    headers = get("grid", 0)
    # Collect only required headers so the set size per visit is bounded regardless of page content.
    header_summary = (
        parsed_pages.filter(f"read_no <= {MAX_READS}")
        .select(
            "visit_id",
            headers.isNull().alias("unreadable"),
            explode_outer(array_intersect(headers, required_headers)),
        )
        .groupBy("visit_id")
        .agg(F.max("unreadable").alias("unreadable"), collect_set("col").alias("shown"))
    )
    visits_with_faults = (
        records.filter("size(faults) > 0")
        .selectExpr("visit_id", "true AS faulty")
        .distinct()
    )
    reasons_sql = f"""array_compact(array(
        if(company_count IS NULL, 'no_count', NULL),
        if(company_count > 0 AND unreadable, 'unreadable_page', NULL),
        if(company_count > 0 AND coalesce(array_size(shown), 0) < {len(_REQUIRED_COLUMNS)}, 'missing_header', NULL),
        if(faulty, 'faulty_record', NULL))) AS reasons"""
    visit_checks = visits.join(header_summary, "visit_id", "left").join(
        visits_with_faults, "visit_id", "left"
    )
    return visit_checks.selectExpr("visit_id", "code", reasons_sql).filter(
        "size(reasons) > 0"
    )


def filter_valid_visit_records(
    parsed_pages: DataFrame, visits: DataFrame, records: DataFrame, report_dir: str
) -> DataFrame:
    """Return the records of visits that pass validation.

    A visit fails if its company count cannot be parsed. A non-empty visit also fails if a page has no readable table,
    a required header is missing from all its pages, or a record is invalid. Failed visits are written to
    ``failed_visits`` with their ``reasons``, and all their records to ``failed_records``.
    """
    failed_visits = publish(
        _find_failed_visits(parsed_pages, visits, records),
        f"{report_dir}/failed_visits",
    )
    publish(
        join_lookup(records, failed_visits, "visit_id", "left_semi"),
        f"{report_dir}/failed_records",
    )
    return join_lookup(records, failed_visits, "visit_id", "left_anti")
