"""Pipeline from listing pages to company records, shared by all page-based loads."""

from pyspark.sql import DataFrame

from firmlake.concurrency import meanwhile
from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import keep_last
from firmlake.plans.loads.strict import filter_valid_visit_records
from firmlake.plans.pages import collection
from firmlake.plans.records.formatting import (
    parse_and_validate_records,
    apply_requested_postcode,
)
from firmlake.sources.scratch import stage
from firmlake.sources.tables import publish, publish_compacted

RECORD_ORDER = ("visited_at", "page_id", "row_no")


def get_latest_listed_records(
    pages: DataFrame, codes: DataFrame, report_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest typed record for each company listed in the visits to ``codes``.

    Records from a full-postcode listing are assigned that postcode; records from an outward-code listing
    use the postcode in their address. Pages are parsed once, without shuffling the HTML. If ``strict``,
    only visits that pass validation are included.

    Writes ``rejected_pages``, ``cell_faults`` and ``coverage`` to ``report_dir``. These writes finish
    before the caller stores anything, so an interrupted run cannot leave records without their reports.
    """
    spark = pages.sparkSession
    parsed, visits = collection.parse_visits_for_codes(pages, codes)
    rejected = join_lookup(
        collection.get_rejected_pages(parsed), visits, "visit_id", "left_semi"
    )
    with meanwhile(spark, lambda: publish(rejected, f"{report_dir}/rejected_pages")):
        validated = parse_and_validate_records(
            collection.extract_distinct_company_rows(parsed, visits),
            keep=["visit_id", "code", *RECORD_ORDER],
        )
        records = stage(apply_requested_postcode(validated).drop("cells"), "records")
    coverage = collection.compute_collection_coverage(parsed, visits, records)
    with meanwhile(spark, lambda: publish(coverage, f"{report_dir}/coverage")):
        publish_compacted(
            records.selectExpr("visit_id", "page_id", "row_no", "inline(faults)"),
            f"{report_dir}/cell_faults",
        )
    if strict:
        records = filter_valid_visit_records(parsed, visits, records, report_dir)
    return keep_last(records.filter("company IS NOT NULL"), ["company"], RECORD_ORDER)
