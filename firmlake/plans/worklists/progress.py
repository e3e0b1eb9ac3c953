"""Track the crawl progress of each code from its visit history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from firmlake.directory import DEFAULT_SITE, Site
from firmlake.functions.codes import area_of, listing_url
from firmlake.operators.ranking import keep_last
from firmlake.plans.pages.parsing import parse_pages
from firmlake.plans.visits.log import get_latest_counts, parse_visit_log
from firmlake.plans.worklists.planning import (
    count_companies_per_postcode,
    get_distinct_postcodes,
)
from firmlake.schema import ACTIVE_STATUS

_PAGE_OUTCOME_SQL = """
    CASE WHEN page_id IS NULL THEN 'no_page'
         WHEN count_fault IS NOT NULL THEN count_fault
         WHEN company_count = 0 THEN 'empty'
         ELSE 'listed' END AS outcome
"""


def look_up_pages(
    entries: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each dictionary postcode with the outcome of its listing's latest initial read, successful or not."""
    first_reads = parse_pages(pages.filter("read_no = 1")).selectExpr(
        "lower(url) AS url", "fetched_at", "page_id", "company_count", "count_fault"
    )
    return (
        get_distinct_postcodes(entries)
        .withColumn("url", listing_url("postcode", site))
        .join(keep_last(first_reads, ["url"], ["fetched_at", "page_id"]), "url", "left")
        .selectExpr("postcode", "url", "page_id", "company_count", _PAGE_OUTCOME_SQL)
    )


def find_incomplete_postcodes(companies: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the postcodes that have stored companies, but fewer than the latest advertised count."""
    return (
        get_latest_counts(visits)
        .withColumnRenamed("code", "postcode")
        .join(count_companies_per_postcode(companies), "postcode")
        .filter("companies < advertised")
        .selectExpr(
            "postcode",
            "visit_id",
            "advertised",
            "companies AS stored",
            "advertised - companies AS shortfall",
        )
    )


def build_ledger(visits: DataFrame, rows: DataFrame) -> DataFrame:
    """Summarize each code's attempts and derive its ``state``: loaded, empty, or retry if every visit failed.

    A visit is loaded if it returned rows, otherwise empty if it advertised zero companies, otherwise failed.
    A failure does not overwrite the outcome of an earlier visit.
    """
    loaded_visits = (
        rows.select("visit_id").distinct().selectExpr("visit_id", "true AS loaded")
    )
    outcome = expr(
        "CASE WHEN loaded THEN 'loaded' WHEN advertised = 0 THEN 'empty' END"
    )
    attempts = (
        parse_visit_log(visits)
        .join(loaded_visits, "visit_id", "left")
        .withColumn("outcome", outcome)
    )
    last_outcome = (
        "max_by(outcome, (started_at, visit_id)) FILTER (WHERE outcome IS NOT NULL)"
    )
    return attempts.groupBy("code").agg(
        expr(f"coalesce({last_outcome}, 'retry') AS state"),
        expr("count(*) AS attempts"),
        expr("count_if(outcome IS NULL) AS failures"),
        expr("max_by(run_id, (started_at, visit_id)) AS last_run_id"),
        expr("max(started_at) AS last_attempt_at"),
    )


def find_codes_to_revisit(
    entries: DataFrame, companies: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the dictionary postcodes that need a visit, with the ``reason`` and the ``missing`` company count.

    Using stored rows alone would skip partially loaded postcodes and retry empty ones indefinitely. The
    latest advertised count handles both cases; stored rows are the fallback when no visit has a count.
    """
    advertised_counts = get_latest_counts(visits).selectExpr(
        "code AS postcode", "advertised"
    )
    reason = """CASE WHEN advertised IS NULL THEN 'never_counted'
                     WHEN stored = 0 THEN 'not_stored' ELSE 'partly_stored' END AS reason"""
    return (
        get_distinct_postcodes(entries)
        .join(advertised_counts, "postcode", "left")
        .join(count_companies_per_postcode(companies), "postcode", "left")
        .selectExpr("postcode", "advertised", "coalesce(companies, 0) AS stored")
        .filter("stored < coalesce(advertised, 1)")
        .selectExpr(
            "postcode", reason, "advertised", "stored", "advertised - stored AS missing"
        )
    )


def compute_area_progress(
    entries: DataFrame, companies_before: DataFrame, companies_after: DataFrame
) -> DataFrame:
    """Count pending dictionary postcodes and stored companies per postal area, before and after a load.

    Companies whose postcode is null or does not start with a letter are grouped under an empty-string area.
    """
    flagged_companies = companies_after.join(
        companies_before.selectExpr("company", "true AS known"), "company", "left"
    )
    totals_after = flagged_companies.groupBy("postcode").agg(
        expr("count(*) AS companies_after"),
        expr("count_if(known IS NULL) AS new_companies"),
        expr(f"count_if(status = '{ACTIVE_STATUS}') AS active_companies"),
        expr("sum(CAST(net_assets AS decimal(38, 0))) AS net_assets"),
    )
    postcode_totals = (
        get_distinct_postcodes(entries)
        .withColumn("listed", lit(True))
        .join(
            companies_before.groupBy("postcode").agg(
                expr("count(*) AS companies_before")
            ),
            "postcode",
            "full",
        )
        .join(totals_after, "postcode", "full")
    )
    count_columns = (
        "companies_before",
        "companies_after",
        "new_companies",
        "active_companies",
    )
    return postcode_totals.groupBy(
        coalesce(area_of("postcode"), lit("")).alias("area")
    ).agg(
        expr("count(listed) AS postcodes"),
        expr("count_if(listed AND companies_before IS NULL) AS pending_before"),
        expr("count_if(listed AND companies_after IS NULL) AS pending_after"),
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        expr("sum(net_assets) AS net_assets"),
    )
