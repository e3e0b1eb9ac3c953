"""Merge each visit's differently sorted pages into one deduplicated list of companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake.directory import MAX_READS
from firmlake.functions.codes import requested_code
from firmlake.operators.joins import BloomFilter, join_lookup
from firmlake.operators.ranking import deduplicate_by_id, keep_first
from firmlake.plans.pages.parsing import extract_company_rows, parse_pages
from firmlake.plans.visits.coverage import with_coverage
from firmlake.sources.scratch import truncate_lineage, stage

PAGE_ORDER = ("read_no", "page_id")


def _get_first_pages(pages: DataFrame) -> DataFrame:
    """Return each visit's first page, which determines the visit's ``code``."""
    return keep_first(pages, ["visit_id"], PAGE_ORDER).withColumn(
        "code", requested_code("url")
    )


def parse_pages_for_load(pages: DataFrame) -> DataFrame:
    """Parse pages and select the columns needed for a load. HTML is kept only for rejected pages."""
    return parse_pages(pages).selectExpr(
        "page_id",
        "url",
        "visit_id",
        "read_no",
        "fetched_at",
        "http_status",
        "company_count",
        "reason",
        "grid",
        "array_size(grid) - 1 AS rows_shown",
        "if(reason IS NOT NULL, html, NULL) AS html",
    )


def stage_parsed(pages: DataFrame) -> DataFrame:
    """Parse the pages once and stage the result for downstream steps."""
    return stage(parse_pages_for_load(pages), "parsed-pages")


def get_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated pages to quarantine, with their ``reason`` and ``html``."""
    return deduplicate_by_id(
        parsed.filter("reason IS NOT NULL").drop("grid", "rows_shown"), "page_id"
    )


def extract_visits(parsed: DataFrame) -> DataFrame:
    """Return one row per visit with the ``code``, fetch time and ``company_count`` of its first page."""
    return _get_first_pages(parsed).selectExpr(
        "visit_id", "code", "fetched_at AS visited_at", "company_count"
    )


def parse_visits_for_codes(
    pages: DataFrame, codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed pages and visits for ``codes`` (column ``code``). Visits are exact; pages may be a superset.

    Visits are selected without reading any HTML, then a Bloom filter drops nearly all other pages before parsing.
    No HTML is shuffled, regardless of the size of ``codes``. Both results are materialized for reuse.
    """
    target_visits = join_lookup(
        _get_first_pages(pages).select("visit_id", "code"), codes, "code", "left_semi"
    )
    target_visits = stage(target_visits.select("visit_id"), "visits")
    parsed = stage_parsed(BloomFilter(target_visits, "visit_id").passed(pages))
    return parsed, truncate_lineage(
        extract_visits(parsed).join(target_visits, "visit_id")
    )


def extract_distinct_company_rows(
    parsed: DataFrame, visits: DataFrame, max_reads: int = MAX_READS
) -> DataFrame:
    """Return the first row per visit and company cell, using each visit's first ``max_reads`` reads.

    The first page's count applies to the whole visit. If it is 0 or cannot be parsed, the visit yields
    no rows, because the table of an empty listing shows unrelated suggestions.
    """
    pages = parsed.filter(f"read_no <= {max_reads}").select(
        "page_id", "read_no", "visit_id", "grid"
    )
    nonempty_visit_pages = join_lookup(
        pages, visits.filter("company_count > 0"), "visit_id"
    )
    deduplicated = keep_first(
        extract_company_rows(nonempty_visit_pages),
        ["visit_id", "company"],
        [*PAGE_ORDER, "row_no"],
    )
    return deduplicated.selectExpr(
        "page_id",
        "row_no",
        "read_no",
        "visit_id",
        "* EXCEPT (page_id, row_no, read_no, visit_id)",
    )


def compute_collection_coverage(
    parsed: DataFrame,
    visits: DataFrame,
    collected: DataFrame,
    max_reads: int = MAX_READS,
) -> DataFrame:
    """Compare each visit's ``collected`` row count with the count advertised on its first page.

    As in the coverage of logged visits, a visit with a single read counts all its rows: identical company cells
    within one read are different companies, and the listing is complete.
    """
    page_counts = parsed.filter(f"read_no <= {max_reads} AND rows_shown > 0").select(
        "visit_id", *PAGE_ORDER, "rows_shown"
    )
    single_read_counts = (
        page_counts.distinct()
        .groupBy("visit_id")
        .agg(expr("if(min(read_no) = max(read_no), sum(rows_shown), NULL) AS shown"))
    )
    counts = collected.groupBy("visit_id").count().join(single_read_counts, "visit_id")
    return with_coverage(
        visits.join(counts, "visit_id", "left").selectExpr(
            "visit_id",
            "code",
            "company_count AS advertised",
            "coalesce(shown, count, 0) AS collected",
        )
    )
