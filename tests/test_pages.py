"""Compare the listing-page jobs with a tag-by-tag reference parser run on the same pages."""

from collections import Counter, defaultdict
from fractions import Fraction

from firmlake.plans.pages import jobs
from firmlake.reading import read_table
from firmlake.schema import HEADERS
from tests.brute_force import pages as brute
from tests.brute_force.markup import first_table
from tests.support import assert_same_rows, collect_sorted_tuples


def _expected_grid_rows(snapshot, reject_reason):
    return [
        {"page_id": page["page_id"], "row_no": row_no, "cells": cells}
        for page in brute.listing_pages(snapshot)
        for row_no, cells in enumerate(brute.grid(page, reject_reason))
    ]


def test_advertised_counts(spark, snapshot):
    expected = [
        {"page_id": page["page_id"], **brute.parse_advertised_count(page)}
        for page in brute.listing_pages(snapshot)
    ]
    assert_same_rows(jobs.advertised_counts(spark, snapshot), expected)


def test_parses_rows_from_well_formed_tables(spark, snapshot):
    assert_same_rows(
        jobs.page_table_rows(spark, snapshot), _expected_grid_rows(snapshot, None)
    )


def test_recovers_rows_from_malformed_tables(spark, snapshot):
    assert_same_rows(
        jobs.recover_malformed_tables(spark, snapshot),
        _expected_grid_rows(snapshot, "bad_table"),
    )


def test_maps_cells_to_columns_by_header(spark, snapshot):
    expected = [
        row
        for page in brute.listing_pages(snapshot)
        for row in brute.extract_company_rows(page)
    ]
    assert_same_rows(jobs.raw_company_rows(spark, snapshot), expected)


def test_sortable_columns(spark, snapshot):
    expected = []
    for page in filter(brute.grid, brute.listing_pages(snapshot)):
        header_row = first_table(page["html"])[0][0]
        buttons = [
            {
                "column_no": column_no,
                "header": cell.text,
                "href": links[0].attributes.get("href"),
            }
            for column_no, cell in enumerate(header_row, start=1)
            if cell.tag == "td"
            and (links := [token for token in cell.tokens if token.tag == "a"])
        ]
        expected += [
            {"page_id": page["page_id"], "button_no": n, **button}
            for n, button in enumerate(buttons)
        ]
    assert_same_rows(jobs.sortable_columns(spark, snapshot), expected)


def test_every_page_is_either_valid_or_quarantined(spark, snapshot, tmp_path):
    pages = [
        page | {"reason": brute.reject_reason(page)}
        for page in brute.listing_pages(snapshot)
    ]
    report_columns = ("page_id", "url", "visit_id", "reason")
    rejected_pages = [
        {name: page[name] for name in report_columns}
        for page in pages
        if page["reason"]
    ]
    assert_same_rows(jobs.page_rejects(spark, snapshot, tmp_path), rejected_pages)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/checked_pages"),
        [
            page | {"verdict": "rejected" if page["reason"] else "good"}
            for page in pages
        ],
    )


def test_header_drift(spark, snapshot):
    pages_by_headers = defaultdict(list)
    for page in filter(brute.grid, brute.listing_pages(snapshot)):
        pages_by_headers[tuple(brute.grid(page)[0])].append(page)
    expected = [
        {
            "first_page_id": min(page["page_id"] for page in pages),
            "headers": list(headers),
            "pages": len(pages),
            "first_fetched_at": min(page["fetched_at"] for page in pages),
            "last_fetched_at": max(page["fetched_at"] for page in pages),
            "missing": sorted(set(HEADERS.values()) - set(headers)),
            "unknown": sorted(set(headers) - set(HEADERS.values())),
            "repeated": sorted(
                header for header, count in Counter(headers).items() if count > 1
            ),
        }
        for headers, pages in pages_by_headers.items()
    ]
    assert_same_rows(jobs.header_drift(spark, snapshot), expected)


def test_collects_visit_companies_and_quarantines_invalid_pages(
    spark, snapshot, tmp_path
):
    pages = brute.listing_pages(snapshot)
    assert_same_rows(
        jobs.collect_visit_companies(spark, snapshot, tmp_path), brute.collected(pages)
    )
    quarantined_df = read_table(spark, f"{tmp_path}/rejected_pages").select(
        "page_id", "reason", "html"
    )
    assert collect_sorted_tuples(quarantined_df) == sorted(
        (page["page_id"], reason, page["html"])
        for page in pages
        if (reason := brute.reject_reason(page))
    )


def test_coverage_counts_collected_rows_per_visit(spark, snapshot):
    pages = brute.listing_pages(snapshot)
    expected = []
    for visit in brute.group_by_visit(pages):
        ((visit_id, collected_count),) = brute.collected_counts(visit).items()
        advertised_count = brute.parse_advertised_count(visit[0])["company_count"]
        fallback_status = {None: "no_count", 0: "empty"}.get(advertised_count) or (
            "short" if collected_count < advertised_count else "over"
        )
        coverage_pct = (
            float(round(Fraction(100 * collected_count, advertised_count), 2))
            if advertised_count
            else None
        )
        status = (
            "complete"
            if advertised_count and collected_count == advertised_count
            else fallback_status
        )
        expected.append(
            (
                visit_id,
                brute.extract_code(visit[0]),
                advertised_count,
                collected_count,
                coverage_pct,
                status,
            )
        )
    assert collect_sorted_tuples(jobs.page_visit_coverage(spark, snapshot)) == sorted(
        expected
    )
