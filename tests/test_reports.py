"""Compare reports that have no reference SQL query with brute-force implementations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product, takewhile
from operator import itemgetter
from string import ascii_uppercase

import pytest

from firmlake.plans.companies import jobs
from firmlake.plans.visits.jobs import greedy_sort_plan
from firmlake.schema import COMPANY_COLUMNS, HEADERS, MONEY_COLUMNS
from tests.brute_force import cells, pages, sets
from tests.brute_force.markup import first_table
from tests.support import run_reference_query, read_table_records, collect_sorted_tuples

MISSING_VALUES = (None, "", "–")


def _group_by_postcode(snapshot, key):
    groups = defaultdict(list)
    for company in read_table_records(snapshot, "company_store"):
        if company["postcode"] is not None:
            groups[key(company["postcode"].upper())].append(company)
    return groups


def _sort_companies(companies, column, descending):
    """Sort companies by ``column`` with nulls last, NaN greater than any number, and ties broken by name."""
    by_name = sorted(companies, key=lambda company: company["company"])
    non_null = [company for company in by_name if company[column] is not None]
    non_null.sort(
        key=lambda row: (0, row[column]) if row[column] == row[column] else (1,),
        reverse=descending,
    )
    return non_null + [company for company in by_name if company[column] is None]


def test_multi_order_sample(spark, snapshot):
    sort_specs = [("company", False), *product(COMPANY_COLUMNS[1:], (False, True))][:50]
    expected = []
    for outward, companies in _group_by_postcode(
        snapshot, lambda postcode: postcode.partition("-")[0]
    ).items():
        first_seen = {}
        for sort_no, sort_spec in enumerate(sort_specs, start=1):
            for rank, company in enumerate(
                _sort_companies(companies, *sort_spec)[:10], start=1
            ):
                first_seen.setdefault(company["company"], (sort_no, rank))
        coverage_pct = pytest.approx(
            100 * len(first_seen) / len(companies), abs=0.005001
        )
        expected += [
            (name, outward, *position, coverage_pct)
            for name, position in first_seen.items()
        ]
    assert collect_sorted_tuples(jobs.multi_order_sample(spark, snapshot)) == sorted(
        expected
    )


def _get_sort_options(snapshot):
    sort_options = {}
    column_by_header = {header: name for name, header in HEADERS.items()}
    for page in sorted(
        pages.listing_pages(snapshot), key=itemgetter("fetched_at", "page_id")
    ):
        if page["read_no"] == 1 and pages.grid(page):
            header = first_table(page["html"])[0][0]
            sortable_headers = [
                cell.text
                for cell in header
                if cell.tag == "td" and "a" in [token.tag for token in cell.tokens]
            ]
            sort_options[pages.extract_code(page)] = list(
                dict.fromkeys(
                    column_by_header[text]
                    for text in sortable_headers
                    if text in column_by_header
                )
            )
    return sort_options


def test_sample_by_page_sorts(spark, snapshot):
    companies_by_code = _group_by_postcode(snapshot, str) | _group_by_postcode(
        snapshot, lambda postcode: postcode.partition("-")[0]
    )
    expected = []
    for code, columns in _get_sort_options(snapshot).items():
        first_seen = {}
        companies = companies_by_code.get(code, [])
        for sort_no, (column, order) in enumerate(
            [(None, None), *product(columns, ("asc", "desc"))][:50], start=1
        ):
            for company in _sort_companies(
                companies, column or "company", order == "desc"
            )[:10]:
                first_seen.setdefault(company["company"], (sort_no, column, order))
        for name, first_sort in first_seen.items():
            expected.append(
                (
                    code,
                    name,
                    *first_sort,
                    pytest.approx(100 * len(first_seen) / len(companies), abs=0.005001),
                )
            )
    assert expected and collect_sorted_tuples(
        jobs.sample_by_page_sorts(spark, snapshot)
    ) == sorted(expected)


def test_filing_history(spark, snapshot):
    exports = sorted(
        read_table_records(snapshot, "legacy_records"),
        key=itemgetter("exported_at", "record_id"),
    )
    legacy_by_company = {
        record["company"]: record
        for export in exports
        if (record := cells.parse_exported_record(export["body"]))
    }
    legacy_by_company.pop(None, None)
    fetch_order = {
        row["row_id"]: (row["fetched_at"], row["row_id"])
        for row in read_table_records(snapshot, "listing_rows")
    }
    filings = defaultdict(list)
    for observation in [
        *sorted(legacy_by_company.values(), key=itemgetter("company")),
        *sorted(
            read_table_records(snapshot, "company_store"), key=itemgetter("company")
        ),
        *sorted(
            run_reference_query(snapshot, "format_company_records"),
            key=lambda record: fetch_order[record["row_id"]],
        ),
    ]:
        filings[observation["reg_no"], observation["accounts_last_made"]].append(
            observation
        )

    expected = []
    history = defaultdict(lambda: [dict.fromkeys(MONEY_COLUMNS)])
    for reg_no, accounts_date in sorted(key for key in filings if None not in key):
        observations, previous = filings[reg_no, accounts_date], history[reg_no][-1]
        current = {
            name: next(
                (row[name] for row in observations[::-1] if row[name] is not None), None
            )
            for name in MONEY_COLUMNS
        }
        amount_pairs = [
            (previous[name], current[name])
            for name in ("net_assets", "turnover", "total_assets")
        ]
        growth = [
            pytest.approx((new - old) / abs(old)) if old and new is not None else None
            for old, new in amount_pairs
        ]
        expected.append(
            (
                reg_no,
                accounts_date,
                len(history[reg_no]),
                len(observations),
                *current.values(),
                *growth,
            )
        )
        history[reg_no].append(current)
    assert (
        expected
        and collect_sorted_tuples(jobs.company_filing_history(spark, snapshot))
        == expected
    )


def test_director_networks(spark, snapshot):
    edges = [
        (company["company"], name.strip(" ").upper() or None)
        for company in read_table_records(snapshot, "company_store")
        for name in (company["directors"] or "").split(",")
    ]
    assert collect_sorted_tuples(
        jobs.director_networks(spark, snapshot)
    ) == sets.find_connected_components(edges)


def test_identity_groups(spark, snapshot):
    def read_identified_rows(table):
        rows = read_table_records(snapshot, table)
        return [
            row
            for row in rows
            if row["company"] not in MISSING_VALUES
            and row["reg_no"] not in MISSING_VALUES
        ]

    edges = [
        (row["reg_no"], row["company"]) for row in read_identified_rows("company_store")
    ]
    edges += [
        (row["reg_no"], row["company"].partition("  ")[0])
        for row in read_identified_rows("listing_rows")
    ]
    assert collect_sorted_tuples(
        jobs.company_identity_groups(spark, snapshot)
    ) == sets.find_connected_components(edges)


def test_greedy_sort_plan(spark, snapshot):
    coverage_by_sort = defaultdict(set)
    initial_coverage = set()
    for row in read_table_records(snapshot, "listing_rows"):
        sort_spec = (row["sort_column"], row["sort_order"])
        if row["company"] is not None:
            (
                initial_coverage if None in sort_spec else coverage_by_sort[sort_spec]
            ).add((row["visit_id"], row["company"]))
    expected = [
        (step, *sort_spec, gain, covered)
        for step, sort_spec, gain, covered in sets.greedy_cover(
            coverage_by_sort, initial_coverage, 49
        )
    ]
    assert collect_sorted_tuples(greedy_sort_plan(spark, snapshot)) == expected


def test_similar_names_have_high_recall_and_no_false_positives(spark, snapshot):
    exact_pairs = {
        (*pair, postcode, similarity)
        for postcode, companies in _group_by_postcode(snapshot, str).items()
        for pair, similarity in sets.find_similar_names(
            (company["company"] for company in companies), 0.8
        ).items()
    }
    actual = collect_sorted_tuples(jobs.similar_company_names(spark, snapshot))
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact_pairs)
    assert set(actual) <= exact_pairs


def test_approx_distinct_counts_are_within_tolerance(spark, snapshot):
    reg_nos_by_group = defaultdict(set)
    for row in read_table_records(snapshot, "listing_rows"):
        area = "".join(takewhile(ascii_uppercase.__contains__, row["code"].upper()))
        if row["reg_no"] not in MISSING_VALUES:
            for key in product((area, "*"), (f"{row['fetched_at']:%Y-%m}", "*")):
                reg_nos_by_group[key].add(row["reg_no"])
    expected = sorted(
        (*key, pytest.approx(len(reg_nos), rel=0.05, abs=2))
        for key, reg_nos in reg_nos_by_group.items()
    )
    assert (
        collect_sorted_tuples(jobs.approx_companies_seen(spark, snapshot)) == expected
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, snapshot):
    values = defaultdict(list)
    measures = ("net_assets", "turnover", "total_assets")
    for company, measure in product(
        read_table_records(snapshot, "company_store"), measures
    ):
        if company[measure] is not None:
            values[
                "unknown" if company["size"] is None else company["size"], measure
            ].append(company[measure])
    actual = collect_sorted_tuples(jobs.approx_financial_quantiles(spark, snapshot))
    assert [row[:3] for row in actual] == sorted(
        (*key, pct) for key in values for pct in (10, 25, 50, 75, 90, 99)
    )
    for size, measure, pct, count, amount in actual:
        sorted_values = sorted(values[size, measure])
        min_rank = bisect_left(sorted_values, amount) + 1
        max_rank = bisect_right(sorted_values, amount)
        tolerance = count / 200 + 1
        assert count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
        )
