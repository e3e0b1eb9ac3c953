"""Small cases with hand-computed results, so that no job is validated only against a reference implementation."""

import csv
import json
from datetime import date

import pytest

from firmlake.catalog import JOBS
from firmlake.directory import DEFAULT_SITE
from firmlake.reading import read_table
from firmlake.schema import COMPANY_COLUMNS
from tests.support import at, collect_sorted_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables under tmp_path and runs the named job on them."""

    def run_job(job_name, *args, **tables):
        return JOBS[job_name](spark, write_tables(tmp_path / "in", **tables), *args)

    return run_job


def _make_dictionary_rows(body):
    return [{"file_id": 1, "body": body}]


def _make_visit(visit_id, header_text, code="a1-1aa", status=200, **overrides):
    metadata = {"started_at": at(visit_id), "run_id": 1, "worker_id": 1}
    return (
        {
            "visit_id": visit_id,
            "header_text": header_text,
            "code": code,
            "http_status": status,
        }
        | metadata
        | overrides
    )


def _rows(*reads):
    """Build listing rows from (visit_id, read_no, company cells) tuples."""
    records = [
        (visit_id, read_no, row_no, cell)
        for visit_id, read_no, cells in reads
        for row_no, cell in enumerate(cells)
    ]
    columns = ("row_id", "visit_id", "read_no", "row_no", "company")
    return [
        dict(zip(columns, (row_id, *row), strict=True), code="a1-1aa")
        for row_id, row in enumerate(records)
    ]


def _make_listing_page(page_id, code, header_text, *rows, **overrides):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in ("", *row, "")) + "</tr>"
        for row in rows
    )
    html = f"<div class=explorer-header><h2>{header_text}</h2></div><table>{rows_html}</table>"
    metadata = {
        "visit_id": page_id,
        "read_no": 1,
        "fetched_at": at(page_id),
        "http_status": 200,
    }
    return (
        {"page_id": page_id, "url": DEFAULT_SITE.listing_prefix + code, "html": html}
        | metadata
        | overrides
    )


def _make_folder_page(page_id, url, hrefs, status=200):
    html = (
        "<ul class=folders>"
        + "".join(f"<li><a href='{href}'>x</a></li>" for href in hrefs)
        + "</ul>"
    )
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": at(page_id),
        "http_status": status,
        "html": html,
    }


def test_postcode_is_pending_unless_stored_in_upper_case(run):
    stored = [
        {"company": "A", "postcode": "A1-1AA"},
        {"company": "B", "postcode": "a1-2bb"},
    ]
    files = _make_dictionary_rows('{"a1": ["1aa", "2bb", "2bb"]}')
    pending_df = run("pending_postcodes", postcode_files=files, company_store=stored)
    assert collect_sorted_tuples(pending_df) == [
        (1, "a1", 2, "a1-2bb"),
        (1, "a1", 3, "a1-2bb"),
    ]


def test_work_list_is_sorted_descending_from_marker(run):
    files = _make_dictionary_rows(
        '{"se2": ["x"], "se14": ["x"], "SE14": ["y"], "se1": ["x"], "b2": [], "a1": ["x"]}'
    )
    assert collect_sorted_tuples(run("outward_work_list", postcode_files=files)) == [
        ("A1", 2, 3),
        ("SE1", 1, 3),
        ("SE14", 0, 3),
    ]


def test_single_read_is_not_deduplicated_in_either_coverage_report(run):
    expected = [
        (1, "A1-1AA", 2, 2, 100.0, "complete"),
        (2, "A1-1AA", 3, 2, 66.67, "short"),
    ]
    visits = [_make_visit(1, "2 Companies"), _make_visit(2, "3 Companies")]
    rows = _rows((1, 1, "aa"), (2, 1, "aa"), (2, 2, "ab"))
    assert (
        collect_sorted_tuples(
            run("visit_coverage", code_visits=visits, listing_rows=rows)
        )
        == expected
    )
    pages = [_make_listing_page(1, "a1-1aa", "2 Companies", ["Company"], "a", "a")] * 2
    pages += [_make_listing_page(2, "a1-1aa", "3 Companies", ["Company"], "a", "a")]
    pages += [
        _make_listing_page(
            3, "a1-1aa", "3 Companies", ["Company"], "a", "b", visit_id=2, read_no=2
        )
    ]
    assert (
        collect_sorted_tuples(run("page_visit_coverage", listing_pages=pages))
        == expected
    )


def test_reads_stop_when_count_is_matched_but_not_when_exceeded(run):
    visits = [_make_visit(1, "3 Companies"), _make_visit(2, "1 Company")]
    rows = _rows((1, 1, "ab"), (1, 4, "bc"), (1, 5, "cd"), (2, 1, "ab"), (2, 2, "c"))
    assert collect_sorted_tuples(
        run("reads_until_complete", code_visits=visits, listing_rows=rows)
    ) == [
        (1, 1, 1, 2, None),
        (1, 2, 4, 3, "complete"),
        (2, 1, 1, 2, None),
        (2, 2, 2, 3, "no_more_reads"),
    ]


def test_another_workers_success_does_not_end_an_outage(run):
    visits = [
        _make_visit(1, None, "a", 503),
        _make_visit(2, "1", "b", worker_id=2),
        _make_visit(3, None, "c", None),
    ]
    visits += [_make_visit(4, "1", "d"), _make_visit(5, None, "e", 404)]
    assert collect_sorted_tuples(run("failure_spells", code_visits=visits)) == [
        (1, 1, 1, at(1), 2, ["A", "C"], at(4)),
        (5, 1, 1, at(5), 1, ["E"], None),
    ]


def test_reverting_to_previous_state_creates_new_version(run):
    statuses = enumerate(["Active", "Active", "–", "Active"])
    rows = [
        dict(
            row_id=n, fetched_at=at(n), reg_no="7", company="Acme  Town", status=status
        )
        for n, status in statuses
    ]
    assert collect_sorted_tuples(
        run("company_history", listing_rows=rows + rows[:1])
    ) == [
        ("7", 1, "Acme", "Active", None, at(0), at(2), 2),
        ("7", 2, "Acme", None, None, at(2), at(3), 1),
        ("7", 3, "Acme", "Active", None, at(3), None, 1),
    ]


def test_only_a_complete_visit_delists_a_company(run):
    stored = [{"company": name, "postcode": "A1-1AA"} for name in "abc"]
    visits = [_make_visit(1, "1 Company"), _make_visit(2, "9 Companies")]
    rows = _rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c"))
    rows[-1]["code"] = "b2-2bb"
    delisted_df = run(
        "delisted_companies",
        company_store=stored,
        code_visits=visits,
        listing_rows=rows,
    )
    assert collect_sorted_tuples(delisted_df) == [
        ("b", "A1-1AA", 1, False),
        ("c", "A1-1AA", 1, True),
    ]


def test_change_feed_lists_changed_columns(run):
    stored = [
        {"company": name, "status": "Active", "net_assets": 1000, "postcode": "A1-1AA"}
        for name in "abd"
    ]
    unchanged, changed, new = (
        row | {"status": "Active", "net_assets": "£1k"} for row in _rows((1, 1, "abc"))
    )
    rows = [unchanged, changed | {"status": "Dormant", "net_assets": "–"}, new]
    assert collect_sorted_tuples(
        run("store_change_feed", company_store=stored, listing_rows=rows)
    ) == [
        ("b", "update", ["net_assets", "status"], "Active", "Dormant", 1000, None),
        ("c", "insert", [], None, "Active", None, 1000),
    ]


def test_empty_and_fully_stored_postcodes_are_not_revisited(run):
    files = _make_dictionary_rows('{"a1": ["new", "nil", "half", "full", "none"]}')
    counts = enumerate({"nil": 0, "half": 2, "full": 1, "none": 3}.items())
    visits = [
        _make_visit(n, f"{count} Companies", f"a1-{inward}")
        for n, (inward, count) in counts
    ]
    stored = [
        {"company": "a", "postcode": "A1-HALF"},
        {"company": "b", "postcode": "A1-FULL"},
    ]
    assert collect_sorted_tuples(
        run(
            "revisit_queue",
            postcode_files=files,
            code_visits=visits,
            company_store=stored,
        )
    ) == [
        ("A1-HALF", "partly_stored", 2, 1, 1),
        ("A1-NEW", "never_counted", None, 0, None),
        ("A1-NONE", "not_stored", 3, 0, 3),
    ]


def test_written_snapshot_contains_latest_successful_page_per_url(spark, run, tmp_path):
    pages = [
        _make_folder_page(1, "u", "a"),
        _make_folder_page(2, "u", "b"),
        _make_folder_page(3, "u", "c", 500),
        _make_folder_page(4, "v", "d", 404),
    ]
    run("latest_page_snapshot", tmp_path, browse_pages=pages)
    assert collect_sorted_tuples(read_table(spark, tmp_path / "current_pages")) == [
        tuple(pages[1].values())
    ]


def test_counts_a_trillion_paths_without_enumerating_them(run):
    urls = [DEFAULT_SITE.index_url, *(DEFAULT_SITE.root + name for name in "abc")]
    urls.append(DEFAULT_SITE.listing_prefix + "a1-1aa")
    pages = [
        _make_folder_page(n, url, [urls[n + 1]] * 1000 + ["gone"])
        for n, url in enumerate(urls[:-1])
    ]
    dead_links_df = run(
        "crawl_dead_links", browse_pages=pages, postcode_files=[], company_store=[]
    )
    assert collect_sorted_tuples(dead_links_df) == [
        (DEFAULT_SITE.root + "gone", 1, 1_001_001, "absent")
    ]
    assert collect_sorted_tuples(run("dictionary_changes")) == [("A1-1AA", "added", 0)]


def test_money_unit_repair_is_idempotent_and_requires_evidence(spark, run, tmp_path):
    cases = {
        "billions": (4, ["£4.1bn", "£4.85bn", "£77m"]),
        "capital": (-73, ["-£73.56K"]),
        "confirmed": (4, ["£4.85bn", "£5"]),
        "unrelated": (73_560, ["£4.85bn"]),
        "unknown": (4, ["£4.85tn"]),
    }
    filing_fields = {"accounts_last_made": date(2023, 3, 31)}
    stored = [
        filing_fields | {"company": name, "reg_no": name, "turnover": amount}
        for name, (amount, _) in cases.items()
    ]
    stored.append(
        stored[0] | {"company": "earlier", "accounts_last_made": date(2022, 3, 31)}
    )
    cells = enumerate(
        (name, cell) for name, (_, raw_amounts) in cases.items() for cell in raw_amounts
    )
    rows = [
        dict(
            row_id=n,
            fetched_at=at(0),
            reg_no=name,
            turnover=cell,
            accounts_last_made="31 Mar 2023",
        )
        for n, (name, cell) in cells
    ]
    repaired_df = run(
        "repair_money_units", tmp_path, company_store=stored, listing_rows=rows
    ).filter("size(repaired) > 0")
    assert collect_sorted_tuples(repaired_df.select("company", "turnover")) == [
        ("billions", 4_850_000_000),
        ("capital", -73_560),
    ]
    repair_log = collect_sorted_tuples(read_table(spark, tmp_path / "repairs"))
    assert repair_log[0] == ("billions", "turnover", 4, 4_850_000_000, 1, "£4.85bn")
    assert run("repair_money_units", tmp_path).filter("size(repaired) > 0").isEmpty()


def test_filing_history_merges_observations_and_computes_growth_from_previous_filing(
    run,
):
    legacy_record = dict(
        COMPANY="Acme",
        REG_NO="7",
        ACCOUNTS_LAST_MADE="2018-03-27 00:00:00",
        NET_ASSETS=-50,
        TURNOVER=0,
    )
    stored = [
        dict(
            company="Acme",
            reg_no="7",
            accounts_last_made=date(2023, 1, 1),
            net_assets=1,
            turnover=9,
        )
    ]
    row = dict(
        row_id=1,
        fetched_at=at(0),
        reg_no="7",
        accounts_last_made="1 Jan 2023",
        net_assets="£100",
    )
    history_df = run(
        "company_filing_history",
        legacy_records=[
            {"record_id": 1, "exported_at": at(0), "body": json.dumps(legacy_record)}
        ],
        company_store=stored,
        listing_rows=[row, row, row | {"row_id": 2, "reg_no": "–"}],
    )
    assert collect_sorted_tuples(
        history_df.drop(
            "current_assets", "total_assets", "current_liabilities", "total_liabilities"
        )
    ) == [
        ("7", date(2018, 3, 27), 1, 1, -50, 0, None, None, None),
        ("7", date(2023, 1, 1), 2, 2, 100, 9, 3.0, None, None),
    ]


def test_listing_is_sampled_using_sort_orders_from_latest_page(run):
    stored = [
        {"company": name, "turnover": n, "postcode": "a1-1aa"}
        for name, n in zip("abcd", [2, 1, 9, 5])
    ]
    pages = [
        _make_listing_page(1, "a1", "4", ["<a>Company</a>"]),
        _make_listing_page(
            2,
            "a1",
            "4",
            ["<a>Telephone</a>", "Status", "<a>Turnover</a>", "<a>Turnover</a>"],
        ),
        _make_listing_page(3, "a1", "4"),
        _make_listing_page(4, "a1-1aa", "4", ["Company"]),
    ]
    assert collect_sorted_tuples(
        run("sample_by_page_sorts", 1, company_store=stored, listing_pages=pages)
    ) == [
        ("A1", "a", 1, None, None, 75.0),
        ("A1", "b", 2, "turnover", "asc", 75.0),
        ("A1", "c", 3, "turnover", "desc", 75.0),
        ("A1-1AA", "a", 1, None, None, 25.0),
    ]


def test_extracts_round_trip_strings_and_are_overwritten_on_rerun(spark, run, tmp_path):
    texts = [
        None,
        "",
        " 007 ",
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ]
    texts += ["#", "\x00", "\ufeff😀", "null"]
    stored = [
        {"company": f"{text}{n}", "name": text, "postcode": text}
        for n, text in enumerate(texts)
    ]
    stored.append(
        {
            "company": "",
            "adversity": float("-inf"),
            "incorporation": date(1, 1, 1),
            "turnover": -(2**63),
        }
    )
    exported_df = run("export_company_extracts", tmp_path, company_store=stored)
    assert collect_sorted_tuples(exported_df.drop("area")) == collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/in/company_store.parquet")
    )

    company_names = []
    for path in tmp_path.glob("extracts/v*/area=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == [name.upper() for name in COMPANY_COLUMNS]
        company_names += [row[0] for row in rows]
    assert sorted(company_names) == sorted(company["company"] for company in stored)

    rerun_input = write_tables(
        tmp_path / "later", company_store=[{"company": "Acme", "postcode": "zz9-1aa"}]
    )
    rerun_df = JOBS["export_company_extracts"](spark, rerun_input, tmp_path)
    assert collect_sorted_tuples(rerun_df.select("company", "area")) == [("Acme", "ZZ")]
