"""Test the load jobs against a per-visit reference implementation, including failure recovery and idempotency."""

import re
from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlake.catalog import JOBS
from firmlake.plans.loads import jobs
from firmlake.plans.pages.collection import parse_visits_for_codes
from firmlake.plans.records import jobs as record_jobs
from firmlake.reading import read_table
from firmlake.schema import COMPANY_COLUMNS, COMPANY_SCHEMA
from firmlake.sources.company_table import SchemaMismatchError
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import VersionedTable
from tests.brute_force import cells
from tests.brute_force import pages as brute
from tests.brute_force.crawl import Crawl
from tests.support import (
    assert_same_rows,
    at,
    get_final_plan,
    create_dataframe,
    collect_records,
    run_reference_query,
    read_table_records,
    collect_sorted_tuples,
    write_tables,
)


def _read_postcodes(snapshot):
    return {
        entry["code"].upper()
        for entry in run_reference_query(snapshot, "read_postcode_dictionary")
    }


def _read_load_inputs(snapshot):
    return read_table_records(snapshot, "company_store"), brute.listing_pages(snapshot)


def _expected_full_load(snapshot):
    crawl = Crawl(snapshot)
    pages = brute.listing_pages(snapshot)
    outward_records = brute.load(
        [], pages, {code.upper() for code in crawl.dictionary()}, loaded_by="outward"
    )
    return brute.load_pending(
        outward_records, pages, crawl.postcodes(), loaded_by="full"
    )


def test_outward_load(spark, snapshot):
    codes = {
        row["outward"] for row in run_reference_query(snapshot, "outward_work_list")
    }
    assert_same_rows(
        jobs.load_outward_codes(spark, snapshot),
        brute.load(*_read_load_inputs(snapshot), codes),
    )


def test_full_postcode_load_and_reports(spark, snapshot, tmp_path):
    stored, pages = _read_load_inputs(snapshot)
    loaded_df = jobs.load_full_postcodes(spark, snapshot, tmp_path)
    assert loaded_df.schema == COMPANY_SCHEMA
    assert_same_rows(
        loaded_df, brute.load_pending(stored, pages, _read_postcodes(snapshot))
    )

    pending_codes = _read_postcodes(snapshot) - {
        company["postcode"] for company in stored
    }
    processed_pages = [
        page
        for visit in brute.group_by_visit(pages)
        if brute.extract_code(visit[0]) in pending_codes
        for page in visit
    ]
    rows = brute.collected(processed_pages)
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/rejected_pages").select("page_id", "reason")
    ) == sorted(
        (page["page_id"], reason)
        for page in processed_pages
        if (reason := brute.reject_reason(page))
    )
    counts_by_visit = brute.collected_counts(processed_pages)
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/coverage").select("visit_id", "collected")
    ) == sorted(
        {
            (page["visit_id"], counts_by_visit[page["visit_id"]])
            for page in processed_pages
        }
    )
    missing_name_df = read_table(spark, f"{tmp_path}/cell_faults").filter(
        "reason = 'no_company'"
    )
    assert collect_sorted_tuples(missing_name_df.select("page_id", "row_no")) == sorted(
        (row["page_id"], row["row_no"])
        for row in rows
        if cells.parse_record(row)["company"] is None
    )


def test_restart_processes_only_postcodes_without_rows(spark, snapshot):
    (stored, pages), postcodes = _read_load_inputs(snapshot), _read_postcodes(snapshot)
    interrupted = brute.load_pending(
        stored,
        [page for page in pages if page["loaded_at"] < jobs.DRILL_CUTOFF_TIME],
        postcodes,
    )
    restarted = brute.load_pending(interrupted, pages, postcodes)
    counts = [
        Counter(company["postcode"] for company in table)
        for table in (stored, interrupted, restarted)
    ]
    expected = sorted(
        (code, *(count[code] for count in counts), counts[1][code] == 0)
        for code in postcodes
    )
    assert (
        collect_sorted_tuples(jobs.resume_full_postcode_load(spark, snapshot))
        == expected
    )


def test_rebuild_resumes_from_failed_stage(spark, snapshot, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(jobs.planning, "pending_codes", fail)
        jobs.rebuild_directory(spark, snapshot, tmp_path)
    assert (
        collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/companies").filter("loaded_by != 'outward'")
        )
        == []
    )

    monkeypatch.setattr(jobs, "build_postcode_dictionary", fail)
    monkeypatch.setattr(jobs.planning, "outward_codes", fail)
    assert_same_rows(
        jobs.rebuild_directory(spark, snapshot, tmp_path), _expected_full_load(snapshot)
    )


def _read_outward_codes(snapshot):
    return {code.partition("-")[0] for code in _read_postcodes(snapshot)}


def test_strict_load_skips_failed_visits(spark, snapshot, tmp_path):
    stored, pages = _read_load_inputs(snapshot)
    valid_pages = [
        page
        for visit in brute.group_by_visit(pages)
        if brute.is_valid_visit(visit)
        for page in visit
    ]
    rows = sorted(
        brute.collected(valid_pages), key=itemgetter("visited_at", "page_id", "row_no")
    )
    table = {company["company"]: company | {"visit_id": None} for company in stored}

    def upsert_for_codes(codes):
        for row in (row for row in rows if row["code"] in codes):
            table.update(
                (record["company"], record)
                for record in brute.merge([], [row], visit_id=row["visit_id"])
            )

    upsert_for_codes(_read_outward_codes(snapshot))
    upsert_for_codes(
        _read_postcodes(snapshot) - {company["postcode"] for company in table.values()}
    )
    assert_same_rows(
        jobs.strict_page_load(spark, snapshot, tmp_path), list(table.values())
    )

    processed_visits = [
        visit
        for visit in brute.group_by_visit(pages)
        if brute.extract_code(visit[0]) in _read_outward_codes(snapshot)
    ]
    failed_visits = [
        visit for visit in processed_visits if not brute.is_valid_visit(visit)
    ]
    failed_visits_df = read_table(spark, f"{tmp_path}/outward/failed_visits").select(
        "visit_id", "code"
    )
    assert failed_visits and collect_sorted_tuples(failed_visits_df) == sorted(
        (visit[0]["visit_id"], brute.extract_code(visit[0])) for visit in failed_visits
    )
    quarantined_df = read_table(spark, f"{tmp_path}/outward/failed_records")
    assert quarantined_df.count() == sum(map(len, map(brute.collected, failed_visits)))


def test_batch_and_streaming_loads_share_table_and_resume_after_failure(
    spark, snapshot, tmp_path, monkeypatch
):
    stored, pages = _read_load_inputs(snapshot)
    batch_pages, stream_pages = (
        [
            page
            for page in pages
            if (page["loaded_at"] < jobs.HANDOVER_TIME) == before_cutover
        ]
        for before_cutover in (True, False)
    )
    table = [company | {"loaded_by": "store"} for company in stored]
    table = brute.load(
        table, batch_pages, _read_outward_codes(snapshot), loaded_by="outward"
    )
    table = brute.ingest(table, stream_pages, loaded_by="stream")

    def fail(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(jobs.planning, "pending_codes", fail)
        jobs.ingest_into_one_table(spark, snapshot, tmp_path)
    expected_after_failure = [
        {name: company[name] for name in COMPANY_COLUMNS} for company in table
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/companies").select(*COMPANY_COLUMNS),
        expected_after_failure,
    )

    expected = brute.load_pending(
        table, pages, _read_postcodes(snapshot), loaded_by="full"
    )
    for _ in range(2):
        assert_same_rows(
            jobs.ingest_into_one_table(spark, snapshot, tmp_path), expected
        )


def _make_listing_page(page_id, code, company, **overrides):
    """Build a synthetic listing page containing one company."""
    table = "".join(
        f"<tr><td></td><td>{text}</td><td></td></tr>" for text in ("Company", company)
    )
    html = f"<p class=explorer-header><h2>1</h2></p><table>{table}</table>"
    metadata = {
        "page_id": page_id,
        "visit_id": page_id,
        "read_no": 1,
        "fetched_at": at(page_id),
        "loaded_at": at(page_id),
    }
    return metadata | {"url": code, "http_status": 200, "html": html} | overrides


@pytest.mark.parametrize(
    ("seed", "versions"), [(["a", "a", "kept", "kept", None], [0, 1]), ([], [0, 1, 2])]
)
def test_shared_table_ingest_skips_seed_copy_and_resumes_after_either_load_fails(
    spark, tmp_path, monkeypatch, seed, versions
):
    pages = [
        _make_listing_page(1, "a1", "a"),
        _make_listing_page(2, "b1", "b", loaded_at=jobs.HANDOVER_TIME),
        _make_listing_page(3, "a1-1aa", "c", loaded_at=None),
    ]
    snapshot = write_tables(
        tmp_path / "in",
        listing_pages=pages * 2,
        postcode_files=[{"body": '{"a1": ["1aa"]}'}],
    )
    if seed:
        write_tables(
            tmp_path / "in", company_store=[{"company": name} for name in seed]
        )

    def fail(*_):
        raise RuntimeError("stopped by the test")

    for work_list in ("outward_codes", "pending_codes"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped by the test"
        ):
            patch.setattr(jobs.planning, work_list, fail)
            jobs.ingest_into_one_table(spark, snapshot, tmp_path)
    companies_df = jobs.ingest_into_one_table(spark, snapshot, tmp_path).select(
        "company", "loaded_by"
    )
    unchanged_rows = [(name, "store") for name in seed if name != "a"]
    assert Counter(collect_sorted_tuples(companies_df)) == Counter(
        [("a", "outward"), ("b", "stream"), ("c", "full"), *unchanged_rows]
    )
    assert list(VersionedTable(spark, f"{tmp_path}/companies").versions()) == versions


def test_load_visits_are_not_recomputed(spark, tmp_path):
    pages = [
        _make_listing_page(1, "a1", "a"),
        _make_listing_page(2, "b1", "b", visit_id=1, read_no=2),
        _make_listing_page(3, "a1", "c", html=None),
        _make_listing_page(4, "a1", "d", visit_id=None),
        _make_listing_page(5, None, "e"),
        _make_listing_page(6, "b1", "f"),
    ]
    duplicated_pages_df = Snapshot(
        spark, write_tables(tmp_path, listing_pages=pages * 2)
    ).read("listing_pages")
    _, visits_df = parse_visits_for_codes(
        duplicated_pages_df, create_dataframe(spark, "code string", [("A1",), (None,)])
    )
    assert collect_sorted_tuples(visits_df) == [
        (1, "A1", at(1), 1),
        (3, "A1", at(3), None),
    ]
    assert not re.search("FileScan|Window|Join", get_final_plan(visits_df))


def test_reports_and_work_lists_read_loaded_table(spark, snapshot, tmp_path):
    (before, pages), postcodes = _read_load_inputs(snapshot), _read_postcodes(snapshot)
    after = brute.load_pending(
        brute.load(before, pages, _read_outward_codes(snapshot)), pages, postcodes
    )
    existing_names = {company["company"] for company in before}
    rows_by_area = defaultdict(lambda: ([], [], []))
    for source_index, rows in enumerate(
        ([{"postcode": code} for code in postcodes], before, after)
    ):
        for row in rows:
            rows_by_area[re.match("[A-Z]*", (row["postcode"] or "").upper())[0]][
                source_index
            ].append(row)
    expected = []
    for area, (dictionary_rows, old_rows, new_rows) in sorted(rows_by_area.items()):
        codes, *stored_code_sets = (
            {row["postcode"] for row in rows}
            for rows in (dictionary_rows, old_rows, new_rows)
        )
        net_assets = [
            row["net_assets"] for row in new_rows if row["net_assets"] is not None
        ]
        added_count = sum(row["company"] not in existing_names for row in new_rows)
        active_count = sum(row["status"] == "Active" for row in new_rows)
        counts = (
            len(codes),
            *(len(codes - stored_codes) for stored_codes in stored_code_sets),
            len(old_rows),
            len(new_rows),
            added_count,
            active_count,
        )
        expected.append((area, *counts, sum(net_assets) if net_assets else None))

    assert (
        collect_sorted_tuples(jobs.load_and_report_progress(spark, snapshot, tmp_path))
        == expected
    )
    table_options = {"table_path": f"{tmp_path}/companies"}
    assert (
        collect_sorted_tuples(
            jobs.report_area_progress(spark, snapshot, **table_options)
        )
        == expected
    )
    pending_df = (
        JOBS["pending_postcodes"](spark, snapshot, **table_options)
        .selectExpr("upper(code)")
        .distinct()
    )
    assert pending_df.count() == sum(area_row[3] for area_row in expected)


@pytest.mark.parametrize("job", [jobs.load_outward_codes, jobs.upsert_company_store])
def test_load_is_idempotent(spark, hostile, tmp_path, job):
    first_run_records = collect_records(job(spark, hostile, tmp_path))
    assert_same_rows(job(spark, hostile, tmp_path), first_run_records)
    assert list(VersionedTable(spark, f"{tmp_path}/companies").versions()) == [0, 1]


def test_insert_preserves_existing_rows_and_is_idempotent(spark, hostile, tmp_path):
    inserted = collect_records(
        jobs.insert_new_companies(spark, hostile, tmp_path).drop("row_id")
    )
    assert collect_records(jobs.insert_new_companies(spark, hostile, tmp_path)) == []
    assert_same_rows(
        read_table(spark, f"{tmp_path}/companies"),
        read_table_records(hostile, "company_store") + inserted,
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/nameless_rows").select("row_id")
    ) == sorted(
        {
            (row["row_id"],)
            for row in read_table_records(hostile, "listing_rows")
            if row["company"] in (None, "", "–")
        }
    )


def test_missing_table_is_created_with_declared_schema(spark, hostile, tmp_path):
    snapshot = write_tables(
        tmp_path / "in", listing_rows=read_table_records(hostile, "listing_rows")
    )
    assert not jobs.upsert_company_store(spark, snapshot, tmp_path).isEmpty()
    initial_df = VersionedTable(spark, f"{tmp_path}/companies").read(0)
    assert initial_df.schema == COMPANY_SCHEMA
    assert initial_df.isEmpty()


def test_upsert_raises_on_schema_mismatch(spark, tmp_path):
    snapshot = write_tables(tmp_path, listing_rows=[])
    pq.write_table(
        pa.table({"company": ["Acme Ltd"], "turnover": ["£5k"]}),
        tmp_path / "company_store.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="turnover is string, declared bigint"
    ):
        jobs.upsert_company_store(spark, snapshot)


def test_single_invalid_cell_fails_entire_visit(spark, snapshot, tmp_path):
    invalid_row_ids = {
        reject["row_id"] for reject in run_reference_query(snapshot, "row_rejects")
    }
    row_ids_by_visit = defaultdict(list)
    for row in sorted(
        run_reference_query(snapshot, "first_seen_rows"), key=itemgetter("record_no")
    ):
        row_ids_by_visit[row["visit_id"]].append(row["row_id"])
    expected, expected_quarantined = [], []
    for visit_id, row_ids in sorted(row_ids_by_visit.items()):
        invalid_in_visit = [row_id for row_id in row_ids if row_id in invalid_row_ids]
        expected.append(
            (
                visit_id,
                len(row_ids),
                len(invalid_in_visit),
                invalid_in_visit[0] if invalid_in_visit else None,
                not invalid_in_visit,
                0 if invalid_in_visit else len(row_ids),
            )
        )
        expected_quarantined += [
            (row_id, row_id in invalid_row_ids)
            for row_id in row_ids
            if invalid_in_visit
        ]

    assert (
        collect_sorted_tuples(jobs.load_whole_visits_only(spark, snapshot, tmp_path))
        == expected
    )
    quarantined_df = read_table(spark, f"{tmp_path}/failed_records")
    assert collect_sorted_tuples(
        quarantined_df.selectExpr("row_id", "size(faults) > 0")
    ) == sorted(expected_quarantined)


def test_records_missing_reg_no_are_quarantined(spark, hostile, tmp_path):
    jobs.rekey_by_reg_no(spark, hostile, tmp_path)
    stored = [
        company | {"row_id": None}
        for company in read_table_records(hostile, "company_store")
    ]
    candidates = run_reference_query(hostile, "format_company_records") + stored
    expected = [record for record in candidates if record["reg_no"] is None]
    assert_same_rows(read_table(spark, f"{tmp_path}/unnumbered_records"), expected)


def test_formatting_writes_reason_for_each_invalid_cell(spark, hostile, tmp_path):
    record_jobs.format_company_records(spark, hostile, tmp_path)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/cell_faults"),
        run_reference_query(hostile, "row_rejects"),
    )


def test_every_row_is_either_clean_or_quarantined(spark, hostile, tmp_path):
    invalid_row_ids = {
        reject["row_id"]
        for reject in collect_records(record_jobs.row_rejects(spark, hostile, tmp_path))
    }
    rows_by_id = {
        row["row_id"]: row for row in read_table_records(hostile, "listing_rows")
    }
    assert_same_rows(
        read_table(spark, f"{tmp_path}/checked_rows").drop("faults"),
        [
            row | {"verdict": "rejected" if row_id in invalid_row_ids else "clean"}
            for row_id, row in rows_by_id.items()
        ],
    )


def test_legacy_import(spark, snapshot, tmp_path):
    latest_by_company, rejected = {}, []
    for export in sorted(
        read_table_records(snapshot, "legacy_records"),
        key=itemgetter("exported_at", "record_id"),
    ):
        record = cells.parse_exported_record(export["body"])
        if record is None or record["company"] is None:
            rejected.append(
                (
                    export["record_id"],
                    export["body"],
                    "no_company" if record else "not_an_object",
                )
            )
        else:
            latest_by_company[record["company"]] = record | {
                "record_id": export["record_id"]
            }

    assert_same_rows(
        record_jobs.import_legacy_records(spark, snapshot, tmp_path),
        list(latest_by_company.values()),
    )
    assert read_table(spark, f"{tmp_path}/companies").columns == list(COMPANY_COLUMNS)
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/rejected_records").drop("exported_at")
    ) == sorted(rejected)
