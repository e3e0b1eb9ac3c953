"""Reference implementations of listing page parsing and company loads, one page and one visit at a time."""

from collections import defaultdict
from operator import itemgetter

from firmlake.schema import DATE_COLUMNS, HEADERS, MONEY_COLUMNS, PERCENT_COLUMNS
from tests.brute_force import cells
from tests.brute_force.markup import (
    find_element,
    first_table,
    extract_inner_cell_texts,
    tokenize,
)
from tests.support import Record, read_table_records


def listing_pages(snapshot: str) -> list[Record]:
    return list(
        {
            page["page_id"]: page
            for page in read_table_records(snapshot, "listing_pages")
        }.values()
    )


def html_of(page: Record) -> str:
    return (page["html"] or "") if page["http_status"] == 200 else ""


def parse_advertised_count(page: Record) -> Record:
    container = find_element(tokenize(html_of(page)), class_name="explorer-header")
    heading = find_element(container or [], tag="h2")
    text = None if heading is None else "".join(token.text for token in heading)
    count = cells.count(text or "")
    checks = {
        "bad_fetch": html_of(page) or None,
        "no_container": container,
        "no_child": heading,
        "no_count": count,
    }
    reason = next((reason for reason, value in checks.items() if value is None), None)
    return {
        "header_text": text,
        "company_count": count,
        "reason": reason,
        "has_companies": bool(count),
    }


def reject_reason(page: Record) -> str | None:
    heading = parse_advertised_count(page)
    return (
        first_table(html_of(page))[1] if heading["has_companies"] else heading["reason"]
    )


def grid(page: Record, fault: str | None = None) -> list[list[str]]:
    rows, actual_fault = first_table(html_of(page))
    return extract_inner_cell_texts(rows) if actual_fault == fault else []


def extract_company_rows(page: Record) -> list[Record]:
    headers, *rows = grid(page) or [[]]
    records = []
    for row_no, row in enumerate(rows, start=1):
        padded = row + [None] * len(headers)
        values = {
            name: padded[headers.index(text)] if text in headers else None
            for name, text in HEADERS.items()
        }
        records.append({"page_id": page["page_id"], "row_no": row_no, **values})
    return records


def extract_code(page: Record) -> str:
    return page["url"].rpartition("/")[2].upper()


def group_by_visit(pages: list[Record]) -> list[list[Record]]:
    by_visit = defaultdict(list)
    for page in sorted(pages, key=itemgetter("read_no", "page_id")):
        by_visit[page["visit_id"]].append(page)
    return list(by_visit.values())


def collected(pages: list[Record]) -> list[Record]:
    unique_rows = {}
    for first, *rest in group_by_visit(pages):
        count = parse_advertised_count(first)["company_count"]
        visit = {
            "visit_id": first["visit_id"],
            "code": extract_code(first),
            "visited_at": first["fetched_at"],
        }
        for page in (first, *rest):
            for row in (
                extract_company_rows(page) if count and page["read_no"] <= 50 else []
            ):
                read_metadata = {"read_no": page["read_no"], "company_count": count}
                unique_rows.setdefault(
                    (first["visit_id"], row["company"]), row | visit | read_metadata
                )
    return list(unique_rows.values())


def merge(existing: list[Record], ordered_rows: list[Record], **extra) -> list[Record]:
    by_company = {record["company"]: record for record in existing}
    for row in ordered_rows:
        record = (
            cells.parse_record(row)
            | ({"postcode": row["code"]} if "-" in row["code"] else {})
            | extra
        )
        by_company[record["company"]] = record
    return [record for company, record in by_company.items() if company is not None]


def load(
    existing: list[Record], pages: list[Record], codes: set[str], **extra
) -> list[Record]:
    rows = [row for row in collected(pages) if row["code"] in codes]
    return merge(
        existing,
        sorted(rows, key=itemgetter("visited_at", "page_id", "row_no")),
        **extra
    )


def load_pending(
    existing: list[Record], pages: list[Record], codes: set[str], **extra
) -> list[Record]:
    return load(
        existing, pages, codes - {record["postcode"] for record in existing}, **extra
    )


def ingest(existing: list[Record], pages: list[Record], **extra) -> list[Record]:
    sorted_pages = sorted(pages, key=itemgetter("fetched_at", "page_id"))
    company_pages = [
        page for page in sorted_pages if parse_advertised_count(page)["has_companies"]
    ]
    return merge(
        existing,
        [
            row | {"code": extract_code(page)}
            for page in company_pages
            for row in extract_company_rows(page)
        ],
        **extra
    )


def collected_counts(pages: list[Record]) -> dict[int, int]:
    """Count the distinct company values per visit, or all rows if they come from a single read."""
    counts = {}
    for visit in group_by_visit(pages):
        read_nos = [
            page["read_no"]
            for page in visit
            if page["read_no"] <= 50
            for _ in extract_company_rows(page)
        ]
        distinct_count = len(collected(visit))
        counts[visit[0]["visit_id"]] = (
            len(read_nos)
            if distinct_count and len(set(read_nos)) == 1
            else distinct_count
        )
    return counts


def is_valid_visit(visit: list[Record]) -> bool:
    count = parse_advertised_count(visit[0])["company_count"]
    if not count:
        return count == 0
    grids = [grid(page) for page in visit if page["read_no"] <= 50]
    required = {
        HEADERS[name]
        for name in (
            "company",
            "address",
            *MONEY_COLUMNS,
            *DATE_COLUMNS,
            *PERCENT_COLUMNS,
        )
    }
    if not all(grids) or required - {header for rows in grids for header in rows[0]}:
        return False
    for row in collected(visit):
        record = cells.parse_record(row)
        unparsed_columns = {
            name
            for name in HEADERS
            if record[name] is None and row[name] not in (None, "", "–")
        } - {"address"}
        if (
            unparsed_columns
            or None in (record["company"], record["postcode"])
            or "  " in (record["address"] or "")
        ):
            return False
    return True
