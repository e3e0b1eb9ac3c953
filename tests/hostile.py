"""Generate a small adversarial snapshot with sort ties, duplicates, skewed keys and malformed values.

All data is synthetic, including the deliberately corrupted pages and files.
"""

import json
from datetime import date, timedelta
from html import escape
from random import Random

from firmlake.directory import DEFAULT_SITE
from firmlake.schema import (
    DATE_COLUMNS,
    HEADERS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
)
from tests.support import Record, at

MISSING = [None, "", "–"]
MONEY = [
    *(
        "£1,234",
        "£8.2m",
        "£1.005k",
        "-£5.5k",
        "£3bn",
        "£2M",
        "£12.5",
        "£",
        "£1-2k",
        "£.5k",
        "£5.k",
        "-£0.0001k",
    ),
    *(
        "(£40)",
        "GBP 1,200",
        "−£7k",
        "-",
        "n/a",
        "£1.2.3m",
        "£1e3",
        "£ 4 k",
        "£٣",
        "£9223372036854775807",
    ),
    *(
        "-£9223372036854775808",
        "£9223372036854775808",
        "£9223372036854775807x",
        "£99999999999999m",
        "£-0",
    ),
]
DATES = [
    *(
        "1 Jan 2020",
        "01 JAN 2020",
        " 01\t feb  2020 ",
        "29 Feb 2024",
        "29 Feb 2023",
        "31 Apr 2020",
        "0 May 2020",
    ),
    *(
        "1 January 2020",
        "1 Sep 20",
        "2020-01-01",
        "Overdue",
        "10 Oct 1582",
        "1 Jan 0000",
        "1 Jan 0001",
    ),
    *("1\xa0Jan 2020", "1 Anf 2020", "31 Dec 9999\n", "001 Jan 2020", "1Jan2020"),
]
PERCENTS = [
    "12.5%",
    "-3%",
    "1,250%",
    "12.5",
    "n/a",
    "-",
    "1.2.3%",
    ">99%",
    "5-10%",
    "+.5 %",
    "-0%",
    "0.126%",
    ".",
]
NUMBERS = [
    "0",
    "7",
    "-2",
    "1.5",
    ".5",
    "5.",
    "1,000",
    "High",
    "-",
    " 3",
    "1e3",
    "NaN",
    "+4",
    "3\n",
]
FIRST_WORDS = ["Acme", "acme", "Béla", "O'Hara &", "😀", "Ｚed"]
NAMES = [f"{first} {last}" for first in FIRST_WORDS for last in ("Ltd", "LLP", "<Co>")]
STREETS = ["1 High St, Ely", "1 HIGH ST,  Ely", " 2 Low Rd", "3\xa0Mews"]
CODES = ["AB1-2CD"] * 6 + [
    "ab1-2cd",
    "AB1-3EF",
    "AB1",
    "AB1",
    "SE14",
    "SE14-0ZZ",
    "SE15",
    "se1-1aa",
    "SE1",
]
CODES += ["9Z-", "-1AA"]
STATUSES = ["Active", "Active", "Active", "active", "Dormant", "Dissolved"]
DIRECTORS = [
    "Ann Bo",
    "ann bo , Cy Di",
    "Cy Di,Ed Fu,cy di",
    " , ",
    "Nominee Ltd, Gi Ho",
    "Nominee Ltd",
    "Io Ju\t",
]
HEADINGS = [
    "3 Companies",
    "2 Companies",
    "1 Company",
    "0 Companies",
    "1,234 Companies",
    "8Companies 5",
    "32",
]
HEADINGS += [
    " 2 Companies",
    "Companies",
    "",
    "9" * 20,
    "4\xa0Companies",
    "800 Companies",
]
DAY = 86_400


def _generate_cells(rng: Random) -> Record:
    name = rng.choice(NAMES) if rng.random() < 0.5 else f"Firm {rng.randrange(300)} Ltd"
    values = {
        "company": [f"{name}  {rng.choice(STREETS)}"] * 6
        + [name, f"{name}  ", f"  {name}", f"{name}   x"],
        "status": STATUSES,
        "reg_no": ["007", "7"] + [f"{rng.randrange(150):05}"] * 4,
        "directors": DIRECTORS,
        "employees": ["3", "10-49", "1,200"],
        "address": [
            "1 High St, Ely, AB1 2CD",
            "x, ab1 9zz",
            "x SE1  1AA",
            "SE140ZZ",
            "x SE14 0ZZ",
            "x ",
            " ",
        ],
        **dict.fromkeys(MONEY_COLUMNS, MONEY[:4] * 100 + MONEY),
        **dict.fromkeys(DATE_COLUMNS, DATES[:4] * 100 + DATES),
        **dict.fromkeys(PERCENT_COLUMNS, PERCENTS[:4] * 100 + PERCENTS),
        **dict.fromkeys(NUMBER_COLUMNS, NUMBERS[:4] * 30 + NUMBERS),
    }
    defaults = ["a", "B", " ", "-", "– "]
    return {
        column: rng.choice(
            MISSING if rng.random() < 0.06 else values.get(column, defaults)
        )
        for column in HEADERS
    }


def _generate_http_status(rng: Random) -> int | None:
    return rng.choice([200] * 8 + [503, None])


def _with_copies(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_read_numbers(rng: Random, visit_id: int) -> list[int]:
    return (
        list(range(1, 56))
        if visit_id == 1
        else sorted(rng.sample(range(1, 5), rng.choice([1, 1, 2, 3])))
    )


def _generate_listing_rows(rng: Random) -> list[Record]:
    rows = []
    for visit_id in range(1, 90):
        code, listing = rng.choice(CODES), [
            _generate_cells(rng) for _ in range(120 if visit_id == 1 else 3)
        ]
        for read_no in _generate_read_numbers(rng, visit_id):
            fetched_at = at(rng.choice([-31 * DAY, -1, 0, 0, 3600, 40 * DAY]))
            metadata = {
                "visit_id": visit_id,
                "code": code,
                "read_no": read_no,
                "sort_column": rng.choice(
                    [None, "size", "status", "type", "turnover", "default"]
                ),
                "sort_order": rng.choice([None, "asc", "asc", "desc", "desc"]),
                "fetched_at": fetched_at,
                "loaded_at": fetched_at + timedelta(days=rng.randrange(20)),
            }
            rows += [
                {**metadata, "row_no": rng.randint(1, 3), **rng.choice(listing)}
                for _ in range(rng.randint(1, 4))
            ]
    row_ids = rng.sample(range(-100, 5000), len(rows))
    return _with_copies(
        rng,
        [{**row, "row_id": row_id} for row, row_id in zip(rows, row_ids, strict=True)],
    )


def _generate_code_visits(rng: Random) -> list[Record]:
    visits = [
        {
            "visit_id": visit_id,
            "run_id": rng.choice([1, 1, 1, 2, 9]),
            "worker_id": rng.choice([1, 1, 2]),
            "code": rng.choice(CODES + [f"ZZ1-{visit_id % 9}AA"] * 8),
            "started_at": at(
                rng.randrange(90) * 1800 + rng.choice([0, 0, 0.000001, 900])
            ),
            "http_status": rng.choice([200] * 4 + [503, None]),
            "header_text": rng.choice([*HEADINGS, None]),
        }
        for visit_id in [1, *range(5, 130)]
    ]
    visits[0] |= {"http_status": 200, "header_text": "800 Companies"}
    return visits


def _generate_cell_html(rng: Random, text: str | None) -> str:
    fragments = escape(text or "").split("  ")
    inner = (
        "<br/>".join(f"<b>{fragment}</b>" for fragment in fragments)
        if len(fragments) > 1
        else fragments[0]
    )
    edge_cases = [
        f"\n    {inner}\r\n  ",
        inner.replace("£", "&pound;")
        .replace("–", "&#x2013;")
        .replace(" ", "&nbsp; ", 1),
        inner.replace(" ", "\n  ", 1),
        f"{inner}<!-- </td> -->",
        f'<span title="</td> a > b">{inner}</span>',
        f"{inner} < 5 &amp;lt; &unknown; AT&T ",
    ]
    content = rng.choice(edge_cases) if rng.random() < 0.1 else inner
    return rng.choice(
        ["<td>{}</td>"] * 8 + ["<TD class='x'>{}</TD >", "<th>{}</th>"]
    ).format(content)


def generate_listing_html(rng: Random, listing: list[Record]) -> str:
    """Generate a listing page with a random layout. About one in three pages is malformed."""
    columns = list(HEADERS.items())
    if rng.random() < 0.3:
        columns = rng.sample(
            [*columns, ("name", "Telephone"), ("type", "Status"), ("size", "size")], 30
        )
    links = [
        "<td><a href='?s=1&amp;o=2'>{}</a><a href=b></a></td>",
        "<td><i><A>{}</A></i></td>",
        "<th><a href=x>{}</a></th>",
    ]
    rows = [
        [
            "<td>#</td>",
            *(rng.choice([*links, "<td>{}</td>"]).format(text) for _, text in columns),
            "<td></td>",
        ]
    ]
    for cells in rng.choices(listing, k=rng.randint(0, 3)):
        row = [
            "<td><input></td>",
            *(_generate_cell_html(rng, cells[name]) for name, _ in columns),
            "<td>View</td>",
        ]
        rows.append(rng.choice([row] * 8 + [row[:9], row + row[:2], []]))
    table = (
        "<table><tbody>"
        + "\n".join(f"<tr>{''.join(row)}</tr>" for row in rows)
        + "</tbody></table>"
    )
    malformed_tables = [
        "",
        "<table></table>",
        table.replace("</td>", "", rng.randint(1, 40)),
        table.replace("</tr>", "", 1),
        table.replace(
            "<td>View",
            "<td>a<table><tr><td>b<table><tr><td>c</td></tr></table></td></tr></table>d",
        ),
        table.replace("<td>#", "<td>#</td><td>x<TABLE><tr><td>y</td></tr></TABLE>z"),
        table.replace("</tr>", "</td></tr></tr>"),
        table.replace("</td><td>", "</td></td><td>", 2),
    ]
    heading = escape(rng.choice(HEADINGS[:3] * 6 + HEADINGS))
    header_variants = [
        f"<div class='explorer-header'><div></div></div><h2>{heading}</h2>",
        f'<div data-class="explorer-header" class="Explorer-Header"><h2>{heading}</h2></div>',
        f"<SECTION CLASS=explorer-header><p><H2 id=n><b>&#49;</b>{heading}</H2></p></SECTION>",
    ]
    default_header = f'<div id="a>b" class="wide explorer-header"><div>Top</div><h2>{heading}</h2></div>'
    page = (
        "<!DOCTYPE html><html><script>t='<table><!--'</script><nav class='explorer-header-bar'><h2>9</h2></nav>"
        f"<!-- <script><table> -->{rng.choice([default_header] * 12 + header_variants)}<STYLE>td>b{{}}</STYLE>"
        f"{rng.choice([table] * 16 + malformed_tables)}{rng.choice(['', '<table><tr><td>k</td></tr></table>'])}</html>"
    )
    return (
        page[: page.index("<", rng.randrange(len(page) - 10))]
        if rng.random() < 0.06
        else page
    )


def _generate_listing_pages(rng: Random) -> list[Record]:
    pages = []
    for visit_id in range(1, 130):
        code = rng.choice(CODES + [f"zz1-{visit_id % 9}aa"] * 12)
        listing = [_generate_cells(rng) for _ in range(80 if visit_id == 1 else 4)]
        for read_no in _generate_read_numbers(rng, visit_id) + rng.choice([[], [1]]):
            fetched_at = at(rng.randrange(12) * DAY + rng.choice([0, 3599, -1]))
            pages.append(
                {
                    "url": DEFAULT_SITE.listing_prefix
                    + rng.choice([code] * 9 + ["xx9"]),
                    "visit_id": visit_id,
                    "read_no": read_no,
                    "fetched_at": fetched_at,
                    "loaded_at": fetched_at
                    + timedelta(seconds=rng.choice([5, 3600, 3600.000001, 9 * DAY])),
                    "http_status": _generate_http_status(rng),
                    "html": rng.choice(
                        [generate_listing_html(rng, listing)] * 30
                        + [None, "", "<!-- -->"]
                    ),
                }
            )
    page_ids = rng.sample(range(5000), len(pages))
    return _with_copies(
        rng,
        [
            {**page, "page_id": page_id}
            for page, page_id in zip(pages, page_ids, strict=True)
        ],
    )


LEAF_PATHS = [
    *(f"explorer/postcode/{code.lower()}" for code in CODES),
    *(f"/explorer/postcode/zz1-{number}aa/" for number in range(9)),
    *(
        "postcode/AB1-2CD?x=1&y=2",
        "postcode/a-b-c",
        "postcode/",
        "postcodes/a-b",
        "postcode/q/postcode/a-b",
    ),
]


def _generate_browse_pages(rng: Random) -> list[Record]:
    index = DEFAULT_SITE.index_url
    folders = [f"f/{number}" for number in range(14)]
    urls = [
        index,
        f"{index}?page=2",
        f"{index}?",
        f"{index}x",
        *(DEFAULT_SITE.root + name for name in folders[:12]),
    ]
    links = ['<a href="{}">x</a>'] * 4 + [
        "<div><A class=f HREF = '{}'></A></div>",
        '<a data-href="{}">up</a>',
    ]
    pages = []
    for page_id, url in enumerate(urls * 2):
        paths = rng.choices(folders, k=3) + rng.choices(
            LEAF_PATHS, k=rng.choice([1, 2, 9])
        )
        anchors = "".join(
            rng.choice(links).format(escape(rng.choice(["", DEFAULT_SITE.root]) + path))
            for path in paths
        )
        html = (
            '<p class="no-folders"><a href="n">n</a></p><!-- <p class="folders"> -->'
            f'<div class="a folders"><abbr></abbr>{anchors}</div><ul class="folders"><a href="second">s</a></ul>'
        )
        pages.append(
            {
                "page_id": page_id,
                "url": url,
                "fetched_at": at(rng.randrange(2)),
                "http_status": (
                    503 if url.endswith(("?", "f/11")) else _generate_http_status(rng)
                ),
                "html": rng.choice([html] * 16 + [None, "", "<p>Nothing</p>"]),
            }
        )
    return pages


def _generate_postcode_files() -> list[Record]:
    bodies = [
        json.dumps(
            {
                "ab1": ["2cd", "3ef", "2cd"],
                "AB1": ["2CD"],
                "se14": ["0zz"],
                "se15": ["1aa"],
            },
            indent=4,
        ),
        json.dumps(
            {
                "se1": ["1aa"],
                "9z": [""],
                "": ["1aa"],
                "e1": [],
                "a-b": ["c"],
                'é"': [" x"],
            }
        ),
        json.dumps({"zz1": [f"{number}aa" for number in range(11)]}),
        '{"k1": ["old"], "k2": ["b"], "k1": ["new", "newer"]}',
        *(
            None,
            "",
            "{}",
            "null",
            '["ab1"]',
            '{"x1": ["1aa"]',
            '{"x1": ["1aa"]} x',
            "{'x1': ['1aa']}",
        ),
        *(
            '{"x1": [1]}',
            '{"x1": [null]}',
            '{"x1": null}',
            '{"x1": ["a"], "x2": "b"}',
            '[{"x1": ["a"]}]',
        ),
    ]
    return [
        {"file_id": file_id, "saved_at": at(0), "body": body}
        for file_id, body in enumerate(bodies)
    ]


def _generate_company_store(rng: Random) -> list[Record]:
    values = {
        "status": STATUSES,
        "reg_no": ["007", "", "–", *(f"{number:05}" for number in range(100, 200))],
        "directors": DIRECTORS
        + [f"Link {number}, Link {number + 1}" for number in range(25)],
        "address": STREETS + ["1 high st,\tely "],
        "postcode": [
            *["AB1-2CD"] * 8,
            *(
                "ab1-2cd",
                "ab1-3ef",
                "AB1-2CD ",
                "ZZ1-1AA",
                "ZZ1-2AA",
                "SE14",
                "-1AA",
                "",
                "9Z-",
            ),
        ],
        **dict.fromkeys(
            MONEY_COLUMNS, [0, 1, -7, 100, 103, 5000, 2**63 - 1, 2**63 - 2, -(2**63)]
        ),
        **dict.fromkeys(
            DATE_COLUMNS, [date(2020, 1, 1), date(2023, 12, 31), date(2024, 1, 1)]
        ),
        **dict.fromkeys(
            PERCENT_COLUMNS + NUMBER_COLUMNS,
            [0.125, 0.125 + 1e-12, -0.03, 0.0, -0.0, 7.0, float("nan")],
        ),
    }
    return [
        {
            **{
                column: (
                    None
                    if rng.random() < 0.15
                    else rng.choice(values.get(column, ["a", "B", "unknown", ""]))
                )
                for column in [*HEADERS, "postcode"]
            },
            "company": name,
        }
        for name in [
            *NAMES[:12],
            "",
            "–",
            "ab",
            *(f"Firm {number} Ltd" for number in range(0, 300, 2)),
        ]
    ]


def _generate_legacy_records(rng: Random) -> list[Record]:
    numbers = [
        "12",
        "-0",
        "1234.0",
        "77.5",
        "1e3",
        "1e300",
        "1e400",
        "9223372036854775807",
        "9223372036854775808",
    ]
    numbers += [
        "0.00000001",
        "1.5e18",
        "1e-400",
        "-9223372036854775808",
        "100000000000.0",
    ]
    texts = [
        "12",
        "-12.0",
        "12.",
        ".0",
        "77.5",
        "",
        " 1",
        "1e3",
        "High",
        "2018-03-27",
        "2018-03-27 00:00:00",
    ]
    texts += [
        "2018-02-30",
        "2018-3-27",
        "2018-03-27T00:00:00",
        "2018-03-27 25:00:00",
        "0000-01-01",
        "é\n",
    ]
    values = [
        *numbers,
        *map(json.dumps, texts),
        "null",
        "true",
        "[1]",
        '{"a": 1}',
        '{"a": 1, "a": 2}',
    ]
    keys = "STATUS NET_ASSETS TURNOVER ADVERSITY TURNOVER_PERC INCORPORATION EMPLOYEES status X".split()
    bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"COMPANY": "a"}]',
        "{}",
        '{"COMPANY": "a"',
        '{"COMPANY": "a"} x',
    ]
    bodies += [
        "{'COMPANY': 'a'}",
        '{"COMPANY": "a"}, {"COMPANY": "b"}',
        '{"COMPANY": "a"}]',
        '"text"',
    ]
    for _ in range(300):
        company = rng.choice(
            [f'"Firm {rng.randrange(400)}"'] * 12 + ["null", "5", "5.5", '""']
        )
        fields = [
            f'"COMPANY": {company}',
            *(f'"{key}": {rng.choice(values)}' for key in rng.choices(keys, k=8)),
        ]
        bodies.append("{" + ", ".join(rng.sample(fields, len(fields))) + "}")
    return [
        {"record_id": record_id, "exported_at": at(rng.randrange(2)), "body": body}
        for record_id, body in enumerate(bodies)
    ]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate the records for every snapshot table, keyed by table name."""
    rng = Random(seed)
    leaf_urls = [None, "", *(DEFAULT_SITE.root + path for path in LEAF_PATHS)]
    return {
        "listing_rows": _generate_listing_rows(rng),
        "code_visits": _generate_code_visits(rng),
        "listing_pages": _generate_listing_pages(rng),
        "browse_pages": _generate_browse_pages(rng),
        "postcode_files": _generate_postcode_files(),
        "company_store": _generate_company_store(rng),
        "legacy_records": _generate_legacy_records(rng),
        "leaf_urls": [
            {
                "url_id": url_id,
                "found_at": at(rng.randrange(50)),
                "url": rng.choice(leaf_urls),
            }
            for url_id in rng.sample(range(1000), 300)
        ],
        "crawl_runs": [
            {
                "run_id": run_id,
                "run_kind": "full",
                "started_at": at(0),
                "ended_at": ended_at,
            }
            for run_id, ended_at in [(1, at(9)), (2, None), (3, at(9))]
        ],
    }
