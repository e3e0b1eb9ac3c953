"""Test the HTML parsing functions on hand-written markup. The malformed snippets are synthetic."""

import html
import re
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit

from firmlake.functions import markup
from firmlake.functions.entities import decode_entities
from firmlake.plans.pages.parsing import (
    extract_company_rows,
    parse_pages,
    recovered_grid,
)
from tests.brute_force import pages as brute
from tests.support import (
    evaluate_expression,
    create_dataframe,
    collect_records,
    collect_sorted_tuples,
)


def _assert_expression_results(spark, expression, examples):
    assert (
        dict(
            zip(examples, evaluate_expression(spark, expression, examples), strict=True)
        )
        == examples
    )


def _pages(spark, *bodies):
    return create_dataframe(
        spark,
        "page_id int, http_status int, html string",
        [(page_id, 200, body) for page_id, body in enumerate(bodies)],
    )


def _table(*rows):
    cells = (
        "".join(f"<td>{text}</td>" for text in ("edge", *row, "edge")) for row in rows
    )
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in cells)}</table>"


def _parse_grids(spark, *bodies):
    return [
        grid
        for _, grid in collect_sorted_tuples(
            parse_pages(_pages(spark, *bodies)).select("page_id", "grid")
        )
    ]


def _recover_grids(spark, *bodies):
    return [
        grid
        for _, grid in collect_sorted_tuples(
            _pages(spark, *bodies).select("page_id", recovered_grid().alias("grid"))
        )
    ]


def test_decode_entities_matches_html_unescape(spark):
    texts = [f"a&{name} b" for name in html.entities.html5]
    code_points = (0, 9, 38, 65, 129, 150, 163, 8211, 0xD800, 0x1F600, 0x110000, 10**12)
    texts += [f"&#{code_point};&#x{code_point:X};" for code_point in code_points]
    texts += "&amp;lt; &#38;amp; AT&T &nosuch; & &#; &#x; &#65a &pound5 &&#108;t; &#0065;".split()
    _assert_expression_results(
        spark,
        decode_entities(col("text")),
        {text: html.unescape(text) for text in texts},
    )


def test_url_parameter_is_not_decoded_as_entity(spark):
    _assert_expression_results(
        spark, decode_entities(col("text")), {"?a=1&copy=2&amp;b": "?a=1&copy=2&b"}
    )


def test_element_text_ignores_comments_scripts_and_styles(spark):
    examples = {
        "a<!-- <script> -->b<SCRIPT x='>'>'<!--'</Script >c<style>a>b{}</style>d": "abcd",
        "<a title='<!--'>x</a><!-- y -->": "x",
        "<scripts>x</scripts>": "x",
        "a<!-- </p> --->b<script>'</p>'</script>c</p>d": "abc",
        "a<script>cut off <table>": "a",
        "a<!-- cut off": "a",
        "costs $1 \\ < 2": "costs $1 \\ < 2",
    }
    _assert_expression_results(
        spark,
        markup.element_text(concat(lit("<!--<p>no--><p>"), "text"), "p"),
        examples,
    )


def test_class_content_ends_at_matching_end_tag(spark):
    examples = {
        '<div class="a box"><div>1</div>2</div>3': "<div>1</div>2",
        "<DIV id=x CLASS = box>1</div ><div class=box>2</div>": "1",
        "<ul class='box\twide'>cut off <ul>": "cut off <ul>",
        "<p class='box'></p>after": "",
        "<input class='box'>after": "",
        '<p class="no-box box-bar Box" data-class="box" title="class=box">1</p>': None,
    }
    _assert_expression_results(spark, markup.class_content("text", "box"), examples)


def test_unclosed_element_ends_at_ancestor_end_tag(spark):
    examples = {
        "<div><p class=box>x</div><h2>5 Companies</h2>": "x",
        "<NAV><ul class=box><li><a href=1>a</a></nav><footer><a href=2>b</a></footer>": "<li><a href=1>a</a>",
        "<b></b><i/><br><div class=box>1</b></i></br>2</div>3": "1</b></i></br>2",
        "<div class=box><b><div>1</b>2</div>3": "<b><div>1</b>2",
        "<b><div class=box><!-- </b> --><b>1</b>2</b>3": "<!-- </b> --><b>1</b>2",
    }
    _assert_expression_results(spark, markup.class_content("text", "box"), examples)
    pages_df = _pages(
        spark, '<div><p class="explorer-header">x</div><h2>5 Companies</h2>'
    )
    assert collect_sorted_tuples(parse_pages(pages_df).select("reason")) == [
        ("no_child",)
    ]


def test_attribute_extraction(spark):
    examples = {
        '<a href="x?a=1&amp;b">': "x?a=1&b",
        "<A title='href=no' HREF = 'it\"s'>": 'it"s',
        "<a href=/bare/>": "/bare/",
        '<a href="1" href="2">': "1",
        "<a href>": "",
        '<a data-href="x" hreflang="en">': None,
    }
    _assert_expression_results(spark, markup.attribute(col("text"), "href"), examples)


CELL_TEXTS = {
    "<b>A Ltd</b><br/>1 High St": "A Ltd  1 High St",
    "A   B": "A B",
    "A\nB": "A B",
    "A\r\n   B": "A  B",
    "A \n B": "A B",
    "A\tB\xa0C": "A\tB\xa0C",
    "&nbsp;A&#32;&#32;B <i> </i>": "A B",
    "1 < 2 &lt;td&gt;": "1 < 2 <td>",
    "A<!-- x -->B": "AB",
    "A\x01B\x02C": "A\x01B\x02C",
    '<img alt="</td>">': "",
}


def test_cell_text_extraction(spark):
    assert _parse_grids(spark, _table(CELL_TEXTS)) == [[list(CELL_TEXTS.values())]]


@pytest.mark.parametrize("lost", ["</td>", "</tr>"])
def test_table_missing_end_tags_is_rejected_but_recoverable(spark, lost):
    rows = [["Company", "Size"], ["Acme", ""], ["Bolt", "Micro"]]
    valid_html = _table(*rows)
    malformed_html = _table(*rows).replace(lost, "")
    assert _parse_grids(spark, valid_html, malformed_html, "<table></table>") == [
        rows,
        None,
        [],
    ]
    assert _recover_grids(spark, valid_html, malformed_html) == [None, rows]


def test_recovery_drops_truncated_row_and_flattens_nested_tables(spark):
    truncated_html = _table(["h"], ["whole"], ["half"]).removesuffix("></table>")
    nested_html = _table(["h"], [f"a{_table(['b'])}c"], ["d"]) + _table(["later"])
    assert _recover_grids(spark, truncated_html, nested_html) == [
        [["h"], ["whole"]],
        [["h"], ["a  edge  b  edge  c"], ["d"]],
    ]


def test_row_extraction_is_independent_of_column_order(spark):
    rows = [["Company", "Size"], ["Acme", "Micro"]]
    pages_df = _pages(spark, _table(*rows), _table(*map(reversed, rows)))
    first, second = collect_records(
        extract_company_rows(parse_pages(pages_df).select("grid"))
    )
    assert first == second
    assert (first["company"], first["size"], first["status"]) == ("Acme", "Micro", None)


def test_multi_megabyte_page_is_fully_parsed(spark):
    rows = [["Company"], *([f"<b>Firm {number}</b>"] for number in range(30_000))]
    page = (
        "<p>"
        + "<i a='b'>x</i> " * 100_000
        + _table(*rows, ["a" + " " * 200_000 + "b"])
        + "<a " * 100_000
    )
    (grid,) = _parse_grids(spark, page)
    assert (len(grid), grid[-2:]) == (30_002, [["Firm 29999"], ["a b"]])


HTML_FRAGMENTS = [
    *(
        "<table>",
        "</table>",
        "<tr>",
        "</tr>",
        "<td>",
        "</td>",
        "<th>",
        "</TH>",
        "<td class='a>b'>",
        "<tbody>",
    ),
    *(
        "<div>",
        "</div>",
        "<div class=explorer-header>",
        "<h2>",
        "</h2>",
        "<b>",
        "</b>",
        "<track>",
        "<tdx>",
    ),
    *(
        "<!-- <td> -->",
        "<script>'</tr>'</script>",
        "7",
        "a b",
        " ",
        "\n ",
        "\xa0",
        "\u2003",
        "&amp;",
        "&#32;",
        "< ",
    ),
]


def test_parsing_matches_reference_parser_on_fuzzed_html(spark):
    rng = Random(11)
    valid_html = "<div class=explorer-header><h2>2 Firms</h2></div>" + _table(
        ["a", "b"], ["c", "d"], ["e", "f"]
    )
    pages = []
    for page_id in range(6000):
        tokens = re.findall("<[^>]*>|[^<]+", valid_html)
        for _ in range(rng.randint(1, 5)):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randint(0, 1)] = rng.choices(
                HTML_FRAGMENTS, k=rng.randint(0, 3)
            )
        pages.append({"page_id": page_id, "http_status": 200, "html": "".join(tokens)})

    parsed_df = parse_pages(
        _pages(spark, *(page["html"] for page in pages))
    ).withColumn("recovered", recovered_grid())
    for actual in collect_records(parsed_df):
        page = pages[actual["page_id"]]
        assert (
            actual["header_text"] == brute.parse_advertised_count(page)["header_text"]
        ), page["html"]
        assert actual["reason"] == brute.reject_reason(page), page["html"]
        assert (actual["grid"] or []) == brute.grid(page), page["html"]
        assert (actual["recovered"] or []) == brute.grid(page, "bad_table"), page[
            "html"
        ]
