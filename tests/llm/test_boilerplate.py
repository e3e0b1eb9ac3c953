"""Tests for main-text extraction, using synthetic sites with known article text."""

import html
import random
import re

from firmlake.llm.boilerplate import extract_main_text, extract_host
from firmlake.llm.jobs import extract_page_texts
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import (
    evaluate_expression,
    create_dataframe,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)

SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGES = {
    None: "",
    "": "",
    "plain  text &amp; a < b": "plain text & a < b",
    "<P>one<b>word</b>&nbsp;&eacute;&#x1F600;<br>two<p>&amp;lt; \n three": "oneword é\U0001f600\ntwo\n&lt; three",
    "<title>t</title><script>a='</p>'</script><!-- <p>c</p> --><style>p{}</style><p title='>'>x</p>": "x",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\nb\nc\nd\ne",
    "<div><nav><p>menu</div><p>kept<span hidden>no</span> too<button>Buy</button></p><p>cut <a href='": "kept too\ncut",
    "<header><h1>Site</h1></header><p>text</p><form><label>Mail</label></form><footer>f</footer>": "text",
    "<div><a href=1>Home</a> | <a href=2>About</a></div><p>a <a href=3>link</a> here</p>": "a link here",
    "<form><div class='has-sidebar'><h1>Title</h1><p>body</p><div class=sideBar_widget>s</div></div></form>": (
        "Title\nbody"
    ),
    "<p>outside</p><article><header><h1>Title</h1></header><h2 id=related-work>Related</h2><p>body</p><aside>a</aside>"
    "<section id=comments><article><p>a much longer remark than the article</p></article></section></article>": (
        "Title\nRelated\nbody"
    ),
    "<div><div><h1>Title</h1><p>the body of the text</p></div><div><p>a remark</p></div></div>": (
        "Title\nthe body of the text"
    ),
    "<main><section><h1>Title</h1><p>the first part</section><section><p>the second</section></main><p>after": (
        "Title\nthe first part\nthe second"
    ),
    "<article><h1>Title</h1><p>body <a class=ad href=1>Buy</a></p><article><p>a remark</article></article>": (
        "Title\nbody"
    ),
    "<font><article><h1>Title</h1><p>one</font> two</p><p>three</p></article>": "Title\none two\nthree",
    "<div><a name=top /><p>first</p><p>second</p></div>": "first\nsecond",
    "<a href=/><img src=logo><div><a href=/news>News</a></div><div><p>first<p>second</div>": "first\nsecond",
    "<button><div>Buy</button><p>text": "text",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};": "\ufffd A \ufffd",
    "<b>" * 20_000 + "<div>" * 20_000 + "mis" + "</b>" * 20_000 + "nested": "misnested",
    "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
    "<p>word " * 50_000: "\n".join(["word"] * 50_000),
}


def texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = with_clashing_columns(
        create_dataframe(spark, SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    )
    rows = sorted(
        collect_records(extract_main_text(pages_df)), key=lambda row: row["page_id"]
    )
    assert [row["url"] for row in rows] == [url for url, _ in pages]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


def test_extracts_text_from_markup_when_host_is_missing(spark):
    assert texts(spark, [(None, page) for page in SINGLE_PAGES]) == list(
        SINGLE_PAGES.values()
    )


def test_misnested_inline_tags_do_not_affect_extracted_text(spark):
    rng = random.Random(1)
    tags = [
        f"<{slash}{name}>"
        for name in ("b", "font", "span", "x-card")
        for slash in ("", "/")
    ]
    parts = "<nav>|menu|</nav>|<article>|<h1>|Title|</h1>|<p>|one| two|<p>|three|</article>|<p>|after".split(
        "|"
    )
    pages = [
        "".join("".join(rng.choices(tags, k=2)) + part for part in parts)
        for _ in range(500)
    ]
    assert set(texts(spark, [(None, page) for page in pages])) == {
        "Title\none two\nthree"
    }


def test_detects_unmarked_boilerplate_by_frequency_per_host(spark):
    def build_page(n: int) -> str:
        quote = "<p>A line that some articles share.</p>" * (n % 4 == 0)
        return (
            f"<div class=x{n}><div>Welcome to our site</div><div>Offer {n % 5} of the day</div></div>"
            f"<p>{generate_text(n, 30)}</p>{quote}<p>Follow us for more.</p><div>Imprint</div>"
        )

    pages = [
        (f"https://{'A' if n % 2 else 'a'}.example:80/{n}", build_page(n))
        for n in range(20)
    ]
    *actual, other_host_text = texts(
        spark, [*pages, ("https://b.example/", build_page(1))]
    )
    assert actual == [
        generate_text(n, 30) + "\nA line that some articles share." * (n % 4 == 0)
        for n in range(20)
    ]
    assert "Welcome to our site" in other_host_text


def test_preserves_all_sections_of_multipart_article(spark):
    lead = generate_text(1, 30)
    body = generate_text(2, 70)
    lead_html = f"<h1>Title</h1><p>{lead}</p>"
    body_html = f"<p>{body}</p>"
    pages = [
        f"<main><div class=lead>{lead_html}</div><div class=body>{body_html}</div><aside>aside</aside></main><p>after",
        f"<div><div class=lead>{lead_html}</div></div><div class=body>{body_html}</div><div class=comments>remark</div>",
        f"<div>{lead_html}</div><div>{body_html}</div>",
        f"<div class=lead>{lead_html}</div><main>{body_html}</main><p>after",
        f"<article>{lead_html}</article><div class=ad>Buy</div><article>{body_html}</article><p>after",
        f"<div><article>{lead_html}</article></div><div><article>{body_html}</article></div>",
    ]
    assert texts(spark, [(None, page) for page in pages]) == [
        f"Title\n{lead}\n{body}"
    ] * len(pages)


def test_removes_boilerplate_but_keeps_shared_quotes_in_later_sections(spark):
    def build_blocks(n: int) -> list[str]:
        return [
            f"Title {n}",
            generate_text(n, 50),
            generate_text(100 + n, 70),
            *["A line that some articles share."] * (n % 4 == 0),
        ]

    def build_page(n: int) -> str:
        title, lead, *body = build_blocks(n)
        return (
            f"<main><div class=lead><h1>{title}</h1><p>{lead}</div><div>Offer {n % 5} of the day</div>"
            f"<div class=body><p>{'<p>'.join(body)}</div><p>Follow us for more.</main>"
        )

    actual = texts(spark, [("https://a.example/", build_page(n)) for n in range(20)])
    assert actual == ["\n".join(build_blocks(n)) for n in range(20)]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    body = generate_text(1, 50)
    duplicates = [
        (
            "https://a.example/",
            f"<div>Ad {n}</div><div><h1>Title</h1><p>{body}</p></div>",
        )
        for n in range(9)
    ]
    versions = [
        (
            "https://b.example/",
            f"<article><h1>Title</h1><p>{body}<p>Update {n}</article>",
        )
        for n in range(9)
    ]
    expected = [f"Title\n{body}"] * 9 + [f"Title\n{body}\nUpdate {n}" for n in range(9)]
    assert texts(spark, duplicates + versions) == expected


def test_extracts_exact_article_text_from_sample_data(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_records(data_root / "sf0.1", "pages")
    ]
    assert collect_sorted_tuples(
        extract_page_texts(spark, str(data_root / "sf0.1")).select("page_id", "text")
    ) == sorted(expected)


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://me@A.Example:80/x@y",
        "//b.example?q",
        "https://[::1]:8/",
        "no url",
        "",
        None,
    ]
    assert evaluate_expression(spark, extract_host("text"), urls) == [
        "a.example",
        "b.example",
        "[::1]",
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicates_df = create_dataframe(
        spark, SCHEMA, [(None, "https://a.example/", "<p>x")] * 5
    )
    assert (
        collect_sorted_tuples(extract_main_text(duplicates_df))
        == [(None, "https://a.example/", "x", 1, 0)] * 5
    )
    assert extract_main_text(create_dataframe(spark, SCHEMA, [])).isEmpty()
