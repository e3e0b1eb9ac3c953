"""Main text extraction from web pages by site template removal (after Gibson, Punera and Tomkins, 2005).

The first pass hashes every page's subtrees, and Spark counts the pages per host that contain each hash. The second
pass removes the recurring subtrees. Only hashes are counted and shuffled, and they are partially aggregated before
the shuffle, so this scales to hosts of any size.

Frequency counts miss boilerplate that appears only once per host, such as a user comment or the menu of a
single-page host. Elements whose markup identifies them as boilerplate are therefore removed as well.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from firmlake.llm.batches import limit_arrow_batch_size
from firmlake.llm.outline import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    SUSPECT,
    Outline,
    Subtree,
)
from firmlake.llm.text import null_to_empty
from firmlake.operators.joins import LookupTable, join_lookup
from firmlake.operators.ranking import keep_first
from firmlake.sources.scratch import stage

_PROSE_TAGS = frozenset("blockquote dd h1 h2 h3 h4 h5 h6 li p pre td".split())
# Minimum fraction of the page's prose (non-link text) an element needs to qualify as the article.
_ARTICLE_TEXT_RATIO = 0.25
_MENU_LINK_DENSITY = 0.7


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL, without user info or port, or null if it has none."""
    host = regexp_extract(
        url_col,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


class _Page:
    """A parsed page outline whose subtrees are removed by masking their text blocks."""

    def __init__(self, html: str) -> None:
        self._outline = Outline(html)
        *self.subtrees, self._root = self._outline.subtrees

    def standing(self, removed: list[Subtree]) -> list[bool]:
        """Return a mask that is true for each block outside all ``removed`` subtrees."""
        depth_deltas = [0] * (self._root.end + 1)
        for subtree in removed:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.end] -= 1
        return [not depth for depth in accumulate(depth_deltas[:-1])]

    def _prose_before(self, keep_mask: list[bool]) -> list[int]:
        blocks = zip(self._outline.texts, self._outline.linked, keep_mask, strict=True)
        return [
            0,
            *accumulate(
                (len(text) - link_chars) * keep for text, link_chars, keep in blocks
            ),
        ]

    def furniture(self) -> list[Subtree]:
        """Find boilerplate by markup and link density, excluding ``SUSPECT`` elements that wrap the article."""
        cum_prose = self._prose_before(self.standing([]))
        cum_links = [0, *accumulate(self._outline.linked)]
        outside_landmark = self.standing(
            [node for node in self.subtrees if node.tag == "h1" or node.role == MAIN]
        )
        cum_landmarks = [0, *accumulate(not outside for outside in outside_landmark)]
        outside_article = self.standing(
            [node for node in self.subtrees if node.role == ARTICLE]
        )
        outside_main = self.standing(
            [node for node in self.subtrees if node.role in (ARTICLE, MAIN)]
        )

        def is_boilerplate(subtree: Subtree) -> bool:
            first, end = subtree.first, subtree.end
            prose_chars = cum_prose[end] - cum_prose[first]
            link_chars = cum_links[end] - cum_links[first]
            if subtree.role == SUSPECT:
                return (
                    cum_landmarks[end] == cum_landmarks[first]
                    or end - first == 1
                    or prose_chars < _ARTICLE_TEXT_RATIO * cum_prose[-1]
                )
            if subtree.role == HEADER:
                return outside_main[first]
            if (
                subtree.role is None
                and subtree.tag not in _PROSE_TAGS
                and cum_landmarks[end] == cum_landmarks[first]
            ):
                return outside_article[first] and link_chars >= _MENU_LINK_DENSITY * (
                    link_chars + prose_chars
                )
            return subtree.role == FURNITURE

        return list(filter(is_boilerplate, self.subtrees))

    def article(self, keep_mask: list[bool]) -> Subtree | None:
        """Find the article core: the element marked as an article, or the smallest with a headline and enough text."""
        cum_prose = self._prose_before(keep_mask)

        def prose_length(subtree: Subtree) -> int:
            return cum_prose[subtree.end] - cum_prose[subtree.first]

        min_chars = max(_ARTICLE_TEXT_RATIO * cum_prose[-1], 1)
        headlines = [
            node for node in self.subtrees if node.tag == "h1" and keep_mask[node.first]
        ]
        outside_headline = self.standing(headlines)
        cum_headlines = [0, *accumulate(not outside for outside in outside_headline)]
        cum_body = self._prose_before(
            [a and b for a, b in zip(keep_mask, outside_headline, strict=True)]
        )
        with_headline = [
            node
            for node in self.subtrees
            if cum_headlines[node.end] > cum_headlines[node.first]
        ]

        marked = [node for node in with_headline if node.role == ARTICLE]
        marked = marked or [
            node
            for node in self.subtrees
            if node.role == ARTICLE and prose_length(node) >= min_chars
        ]
        if marked:
            return max(marked, key=prose_length)
        candidates = [
            node
            for node in with_headline
            if cum_body[node.end] - cum_body[node.first] >= min_chars
        ]
        candidates = candidates or [
            node for node in self.subtrees if node.role == MAIN and prose_length(node)
        ]
        smallest = min(candidates, key=lambda node: node.end - node.first, default=None)
        return (
            smallest.parent if smallest and self._is_continued(smallest) else smallest
        )

    def _is_continued(self, part: Subtree) -> bool:
        """Check whether a section, or an element with attributes, is followed by a matching sibling."""
        siblings = (
            node
            for node in self.subtrees
            if node.parent is part.parent and node.first >= part.end
        )
        same_tag = (
            node for node in siblings if node.tag == part.tag and node.role is None
        )
        return any(
            part.tag == "section"
            or part.attributes
            and node.attributes == part.attributes
            for node in same_tag
        )

    def extent(self, core: Subtree | None, keep_mask: list[bool]) -> range:
        """Return the block range of the full article containing ``core``.

        The range spans all elements marked as an article, falling back to the main element, then the rest of the page.
        """
        if core is None:
            return range(self._root.end)
        cum_prose = self._prose_before(keep_mask)
        role = ARTICLE if core.role == ARTICLE else MAIN
        if parts := [
            node
            for node in self.subtrees
            if node.role == role and cum_prose[node.end] > cum_prose[node.first]
        ]:
            return range(
                min(node.first for node in (core, *parts)),
                max(node.end for node in (core, *parts)),
            )
        return range(
            core.first,
            (
                core.end
                if self._only_a_remark_follows(core, cum_prose)
                else self._root.end
            ),
        )

    def _only_a_remark_follows(self, core: Subtree, cum_prose: list[int]) -> bool:
        """Check whether all trailing prose is in one attribute-free sibling ``div`` too short to be an article."""
        tail_chars = cum_prose[-1] - cum_prose[core.end]
        siblings = (
            node
            for node in self.subtrees
            if node.parent is core.parent and node.first >= core.end
        )
        bare_divs = (
            node for node in siblings if node.tag == "div" and not node.attributes
        )
        return tail_chars < _ARTICLE_TEXT_RATIO * cum_prose[-1] and any(
            cum_prose[div.end] - cum_prose[div.first] == tail_chars for div in bare_divs
        )

    def keys(self, keep_mask: list[bool]) -> list[int]:
        """Return each subtree's digest as a signed key, negative if the subtree may contain article content."""
        core = self.article(keep_mask)
        cum_prose = self._prose_before(keep_mask)
        extent = self.extent(core, keep_mask)

        def may_be_content(subtree: Subtree) -> bool:
            if core and subtree.first < core.end and core.first < subtree.end:
                return True
            if subtree.end <= extent.start or extent.stop <= subtree.first:
                return False
            return (
                subtree.tag in _PROSE_TAGS
                or 2 * (cum_prose[subtree.end] - cum_prose[subtree.first])
                >= cum_prose[-1]
            )

        return [
            ~(node.digest >> 1) if may_be_content(node) else node.digest >> 1
            for node in self.subtrees
        ]

    def core_text(self, keep_mask: list[bool]) -> str:
        """Return the retained text of the article core, used to deduplicate pages regardless of surrounding content."""
        core = self.article(keep_mask) or self._root
        return self._joined(range(core.first, core.end), keep_mask)

    def text(self, keep_mask: list[bool]) -> str:
        """Return the retained text of the article, or of the whole page if no article is detected."""
        return self._joined(self.extent(self.article(keep_mask), keep_mask), keep_mask)

    def _joined(self, blocks: range, keep_mask: list[bool]) -> str:
        return "\n".join(
            self._outline.texts[block] for block in blocks if keep_mask[block]
        )


def _compute_fingerprints(html: str) -> dict:
    page = _Page(html)
    keep_mask = page.standing(page.furniture())
    return {
        "content": xxh3_64_intdigest(page.core_text(keep_mask)) >> 1,
        "subtrees": sorted(set(page.keys(keep_mask))),
    }


def _extract_main_text(html: str, template: set[int]) -> dict:
    page = _Page(html)
    boilerplate = page.furniture()
    base_mask = page.standing(boilerplate)
    recurring = [
        (node, key)
        for node, key in zip(page.subtrees, page.keys(base_mask), strict=True)
        if key in template
    ]
    keep_mask = page.standing(boilerplate + [node for node, _ in recurring])
    article = page.article(base_mask)
    headline_removed = (
        article and article.role == ARTICLE and not keep_mask[article.first]
    )
    if headline_removed and 2 * len(page.core_text(keep_mask)) < len(
        page.core_text(base_mask)
    ):
        # If the headline and most of the text recur, these are versions of one article rather than a template.
        recurring = [(node, key) for node, key in recurring if key >= 0]
        keep_mask = page.standing(boilerplate + [node for node, _ in recurring])
    num_removed = page.standing([node for node, _ in recurring]).count(False)
    return {"text": page.text(keep_mask), "template_blocks": num_removed}


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.01,
    content_share: float = 0.5,
) -> DataFrame:
    """Return the subtree keys that make up the ``template`` of each ``host``.

    A subtree must occur on at least ``min_pages`` pages and ``min_share`` of the host's pages. Articles quote each
    other, so potential article content must occur on ``content_share`` of the pages plus ``min_pages - 1``. Pages are
    deduplicated by main text. A template thus has at most ``1 / min_share`` times the subtrees of an average page.
    """

    @arrow_udf("content bigint, subtrees array<bigint>")
    def fingerprint_udf(htmls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"content": pa.int64(), "subtrees": pa.list_(pa.int64())}
        )
        return pa.array(
            [_compute_fingerprints(html.as_py()) for html in htmls], result_type
        )

    with_host = pages.select(extract_host("url").alias("host"), "html").dropna()
    hashed = with_host.select(
        "host", fingerprint_udf(make_valid_utf8("html")).alias("page")
    ).select("host", "page.*")
    deduplicated = stage(
        keep_first(hashed, ["host", "content"], ["subtrees"]), "subtrees"
    )

    key_counts = (
        deduplicated.select("host", explode("subtrees").alias("key"))
        .groupBy("host", "key")
        .count()
    )
    page_counts = deduplicated.groupBy("host").agg(count("*").alias("pages"))
    key_counts = join_lookup(
        key_counts.filter(col("count") >= min_pages), page_counts, "host"
    )
    is_frequent = col("count") >= min_share * col("pages")
    is_boilerplate = (col("key") >= 0) | (
        col("count") >= content_share * col("pages") + min_pages - 1
    )
    return (
        key_counts.filter(is_frequent & is_boilerplate)
        .groupBy("host")
        .agg(collect_list("key").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``text``, ``n_chars`` and the number of ``template_blocks`` removed for each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored regardless of name. By default,
    ``templates`` are learned from ``pages``. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are separated by newlines; ``<br>`` also ends a block. Null, empty and text-free HTML yield
    an empty string. Pages without a host have no template. Duplicate rows are preserved, and empty input returns no
    rows. There is no limit on page length or nesting depth, and multi-part articles are returned in full.
    """

    @arrow_udf("text string, template_blocks int")
    def main_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "template_blocks": pa.int32()})
        for htmls, key_lists in batches:
            key_sets = (
                set(keys.values.to_numpy().tolist()) if keys.is_valid else set()
                for keys in key_lists
            )
            yield pa.array(
                list(
                    map(_extract_main_text, (html.as_py() for html in htmls), key_sets)
                ),
                result_type,
            )

    limit_arrow_batch_size(pages.sparkSession)
    templates = LookupTable(
        detect_site_templates(pages) if templates is None else templates, "templates"
    )
    joined = templates.join(
        pages.select("page_id", "url", "html", extract_host("url").alias("host")),
        "host",
        "left",
    )
    extracted = main_text_udf(make_valid_utf8(null_to_empty("html")), "template")
    return joined.select("page_id", "url", extracted.alias("main")).selectExpr(
        "page_id",
        "url",
        "main.text",
        "bigint(length(main.text)) AS n_chars",
        "main.template_blocks",
    )
