"""Parse HTML into text blocks and the hashed subtrees that span them. Any string is accepted as input."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# Tags, ARIA roles and class name keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog disclaimer foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Class names such as has-sidebar or tag-social describe the page rather than the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ROLE_ATTRIBUTE = re.compile("class|hidden|style", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Eight significant digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"


def _classify_element(tag: str, attribute_text: str) -> str | None:
    """Infer an element's role. Forms and boilerplate class names are only ``SUSPECT``, as either may wrap a page."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _NOT_DISPLAYED.search(attributes.get("style", ""))
    ):
        return FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    # Ignore heading IDs, which are usually generated from the heading text.
    hint_attributes = (
        ("class", "role")
        if tag[0] == "h" and tag[1:].isdigit()
        else ("class", "id", "role")
    )
    hints = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in hint_attributes)
    )
    words = {word.lower() for word in _NAME_WORD.findall(hints)}
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return SUSPECT
    if tag == "article":
        return ARTICLE
    return (
        HEADER
        if (tag == "header" or "header" in words) and not words & _ARTICLE_WORDS
        else None
    )


@dataclass(slots=True)
class Subtree:
    """A block-level element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``digest`` hashes its text, descendant tags and ancestor tags. Attributes are excluded because tokens, IDs
    and active menu item markers vary from page to page.
    """

    tag: str
    attributes: str
    role: str | None
    parent: "Subtree | None"
    path: int
    first: int
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class _OpenElement(NamedTuple):
    """An unclosed element. ``mutes`` suppresses its text; ``block`` is its own subtree or the one it opened in."""

    tag: str
    mutes: bool
    block: Subtree


class Outline:
    """A parsed page: text blocks (``texts``), link character counts per block (``linked``) and non-empty ``subtrees``.

    Subtrees are listed in post-order, so the last one is the root.
    """

    def __init__(self, html: str) -> None:
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.subtrees: list[Subtree] = []
        self._current = root = Subtree("", "", None, None, 0, 0)
        self._open: list[_OpenElement | None] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._muted = position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._open:
            self._close_innermost()
        self._end_block()
        root.end = len(self.texts)
        self.subtrees.append(root)

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            if "&" in text:
                text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.texts.append(text)
                self.linked.append(min(self._link_chars, len(text)))
                self._current.parts.append(text)
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        suppress_text = False
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._end(self._current.tag)
            self._end_block()
            path_hash = xxh3_64_intdigest(tag, self._current.path)
            role = (
                _classify_element(tag, attributes)
                if attributes or tag not in _IMPLICITLY_CLOSED_BY
                else None
            )
            if role == ARTICLE and self._depths["article"]:
                # By HTML convention, a nested article is a comment on the outer one.
                role = SUSPECT
            self._current = Subtree(
                tag, attributes, role, self._current, path_hash, len(self.texts)
            )
        elif tag in _BREAK_TAGS:
            return self._end_block()
        elif (
            tag in _CONTENTLESS_TAGS
            or attributes.endswith("/")
            and (tag != "a" or "href" not in attributes.lower())
        ):
            return None
        else:
            if tag == "a":
                # Links cannot nest, so close any open link first.
                self._end(tag)
            has_role_hint = _ROLE_ATTRIBUTE.search(attributes) is not None
            suppress_text = (
                tag in _SKIPPED_TAGS
                or has_role_hint
                and _classify_element(tag, attributes) in (FURNITURE, SUSPECT)
            )
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, suppress_text, self._current))
        self._muted += suppress_text
        return None

    def _end(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any open descendants.

        As in a browser, closing an inline formatting element or link does not close blocks opened inside it.
        """
        if depths := self._depths[tag]:
            depth = depths[-1]
            element = self._open[depth]
            if tag in _BLOCK_TAGS or element.mutes or element.block is self._current:
                while len(self._open) > depth:
                    self._close_innermost()
            else:
                self._open[depths.pop()] = None
        elif tag == "p":
            self._end_block()

    def _close_innermost(self) -> None:
        if (element := self._open.pop()) is None:
            return
        self._depths[element.tag].pop()
        self._muted -= element.mutes
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            subtree, self._current = self._current, self._current.parent
            if subtree.parts:
                subtree.end, subtree.digest = len(self.texts), xxh3_64_intdigest(
                    "\n".join(subtree.parts), subtree.path
                )
                self._current.parts.append(str(subtree.digest))
                self.subtrees.append(subtree)
