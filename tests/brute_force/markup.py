"""HTML tokenization and table extraction using the standard library's HTML parser."""

import re
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr".split()


class Token(NamedTuple):
    """A tag ('td', '/td') with its attributes, or a text node with an empty ``tag``."""

    tag: str
    attributes: dict[str, str]
    text: str = ""


class Cell(NamedTuple):
    tag: str
    tokens: list[Token]

    @property
    def text(self) -> str:
        fragments = (
            re.sub(r"[\r\n]+|\s{2,}", " ", token.text.strip()) for token in self.tokens
        )
        return "  ".join(fragment for fragment in fragments if fragment)


class _Tokenizer(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self.hidden = False

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        if not self.hidden:
            self.tokens.append(
                Token(tag, {name: value or "" for name, value in reversed(attrs)})
            )

    def handle_endtag(self, tag):
        if not self.hidden:
            self.tokens.append(Token(f"/{tag}", {}))
        self.hidden = False

    def handle_data(self, data):
        if not self.hidden:
            previous_text = (
                self.tokens.pop().text
                if self.tokens and not self.tokens[-1].tag
                else ""
            )
            self.tokens.append(Token("", {}, previous_text + data))


@cache
def tokenize(html: str) -> list[Token]:
    parser = _Tokenizer()
    parser.feed(html)
    parser.close()
    return parser.tokens


def find_element(
    tokens: list[Token], *, tag: str | None = None, class_name: str | None = None
) -> list[Token] | None:
    """Return the tokens inside the first element with the given tag or class, using a stack of open tags."""
    stack, start, depth = [], None, 0
    for index, token in enumerate(tokens):
        if start is None and (
            token.tag == tag or class_name in token.attributes.get("class", "").split()
        ):
            start, depth = index, len(stack)
        if token.tag.startswith("/"):
            while token.tag[1:] in stack and stack.pop() != token.tag[1:]:
                pass
        elif token.tag and token.tag not in VOID_ELEMENTS:
            stack.append(token.tag)
        if start is not None and len(stack) <= depth:
            return tokens[start + 1 : index]
    return None if start is None else tokens[start + 1 :]


@cache
def first_table(html: str) -> tuple[list[list[Cell]], str | None]:
    """Parse the first table leniently and return its rows and error code: no_table, bad_table or None."""
    rows = []
    row = None
    cell = None
    depth = 0
    is_well_formed = True
    for token in tokenize(html):
        depth += token.tag == "table"
        if depth == 0:
            continue
        if depth > 1 or token.tag not in (
            "tr",
            "/tr",
            "td",
            "th",
            "/table",
            f"/{cell.tag}" if cell else "tr",
        ):
            is_well_formed = is_well_formed and depth == 1
            depth -= token.tag == "/table"
            if cell:
                cell.tokens.append(token)
            continue
        is_well_formed = is_well_formed and (
            cell is None or token.tag == f"/{cell.tag}"
        )
        cell = Cell(token.tag, []) if token.tag in ("td", "th") else None
        if cell and row is not None:
            row.append(cell)
        if token.tag in ("tr", "/tr", "/table"):
            if row is not None:
                rows.append(row)
                is_well_formed = is_well_formed and token.tag == "/tr"
            row = [] if token.tag == "tr" else None
        if token.tag == "/table":
            return rows, None if is_well_formed else "bad_table"
    return rows, "bad_table" if depth else "no_table"


def extract_inner_cell_texts(rows: list[list[Cell]]) -> list[list[str]]:
    return [[cell.text for cell in row[1 : max(len(rows[0]) - 1, 0)]] for row in rows]
