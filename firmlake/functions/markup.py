"""HTML parsing with column expressions.

Each pattern scans from the start of its input, consuming text, tags, comments, scripts and styles as whole tokens,
so markup inside them or inside an attribute value is never mistaken for a tag. The quantifiers are
possessive, so matching is linear in page length and does not recurse, even on very large pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    concat,
    expr,
    get,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from firmlake.functions.basics import ColumnOrName, as_column, let
from firmlake.functions.entities import decode_entities

_NAME = r"[a-z][^\s/>]*+"
_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""

# Match any tag, or a comment, script or style, after its '<'. A truncated page may leave these unterminated.
_ANY_TAG = rf"[a-z/!?]{_ATTRIBUTES}>?"
_HIDDEN = "|".join(
    [
        "!--(?:[^-]+|-(?!->))*+(?:-->)?",
        *(
            rf"{name}(?=[\s/>])(?:[^<]+|<(?!/{name}[\s/>]))*+[^>]*>?"
            for name in ("script", "style")
        ),
    ]
)

# Elements that never have content or an end tag.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"


def _tag_name_pattern(names: str) -> str:
    """Build a regex for one of the given tag names after the '<'. Use a leading slash for end tags, e.g. '/td'."""
    return rf"(?:{names})(?=[\s/>])"


def _tag_pattern(names: str) -> str:
    """Build a regex for a complete tag with one of the given names."""
    return f"<{_tag_name_pattern(names)}{_ATTRIBUTES}>"


def _skip_to(stop_pattern: str) -> str:
    """Build a regex that consumes input up to the first tag matching ``stop_pattern`` after its '<', or to the end."""
    return f"(?:[^<]+|<(?!{stop_pattern})(?:{_HIDDEN}|{_ANY_TAG})?)*+"


def _skip_to_tag(names: str) -> str:
    """Build a regex that consumes input up to the first tag with one of the given names, or to the end."""
    return _skip_to(_tag_name_pattern(names))


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex for a start tag, from after its '<' through the first attribute name matching ``name``."""
    other_attribute = rf"(?!{name}[\s/>=])[^\s/>=]+(?:\s*=\s*{_VALUE})?"
    return rf"{_NAME}(?:[\s/]+|{other_attribute})*+{name}"


def _class_tag_pattern(class_name: str) -> str:
    """Build a regex for a start tag, after its '<', whose class list contains ``class_name`` as a whole token."""
    token = f"(?-i:{re.escape(class_name)})"
    value = rf"""(?:"(?:[^"]*\s)?{token}[\s"]|'(?:[^']*\s)?{token}[\s']|{token}[\s>])"""
    return rf"{_attribute_prefix_pattern('class')}\s*=\s*{value}"


def _cell_content_pattern(name: str) -> str:
    """Build a regex for a cell's content, up to its end tag or any tag that implicitly closes it."""
    return _skip_to_tag(f"/{name}|t[dh]|/?t(?:r|able)")


# Most cells are plain text. Trying that fast path first more than halves table parsing time.
_CLOSED_CELL = "|".join(
    [
        "<td>[^<]*</td>",
        *(
            _tag_pattern(name) + _cell_content_pattern(name) + _tag_pattern(f"/{name}")
            for name in ("td", "th")
        ),
    ]
)

# Content allowed within and between well-formed rows. Unmatched end tags are tolerated.
_VALID_ROW_CONTENT = f"(?:{_CLOSED_CELL}|{_skip_to_tag('t[dh]|/?t(?:r|able)')})*+"
_BETWEEN_VALID_ROWS = f"(?:{_CLOSED_CELL}|{_skip_to_tag('t[dhr]|/?table')})*+"

# Match the next row, or the table's end tag and remaining input. The end tag is reached only in a well-formed table.
_NEXT_VALID_ROW = (
    rf"(?:(?!\A)|\A{_skip_to_tag('table')}{_tag_pattern('table')}){_BETWEEN_VALID_ROWS}"
    f"({_tag_pattern('tr')}{_VALID_ROW_CONTENT}{_tag_pattern('/tr')}|{_tag_pattern('/table')}.*)"
)

# Match words separated by single spaces, with no tags or entities.
_NORMALIZED_TEXT = r"(?U:[^<&\s]+(?: (?=[^<\s]))?)*+"

# Capture the next cell: only the text for a plain td with normalized text, otherwise the start tag and content.
_NEXT_CELL = (
    f"(?:</td><td>(?={_NORMALIZED_TEXT}</td>)|{_skip_to_tag('t[dh]')}(?=<))"
    f"(<(t[dh]){_ATTRIBUTES}>" + _cell_content_pattern(r"\2") + "|[^<]*)"
)

_NEXT_TEXT = rf"(?:<(?!{_HIDDEN}){_ANY_TAG})*+((?:[^<]+|<(?:{_HIDDEN}|(?![a-z/!?])))++)"

# After the '<', match an end tag or a start tag that is neither void nor self-closing.
_START_OR_END_TAG = rf"(?:/[a-z]|(?!{_tag_name_pattern(_VOID_ELEMENTS + '|script|style')})[a-z]{_ATTRIBUTES}(?<!/))"

# Capture the name of the next such tag (e.g. 'p' or '/p') and consume input up to the following one.
_NEXT_TAG = f"{_skip_to(_START_OR_END_TAG)}<(/?{_NAME}){_ATTRIBUTES}>?{_skip_to(_START_OR_END_TAG)}"


def _extract(markup: ColumnOrName, pattern: str) -> Column:
    """Extract the first group of a pattern anchored at the start of the markup, or an empty string without a match."""
    return regexp_extract(markup, rf"(?is)\A{pattern}", 1)


def _extract_all(markup: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract ``group`` from every match, with each match anchored at the end of the previous one."""
    return regexp_extract_all(markup, lit(rf"(?is)\G{pattern}"), group)


def _text_segments(markup: Column) -> Column:
    """Extract the text segments between tags. Comments do not split a segment."""
    return _extract_all(markup, _NEXT_TEXT)


def _visible_text(piece: Column) -> Column:
    visible = when(
        piece.contains("<"), regexp_replace(piece, f"(?i)<(?:{_HIDDEN})", "")
    ).otherwise(piece)
    return let(visible, decode_entities)


def _depth_delta(piece: Column) -> Column:
    return when(piece.startswith("</"), -1).otherwise(1)


def _split_at_matching_tags(markup: Column) -> Column:
    """Split markup before every start or end tag with the same name as its leading start tag."""
    return _extract_all(
        markup, f"</?({_NAME}){_ATTRIBUTES}>?" + _skip_to_tag(r"/?\1"), group=0
    )


def _update_tag_stack(open_elements: Column, tag: Column) -> Column:
    """Apply a tag such as 'p' or '/p' to the stack of open elements, encoded innermost first as in '<p<div<'.

    An end tag pops its element and any unclosed descendants. Unmatched end tags are ignored.
    """
    name = lower(substring_index(tag, "/", -1))

    def pop_element(pos: Column) -> Column:
        return when(pos > 0, substr(open_elements, pos + length(name) + 1)).otherwise(
            open_elements
        )

    pos = instr(open_elements, concat(lit("<"), name, lit("<")))
    return when(tag.startswith("/"), let(pos, pop_element)).otherwise(
        concat(lit("<"), name, open_elements)
    )


def _leading_element_content(prefix: Column, markup: Column) -> Column:
    """Extract the inner HTML of the element at the start of ``markup``. ``prefix`` is the preceding markup.

    The element ends at its own end tag, an ancestor's end tag or the end of the input.
    """

    def extract_content(ancestors: Column) -> Column:
        def consume_tag(state: Column, tag: Column) -> Column:
            def next_state(stack: Column) -> Column:
                open_state = struct(
                    stack.alias("open"), (state.pieces + 1).alias("pieces")
                )
                closed_state = state.withField("open", lit(None).cast("string"))
                return when(
                    octet_length(stack) > octet_length(ancestors), open_state
                ).otherwise(closed_state)

            return when(
                state.open.isNotNull(),
                let(_update_tag_stack(state.open, tag), next_state),
            ).otherwise(state)

        initial_state = struct(ancestors.alias("open"), lit(0).alias("pieces"))
        final_state = aggregate(
            _extract_all(markup, _NEXT_TAG), initial_state, consume_tag
        )
        return _extract(
            array_join(
                F.slice(
                    _extract_all(markup, _NEXT_TAG, group=0), 1, final_state.pieces
                ),
                "",
            ),
            f"<{_ANY_TAG}(.*)",
        )

    ancestors = aggregate(_extract_all(prefix, _NEXT_TAG), lit("<"), _update_tag_stack)
    return when(
        markup.rlike(rf"(?i)\A<{_START_OR_END_TAG}"), let(ancestors, extract_content)
    ).otherwise("")


def _first_element_content(
    markup: ColumnOrName, start_pattern: str, extent: str = ".*"
) -> Column:
    """Extract the inner HTML of the first element matching ``start_pattern`` after its '<', or null if not found."""

    def search(document: Column) -> Column:
        prefix = _extract(document, f"({_skip_to(start_pattern)})")
        element_markup = _extract(
            document, f"{_skip_to(start_pattern)}(<{_ATTRIBUTES}>{extent})"
        )
        return let(
            element_markup,
            lambda matched: when(
                matched != "", _leading_element_content(prefix, matched)
            ),
        )

    return let(as_column(markup), search)


def class_content(
    markup: ColumnOrName, class_name: str, through: str | None = None
) -> Column:
    """Extract the inner HTML of the first element with the given CSS class, or null if not found.

    If ``through`` is set, extraction may stop after the first descendant with that tag name. This avoids
    scanning the rest of the page when the caller only needs that descendant.
    """
    fast_path = (
        f"{_skip_to_tag(through)}{_tag_pattern(through)}{_skip_to_tag('/?' + through)}(?=</)|"
        if through
        else ""
    )
    return _first_element_content(
        markup, _class_tag_pattern(class_name), extent=f"(?:{fast_path}.*)"
    )


def element_text(markup: ColumnOrName, name: str) -> Column:
    """Extract the untrimmed text of the first element with the given tag name, or null if not found."""
    segments = _text_segments(_first_element_content(markup, _tag_name_pattern(name)))
    return array_join(transform(segments, _visible_text), "")


def start_tags(markup: ColumnOrName, name: str) -> Column:
    """Extract all start tags with the given name, in document order."""
    return _extract_all(markup, f"{_skip_to_tag(name)}({_tag_pattern(name)})")


def attribute(start_tag: Column, name: str) -> Column:
    """Extract an attribute's value with entities decoded, or null if the attribute is missing."""
    prefix_pattern = f"<{_attribute_prefix_pattern(name)}"
    value = _extract(
        start_tag,
        prefix_pattern + r"""\s*=\s*["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)""",
    )
    return when(
        start_tag.rlike(rf"(?i)\A{prefix_pattern}"), let(value, decode_entities)
    )


def has_table(markup: ColumnOrName) -> Column:
    """Check whether the page contains a table start tag."""
    return as_column(markup).rlike(
        rf"(?i)\A{_skip_to_tag('table')}{_tag_pattern('table')}"
    )


def extract_rows_strict(markup: ColumnOrName) -> Column:
    """Extract the markup of each row in the page's first table, or null if the table is missing or malformed.

    A table is malformed if it contains a nested table or is missing a table, row or cell end tag.
    """

    def rows_if_closed(matches: Column) -> Column:
        row_count = size(matches) - 1
        return when(
            get(matches, row_count).startswith("</"), F.slice(matches, 1, row_count)
        )

    return let(_extract_all(markup, _NEXT_VALID_ROW), rows_if_closed)


def _flatten_table(markup: ColumnOrName) -> Column:
    """Extract the page's first table, replacing the tags of nested tables with line breaks."""

    def consume_segment(state: Column, segment: Column) -> Column:
        depth = state.depth + _depth_delta(segment)
        nested_text = concat(lit("<br>"), array_join(_text_segments(segment), "<br>"))
        flattened = when(depth > 1, nested_text).otherwise(
            regexp_replace(segment, rf"\A</{_ATTRIBUTES}>", "<br>")
        )
        closed_state = struct(
            lit(-1).alias("depth"), concat(state.text, lit("</table>")).alias("text")
        )
        open_state = struct(
            depth.alias("depth"), concat(state.text, flattened).alias("text")
        )
        return (
            when(state.depth < 0, state)
            .when(depth == 0, closed_state)
            .otherwise(open_state)
        )

    segments = _split_at_matching_tags(_extract(markup, f"{_skip_to_tag('table')}(.*)"))
    return aggregate(segments, expr("(0 AS depth, '' AS text)"), consume_segment).text


def extract_rows_lenient(markup: ColumnOrName) -> Column:
    """Extract the markup of each row in the page's first table, tolerating malformed HTML.

    A row is implicitly closed by the next row or the table's end tag. A row truncated by the end of the page is dropped.
    Nested tables are flattened into the enclosing cell's text.
    """
    row_pattern = f"{_skip_to_tag('tr')}{_tag_pattern('tr')}({_skip_to_tag('/?tr|/table')})(?={_tag_pattern('/?tr|/table')})"
    return _extract_all(_flatten_table(markup), row_pattern)


def row_cells(row: ColumnOrName) -> Column:
    """Extract a row's cells for ``cell_text``. A cell is implicitly closed by the next cell or the end of the row."""
    return _extract_all(row, _NEXT_CELL)


def is_header_cell(cell: Column) -> Column:
    """Check whether a cell from ``row_cells`` is a th rather than a td."""
    return cell.rlike(r"(?i)\A<th")


def cell_text(cell: Column) -> Column:
    """Extract the text of a cell from ``row_cells``, joining the trimmed segments between tags with two spaces.

    Within a segment, each run of newlines or of multiple whitespace characters collapses to one space.
    The double space at a tag boundary is used downstream to split a company's name from its address.
    """

    def normalize_segment(segment: Column) -> Column:
        trimmed = regexp_extract(_visible_text(segment), r"(?sU)\S(?:.*\S)?", 0)
        normalized = regexp_replace(trimmed, r"(?U)[\r\n]+|\s{2,}", " ")
        return when(segment.rlike(rf"\A{_NORMALIZED_TEXT}\z"), segment).otherwise(
            normalized
        )

    segments = array_remove(transform(_text_segments(cell), normalize_segment), "")
    return when(cell.startswith("<"), array_join(segments, "  ")).otherwise(cell)
