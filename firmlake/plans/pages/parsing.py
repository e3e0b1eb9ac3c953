"""Parse a listing page's advertised count and table, or report why parsing failed.

Every function here works row by row. Callers parse first and deduplicate afterwards, so that
only the small parsed result is shuffled, not the HTML.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from firmlake.directory import HEADING_CLASS
from firmlake.functions import markup
from firmlake.functions.basics import built_once, let
from firmlake.functions.cells import parse_count
from firmlake.functions.fetches import has_page_content
from firmlake.schema import CELL_COLUMNS, HEADERS

_COUNT_ERROR_SQL = """
    CASE WHEN _markup IS NULL THEN 'bad_fetch'
         WHEN _heading IS NULL THEN 'no_container'
         WHEN header_text IS NULL THEN 'no_child'
         WHEN company_count IS NULL THEN 'no_count' END
"""


def _extract_inner_cell_texts(rows: Column) -> Column:
    """Extract each row's cell texts, excluding the header's first and last columns (a checkbox and a button)."""

    def extract_texts(cells: Column) -> Column:
        width = greatest(size(get(cells, 0)) - 2, lit(0))
        return transform(
            cells, lambda row: transform(F.slice(row, 2, width), markup.cell_text)
        )

    return let(transform(rows, markup.row_cells), extract_texts)


@built_once
def _page_markup() -> Column:
    return when(has_page_content(), col("html"))


@built_once
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return the columns to add at each step. Reused values get their own column, so no regex runs twice on a page."""
    table_error = when(markup.has_table("_markup"), "bad_table").otherwise("no_table")
    return (
        {"_markup": _page_markup()},
        {
            "_heading": markup.class_content("_markup", HEADING_CLASS, through="h2"),
            "_rows": markup.extract_rows_strict("_markup"),
        },
        {"header_text": markup.element_text("_heading", "h2")},
        {"company_count": parse_count("header_text")},
        {
            "count_fault": expr(_COUNT_ERROR_SQL),
            "reason": coalesce(
                expr(_COUNT_ERROR_SQL),
                when(expr("company_count > 0 AND _rows IS NULL"), table_error),
            ),
            "grid": _extract_inner_cell_texts(col("_rows")),
        },
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed columns below to each page. Only those used downstream are computed.

    header_text:    the heading that contains the advertised count.
    company_count:  the advertised count; null if ``count_fault`` is set.
    count_fault:    bad_fetch, no_container, no_child or no_count.
    reason:         why the page is rejected: its ``count_fault`` or, if it advertises companies,
                    no_table or bad_table.
    grid:           the cell texts of its first table, header row first; null unless the table is well-formed.
    """
    for step in _parsing_steps():
        pages = pages.withColumns(step)
    return pages.drop("_markup", "_heading", "_rows")


@built_once
def recovered_grid() -> Column:
    """Leniently parse the cell texts of a malformed first table; null if the table is well-formed."""
    html = _page_markup()
    return when(
        markup.extract_rows_strict(html).isNull(),
        _extract_inner_cell_texts(markup.extract_rows_lenient(html)),
    )


@built_once
def header_texts() -> Column:
    """Return the header texts of the first table; null if the table is missing or malformed."""
    return get(
        _extract_inner_cell_texts(
            F.slice(markup.extract_rows_strict(_page_markup()), 1, 1)
        ),
        0,
    )


@built_once
def sort_buttons() -> Column:
    """Return the ``column_no``, ``header`` and ``href`` of each td cell in the header row that contains a link."""

    def parse_button(cell: Column, index: Column) -> Column:
        def build_struct(link: Column) -> Column:
            fields = struct(
                (index + 1).alias("column_no"),
                markup.cell_text(cell).alias("header"),
                markup.attribute(link, "href").alias("href"),
            )
            return when(link.isNotNull(), fields)

        return when(
            ~markup.is_header_cell(cell),
            let(get(markup.start_tags(cell, "a"), 0), build_struct),
        )

    header_cells = markup.row_cells(get(markup.extract_rows_strict(_page_markup()), 0))
    return array_compact(transform(header_cells, parse_button))


def explode_grid_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's ``grid`` into rows, with ``row_no`` starting at 0 for the header."""
    return pages.selectExpr("page_id", "posexplode(grid) AS (row_no, cells)")


def extract_company_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's ``grid`` into company rows with the page's other columns, ``row_no`` and 32 cell columns.

    Each cell column is read from the first matching header, and is null if that header is
    missing. Headers are looked up once per page, not once per row.
    """
    passthrough_columns = [name for name in pages.columns if name != "grid"]
    headers = ", ".join(f"'{text}'" for text in HEADERS.values())
    header_indices = f"transform(array({headers}), header -> int(array_position(get(grid, 0), header)) - 1)"
    return (
        pages.selectExpr(*passthrough_columns, "grid", f"{header_indices} AS places")
        .selectExpr(
            *passthrough_columns,
            "places",
            "posexplode(filter(grid, (cells, i) -> i > 0))",
        )
        .selectExpr(
            *passthrough_columns,
            "pos + 1 AS row_no",
            *(
                f"get(col, places[{index}]) AS {name}"
                for index, name in enumerate(CELL_COLUMNS)
            ),
        )
    )
