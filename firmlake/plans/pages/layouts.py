"""Summarize the table layouts observed on listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    create_map,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from firmlake.functions.codes import requested_code
from firmlake.operators.ranking import deduplicate_by_id, keep_last
from firmlake.plans.pages.parsing import header_texts, sort_buttons
from firmlake.schema import HEADERS


def summarize_layouts(pages: DataFrame) -> DataFrame:
    """Return one row per ordered header list, with when it was seen and how it differs from the expected headers."""
    page_headers = deduplicate_by_id(
        pages.select("page_id", "fetched_at", header_texts().alias("headers")),
        "page_id",
    )
    layouts = (
        page_headers.filter("headers IS NOT NULL")
        .groupBy("headers")
        .agg(
            expr("min(page_id) AS first_page_id"),
            expr("count(*) AS pages"),
            expr("min(fetched_at) AS first_fetched_at"),
            expr("max(fetched_at) AS last_fetched_at"),
        )
    )
    expected = lit(list(HEADERS.values()))
    return layouts.select(
        "first_page_id",
        "headers",
        "pages",
        "first_fetched_at",
        "last_fetched_at",
        sort_array(array_except(expected, "headers")).alias("missing"),
        sort_array(array_except("headers", expected)).alias("unknown"),
        expr(
            "sort_array(array_distinct(filter(headers, (text, i) -> array_position(headers, text) <= i)))"
        ).alias("repeated"),
    )


def get_available_sort_columns(pages: DataFrame) -> DataFrame:
    """Return the distinct known ``sort_columns`` per ``code``, from its latest ``read_no = 1`` page with a table."""
    header_to_column = create_map(
        *(lit(text) for name, header in HEADERS.items() for text in (header, name))
    )
    column_names = array_distinct(
        array_compact(
            transform(sort_buttons(), lambda button: header_to_column[button["header"]])
        )
    )
    # Use explode to drop pages without a table; a filter would parse each page a second time.
    sort_columns = explode(array_compact(array(column_names))).alias("sort_columns")
    first_reads = pages.filter("read_no = 1").select(
        requested_code("url").alias("code"), "fetched_at", "page_id", sort_columns
    )
    return keep_last(first_reads, ["code"], ["fetched_at", "page_id"]).select(
        "code", "sort_columns"
    )
