"""Cell-level views of the extracted rows, for inspecting how the parsers handle the site's raw text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, upper, when

from firmlake.functions import cells
from firmlake.functions.basics import unpivot_columns, utc_month
from firmlake.functions.codes import is_full_postcode, outward_of, postcode_of_address
from firmlake.operators.ranking import deduplicate_by_id
from firmlake.schema import CELL_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS, PERCENT_COLUMNS


def _unpivot_filled_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    distinct_rows = rows.select("row_id", *columns).distinct()
    return distinct_rows.select("row_id", unpivot_columns(columns, "cell")).filter(
        cells.has_value("cell")
    )


def inspect_money_cells(rows: DataFrame) -> DataFrame:
    """Parse each populated money cell into its stored ``amount`` and its ``exact_amount``."""
    return _unpivot_filled_cells(rows, MONEY_COLUMNS).select(
        "row_id",
        "column_name",
        cells.parse_money("cell").alias("amount"),
        cells.parse_money_exactly("cell").alias("exact_amount"),
        cells.has_unknown_unit("cell").alias("unknown_unit"),
    )


def inspect_date_cells(rows: DataFrame) -> DataFrame:
    """Parse each populated date cell into a date and into the text format of legacy exports."""
    return _unpivot_filled_cells(rows, DATE_COLUMNS).select(
        "row_id",
        "column_name",
        cells.parse_date("cell").alias("parsed_date"),
        cells.date_text("cell").alias("date_text"),
    )


def inspect_percent_cells(rows: DataFrame) -> DataFrame:
    """Parse each populated percent cell into a ``fraction``, with a ``reason`` if parsing fails."""
    error_reason = when(cells.numeric_part("cell") == "", "no_number").otherwise(
        "bad_number"
    )
    return (
        _unpivot_filled_cells(rows, PERCENT_COLUMNS)
        .withColumn("fraction", cells.parse_percent("cell"))
        .select(
            "row_id",
            "column_name",
            "fraction",
            when(isnull("fraction"), error_reason).alias("reason"),
        )
    )


def parse_names_and_addresses(rows: DataFrame) -> DataFrame:
    """Split the company cell into name and address; extract the postcode and outward code from the address cell."""
    parsed = (
        rows.select("row_id", "company", "address")
        .distinct()
        .select(
            "row_id",
            cells.name_part(cells.filled("company")).alias("company"),
            cells.address_part("company").alias("address"),
            cells.has_extra_parts("company").alias("extra_parts"),
            postcode_of_address("address").alias("postcode"),
        )
    )
    return parsed.withColumn("outward", outward_of("postcode"))


def find_postcode_mismatches(rows: DataFrame) -> DataFrame:
    """Return rows of full-postcode listings whose address postcode is missing or differs from the requested one."""
    postcodes = rows.filter(is_full_postcode("code")).select(
        "row_id",
        upper("code").alias("requested"),
        postcode_of_address("address").alias("derived"),
    )
    mismatch_kind = (
        when(isnull("derived"), "none")
        .when(outward_of("derived") == outward_of("requested"), "same_outward")
        .otherwise("other")
    )
    return (
        postcodes.filter("derived IS DISTINCT FROM requested")
        .distinct()
        .withColumn("kind", mismatch_kind)
    )


def profile_completeness(rows: DataFrame) -> DataFrame:
    """Profile each cell column by UTC month: null, empty, dash and populated counts, cardinality and max length.

    Pre-aggregating by value distributes each month and column across all tasks.
    """
    deduplicated = deduplicate_by_id(
        rows.select(
            "row_id", utc_month("fetched_at").alias("fetch_month"), *CELL_COLUMNS
        ),
        "row_id",
    )
    value_counts = (
        deduplicated.unpivot("fetch_month", list(CELL_COLUMNS), "column_name", "cell")
        .groupBy("fetch_month", "column_name", "cell")
        .agg(count("*").alias("n"))
        .withColumn("text", cells.filled("cell"))
    )
    return value_counts.groupBy("fetch_month", "column_name").agg(
        expr("sum(if(cell IS NULL, n, 0)) AS null_cells"),
        expr("sum(if(cell = '', n, 0)) AS empty_cells"),
        expr(f"sum(if(cell = '{cells.PLACEHOLDER}', n, 0)) AS dash_cells"),
        expr("sum(if(text IS NOT NULL, n, 0)) AS filled_cells"),
        expr("count(text) AS distinct_values"),
        expr("max(length(text)) AS max_length"),
    )
