"""Detect renamed table columns from the format of their cell values.

A header's profile is the distribution of a few text features over its cells. The profiles of the known
headers form the model, and an unknown header is matched to the known header with the most similar profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
)

from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import keep_first
from firmlake.schema import HEADERS

# Below this similarity, a header is treated as a new column rather than a renamed one.
MIN_SIMILARITY = 0.6

# Cell features: character pattern ('£73.56k' gives '£99.99a'), first character and last two characters.
_CELL_FEATURES_SQL = r"""array(
    concat('shape ', regexp_replace(regexp_replace(translate(cell, '012345678', '999999999'),
        r'\p{Lu}+', 'A'), r'\p{Ll}+', 'a')),
    concat('start ', left(cell, 1)),
    concat('end ', right(cell, 2)))"""


def build_header_profiles(pages: DataFrame) -> DataFrame:
    """Return the ``share`` of each cell feature (``trait``) per ``header``, with its ``column_name`` if known."""
    cell_counts = (
        pages.selectExpr(
            "get(grid, 0) AS headers",
            "explode(filter(grid, (cells, i) -> i > 0)) AS cells",
        )
        .selectExpr("inline(arrays_zip(headers, cells)) AS (header, cell)")
        .filter("cell IS NOT NULL")
        .groupBy("header", "cell")
        .count()
    )
    feature_counts = (
        cell_counts.selectExpr(
            "header", f"explode({_CELL_FEATURES_SQL}) AS trait", "count"
        )
        .groupBy("header", "trait")
        .agg(expr("sum(count) AS n"))
    )
    header_totals = feature_counts.groupBy("header").agg(expr("sum(n) AS total"))
    header_to_column = map_from_arrays(lit(list(HEADERS.values())), lit(list(HEADERS)))
    return join_lookup(feature_counts, header_totals, "header").select(
        "header",
        try_element_at(header_to_column, "header").alias("column_name"),
        "trait",
        expr("n / total AS share"),
    )


def suggest_columns(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Suggest the most likely column for each unknown header, or null if none is similar enough.

    ``similarity`` is the Bhattacharyya coefficient of the two profiles, from 0 to 1. Money columns all have
    similar profiles, so the ranking gives equal weight to ``absent_share``: the fraction of the header's pages
    that are missing the column's expected header, as they would be after a rename.
    """
    unknown_profiles = profiles.filter("column_name IS NULL").select(
        "header", "trait", "share"
    )
    known_profiles = profiles.filter("column_name IS NOT NULL").selectExpr(
        "column_name", "header AS usual_header", "trait", "share AS usual_share"
    )
    similarities = (
        unknown_profiles.join(known_profiles, "trait")
        .groupBy("header", "column_name", "usual_header")
        .agg(expr("least(sum(sqrt(share * usual_share)), 1) AS similarity"))
    )

    expected_headers = lit(list(HEADERS.values()))
    layouts = pages.groupBy(expr("get(grid, 0) AS headers")).agg(
        expr("count(*) AS pages")
    )
    unknown_headers = layouts.select(
        explode(array_except("headers", expected_headers)).alias("header"),
        array_except(expected_headers, "headers").alias("missing"),
        "pages",
    )
    missing_header_counts = (
        unknown_headers.selectExpr(
            "header", "explode(missing) AS usual_header", "pages"
        )
        .groupBy("header", "usual_header")
        .agg(expr("sum(pages) AS absent"))
    )
    candidates = (
        unknown_headers.groupBy("header")
        .agg(expr("sum(pages) AS pages"))
        .join(similarities, "header", "left")
        .join(missing_header_counts, ["header", "usual_header"], "left")
        .selectExpr(
            "*",
            "coalesce(absent, 0) / pages AS absent_share",
            f"similarity >= {MIN_SIMILARITY} AS fits",
        )
    )
    sort_order = [desc("fits"), expr("similarity + absent_share").desc(), "column_name"]
    return keep_first(candidates, ["header"], sort_order).selectExpr(
        "header",
        "pages",
        "if(fits, column_name, NULL) AS suggested_column",
        "round(coalesce(similarity, 0), 4) AS similarity",
        "if(fits, absent_share, NULL) AS absent_share",
    )
