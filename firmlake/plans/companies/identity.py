"""Detect names and registration numbers that do not map one-to-one, which a table keyed by name hides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake.functions.cells import has_value, name_part
from firmlake.operators.graph import group_by_shared_links
from firmlake.operators.similarity import similar_pairs


def _filter_identified_rows(df: DataFrame) -> DataFrame:
    return df.filter(has_value("company") & has_value("reg_no"))


def find_name_collisions(listing_rows: DataFrame) -> DataFrame:
    """Return names listed with multiple registration numbers, along with the most recently seen number."""
    pair_stats = (
        _filter_identified_rows(listing_rows)
        .select(name_part("company").alias("company"), "reg_no", "fetched_at", "row_id")
        .distinct()
        .groupBy("company", "reg_no")
        .agg(
            expr("count(*) AS sightings"),
            expr("max((fetched_at, row_id)) AS last_seen"),
        )
    )
    name_stats = pair_stats.groupBy("company").agg(
        expr("sort_array(collect_list(reg_no)) AS reg_nos"),
        expr("sum(sightings) AS sightings"),
        expr("max_by(reg_no, last_seen) AS latest_reg_no"),
    )
    return name_stats.filter("size(reg_nos) > 1")


def group_linked_reg_numbers(
    companies: DataFrame, listing_rows: DataFrame
) -> DataFrame:
    """Assign each registration number to a connected component based on shared company names."""
    listing_edges = _filter_identified_rows(listing_rows).select(
        "reg_no", name_part("company")
    )
    edges = (
        _filter_identified_rows(companies)
        .select("reg_no", "company")
        .union(listing_edges)
    )
    components = group_by_shared_links(edges.toDF("member", "link").distinct())
    return components.selectExpr(
        "member AS reg_no", "group_id", "members AS group_size", "links AS group_names"
    )


def find_near_duplicate_names(companies: DataFrame, threshold: float) -> DataFrame:
    """Find near-duplicate company pairs by trigram similarity of lower-cased names, blocking on postcode."""
    names = companies.filter("postcode IS NOT NULL").selectExpr(
        "upper(postcode) AS block", "company AS text"
    )
    pairs = similar_pairs(names, threshold)
    return pairs.selectExpr(
        "text_a AS company_a", "text_b AS company_b", "block AS postcode", "similarity"
    )
