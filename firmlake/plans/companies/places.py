"""Company rankings, samples and counts by outward code, area and address."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_prepend,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    transform,
    upper,
)

from firmlake.functions.basics import percent_of, utc_month
from firmlake.functions.cells import has_value, normalize_text
from firmlake.functions.codes import area_of, outward_of
from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import top_n_per_group
from firmlake.operators.sampling import plan_sort_orders, sample_by_sort_orders
from firmlake.schema import ACTIVE_STATUS, CELL_COLUMNS, COMPANY_COLUMNS

ALL = "*"

# A HyperLogLog sketch with 2 ** 14 registers takes 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def _with_outward(companies: DataFrame) -> DataFrame:
    return companies.filter("postcode IS NOT NULL").withColumn(
        "outward", outward_of("postcode")
    )


def top_by_net_assets_per_outward(companies: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` companies by net assets in each outward code, breaking ties by name."""
    order = [desc_nulls_last("net_assets"), "company"]
    ranked = top_n_per_group(
        _with_outward(companies), ["outward"], order, n, "top_rank"
    )
    return ranked.select("outward", "top_rank", "company", "net_assets", "postcode")


def _coverage_pct(key: str) -> Column:
    """Return the percentage of each group that was sampled.

    The window size is bounded by the row limit of each sort order, regardless of group size.
    """
    return percent_of(
        count("*").over(Window.partitionBy(key, "group_size")), "group_size"
    ).alias("coverage_pct")


def visible_per_outward(
    companies: DataFrame, rows_per_sort: int, max_sorts: int
) -> DataFrame:
    """Return the companies reachable by re-sorting each outward code's listing, with the coverage percentage."""
    sort_orders = plan_sort_orders(
        "company", [name for name in COMPANY_COLUMNS if name != "company"], max_sorts
    )
    sampled = sample_by_sort_orders(
        _with_outward(companies), "outward", "company", sort_orders, rows_per_sort
    )
    return sampled.select(
        "company", "outward", "leg", "leg_rank", _coverage_pct("outward")
    )


def visible_by_page_sorts(
    companies: DataFrame, sort_options: DataFrame, rows_per_sort: int, max_sorts: int
) -> DataFrame:
    """Return the companies reachable in each ``code``'s listing using its ``sort_columns`` from ``sort_options``.

    A company is listed under both its postcode and its outward code.
    """
    sort_orders = plan_sort_orders("company", CELL_COLUMNS, 1 + 2 * len(CELL_COLUMNS))

    def get_sort_indices(column: Column) -> Column:
        desc_index = 2 * array_position(lit(list(CELL_COLUMNS)), column)
        return array(desc_index - 1, desc_index)

    sort_indices = F.slice(
        array_prepend(flatten(transform("sort_columns", get_sort_indices)), 0),
        1,
        max_sorts,
    )
    codes = array_distinct(array(upper("postcode"), outward_of("postcode")))
    listings = companies.withColumn("code", explode(codes))
    sampled = sample_by_sort_orders(
        listings,
        "code",
        "company",
        sort_orders,
        rows_per_sort,
        sort_options.select("code", sort_indices.alias("route")),
    )
    return sampled.join(sort_options, "code").select(
        "code",
        "company",
        "leg",
        expr("get(sort_columns, int(leg / 2) - 1) AS sort_column"),
        expr(
            "CASE WHEN leg % 2 = 0 THEN 'asc' WHEN leg > 1 THEN 'desc' END AS sort_order"
        ),
        _coverage_pct("code"),
    )


def find_shared_addresses(companies: DataFrame, min_companies: int) -> DataFrame:
    """Return addresses with at least ``min_companies`` companies and their share of the postcode's total.

    Address matching ignores case and spacing.
    """
    address_stats = (
        companies.filter("address IS NOT NULL AND postcode IS NOT NULL")
        .groupBy(
            normalize_text("postcode").alias("postcode"),
            normalize_text("address").alias("address"),
        )
        .agg(
            expr("count(*) AS companies"),
            expr(f"count_if(status = '{ACTIVE_STATUS}') AS active_companies"),
            expr("min(incorporation) AS first_incorporation"),
            expr("max(incorporation) AS last_incorporation"),
        )
    )
    postcode_counts = address_stats.groupBy("postcode").agg(
        expr("sum(companies) AS in_postcode")
    )
    shared_addresses = join_lookup(
        address_stats.filter(col("companies") >= min_companies),
        postcode_counts,
        "postcode",
    )
    return shared_addresses.selectExpr(
        "* EXCEPT (in_postcode)", "companies / in_postcode AS postcode_share"
    )


def build_company_sketches(listing_rows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the registration numbers seen per area and UTC month."""
    month = substring_index(utc_month("fetched_at").cast("string"), "-", 2)
    return (
        listing_rows.filter(has_value("reg_no"))
        .groupBy(area_of("code").alias("area"), month.alias("fetch_month"))
        .agg(hll_sketch_agg("reg_no", _SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct company counts over a cube of area and month; '*' marks a rolled-up dimension."""
    estimates = sketches.cube("area", "fetch_month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("companies")
    )
    return estimates.fillna(ALL)
