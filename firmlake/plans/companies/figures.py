"""Aggregates, benchmarks and data quality checks for company financials."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    datediff,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from firmlake.functions.codes import area_of, outward_of
from firmlake.operators.joins import join_lookup
from firmlake.operators.medians import exact_medians
from firmlake.schema import ACTIVE_STATUS

UNKNOWN = "unknown"
PERCENTILES = (10, 25, 50, 75, 90, 99)

# Items per level of a quantile sketch. Keeps the rank error below 0.1% of the group size.
_QUANTILE_SKETCH_SIZE = 4096


def find_balance_mismatches(companies: DataFrame) -> DataFrame:
    """Return companies whose assets minus liabilities differ from net assets beyond the rounding tolerance.

    The site shows only a few significant digits, so the gap must exceed both GBP 2 and 2% of the largest amount.
    """
    balance_cols = ["total_assets", "total_liabilities", "net_assets"]
    decimals = [f"CAST({name} AS decimal(20, 0))" for name in balance_cols]
    max_abs_amount = f"greatest({', '.join(f'abs({amount})' for amount in decimals)})"
    gaps = companies.selectExpr(
        "company",
        *balance_cols,
        f"CAST({' - '.join(decimals)} AS decimal(38, 0)) AS gap",
    )
    return gaps.filter(f"abs(gap) > 2 AND 50 * abs(gap) > {max_abs_amount}")


def totals_by_location(companies: DataFrame) -> DataFrame:
    """Aggregate company counts, net assets and turnover by postcode, outward code, area and overall.

    Coarser grains are rolled up from the postcode totals, so the source table is aggregated only once.
    """
    measures = {
        "companies": "count(*)",
        "active_companies": f"count_if(status = '{ACTIVE_STATUS}')",
        "net_assets": "sum(CAST(net_assets AS decimal(38, 0)))",
        "turnover": "sum(CAST(turnover AS decimal(38, 0)))",
        "with_turnover": "count(turnover)",
    }
    postcode_totals = companies.groupBy(
        expr("upper(coalesce(postcode, '')) AS postcode")
    ).agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    grains_expr = "stack(4, 'postcode', postcode, 'outward', outward, 'area', area, 'all', '') AS (grain, place)"
    return (
        postcode_totals.withColumns(
            {"outward": outward_of("postcode"), "area": area_of("postcode")}
        )
        .selectExpr(grains_expr, *measures)
        .groupBy("grain", "place")
        .agg(*(expr(f"sum({name}) AS {name}") for name in measures))
    )


def industry_benchmarks(companies: DataFrame) -> DataFrame:
    """Compute the company count, industry share and exact median financials per industry and size band."""
    keys = ["sic_code", "size"]
    measures = ["net_assets", "turnover", "turnover_perc"]
    companies = companies.select(*keys, *measures).fillna(UNKNOWN, subset=keys)
    band_counts = companies.groupBy(*keys).agg(expr("count(*) AS companies"))
    industry_counts = band_counts.groupBy("sic_code").agg(
        expr("sum(companies) AS in_industry")
    )
    return (
        join_lookup(band_counts, industry_counts, "sic_code")
        .selectExpr(*keys, "companies", "companies / in_industry AS industry_share")
        .join(exact_medians(companies, keys, measures), keys, "left")
    )


def quantiles_by_size(
    companies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of net assets, turnover and total assets with one KLL sketch per size band and measure.

    The sketch stores 64-bit integers, so every returned amount is an actual input value.
    """
    unpivoted = (
        companies.fillna(UNKNOWN, subset=["size"])
        .unpivot("size", ["net_assets", "turnover", "total_assets"], "measure", "value")
        .filter("value IS NOT NULL")
    )
    sketches = unpivoted.groupBy("size", "measure").agg(
        expr("count(*) AS value_count"),
        kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    amounts = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    percentile_amounts = inline(arrays_zip(lit(list(percentiles)), amounts)).alias(
        "pct", "amount"
    )
    return sketches.select("*", percentile_amounts).select(
        "size", "measure", "pct", "value_count", "amount"
    )


def overdue_by_county(companies: DataFrame, as_of_date: date) -> DataFrame:
    """Count active companies with accounts due before ``as_of_date`` and find the most overdue, per county."""
    accounts_due = (
        companies.filter(f"status = '{ACTIVE_STATUS}' AND accounts_due_by IS NOT NULL")
        .fillna(UNKNOWN, subset=["county"])
        .withColumn(
            "days",
            datediff(lit(as_of_date.isoformat()).cast("date"), "accounts_due_by"),
        )
    )
    return accounts_due.groupBy("county").agg(
        expr("count(*) AS companies"),
        expr("count_if(days > 0) AS overdue"),
        expr("count_if(days > 0) / count(*) AS overdue_share"),
        expr(
            "min_by(company, (accounts_due_by, company)) FILTER (WHERE days > 0) AS worst_company"
        ),
        expr("max(days) FILTER (WHERE days > 0) AS worst_days"),
    )
