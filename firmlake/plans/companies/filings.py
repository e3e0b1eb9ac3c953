"""Reconstruct each company's filing history, which a latest-record table does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from firmlake.operators.windows import SplitWindow
from firmlake.plans.records.formatting import parse_records
from firmlake.schema import MONEY_COLUMNS
from firmlake.sources.scratch import stage

_FILING_KEY = ("reg_no", "accounts_last_made")
_GROWTH_COLUMNS = ("net_assets", "turnover", "total_assets")


def _union_observations(
    legacy: DataFrame, companies: DataFrame, listing_rows: DataFrame
) -> DataFrame:
    """Union financials from all sources, with a ``seen`` sort key: legacy exports < company table < listings."""

    def with_precedence(df: DataFrame, precedence: int) -> DataFrame:
        sort_key = f"({precedence} AS era, company, timestamp(NULL) AS fetched_at, bigint(NULL) AS row_id) AS seen"
        return df.selectExpr(*_FILING_KEY, *MONEY_COLUMNS, sort_key)

    listing_records = parse_records(
        listing_rows, keep=["fetched_at", "row_id"]
    ).selectExpr(
        *_FILING_KEY,
        *MONEY_COLUMNS,
        "(3 AS era, string(NULL) AS company, fetched_at, row_id) AS seen",
    )
    return (
        with_precedence(legacy, 1)
        .union(with_precedence(companies, 2))
        .union(listing_records.distinct())
    )


def filing_history(
    legacy: DataFrame, companies: DataFrame, listing_rows: DataFrame
) -> DataFrame:
    """Return one row per registration number and accounts date.

    Each row has the latest non-null value of each amount and the growth since the previous filing.
    """
    latest_values = (
        expr(f"max_by({name}, seen) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in MONEY_COLUMNS
    )
    merged = (
        _union_observations(legacy, companies, listing_rows)
        .groupBy(*_FILING_KEY)
        .agg(count("*").alias("sightings"), *latest_values)
    )
    filings = (
        stage(merged, "filings")
        .dropna(subset=list(_FILING_KEY))
        .withColumn("filing", lit(1))
    )
    history = SplitWindow(filings, _FILING_KEY[:1], _FILING_KEY[1:]).annotate(
        filings, running=["filing"], previous=_GROWTH_COLUMNS
    )

    def build_growth_expr(name: str) -> str:
        change = f"CAST({name} AS decimal(20, 0)) - previous_{name}"
        return f"try_divide(double({change}), abs(double(previous_{name}))) AS {name}_growth"

    return history.selectExpr(
        *_FILING_KEY,
        "int(running_filing) AS filing_no",
        "sightings",
        *MONEY_COLUMNS,
        *map(build_growth_expr, _GROWTH_COLUMNS),
    )
