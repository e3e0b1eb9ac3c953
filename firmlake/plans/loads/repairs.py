"""Repair stored amounts with misparsed units, using the raw cells from the same accounts filing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from firmlake.functions.basics import unpivot_columns
from firmlake.functions.cells import (
    EXTENDED_MONEY_UNITS,
    filled,
    parse_date,
    parse_money_exact,
)
from firmlake.operators.joins import join_lookup, prevent_broadcast
from firmlake.schema import MONEY_COLUMNS

_FILING_KEY = ["reg_no", "accounts_last_made"]
_FIGURE_KEY = [*_FILING_KEY, "column_name"]


def _get_listed_filings(rows: DataFrame) -> DataFrame:
    """Return each distinct set of money cells per filing, with its latest fetch time and row ID in ``seen``."""
    return (
        rows.dropna(subset=["fetched_at", "row_id"])
        .groupBy(*_FILING_KEY, *MONEY_COLUMNS)
        .agg(expr("max((fetched_at, row_id)) AS seen"))
        .withColumns(
            {
                "reg_no": filled("reg_no"),
                "accounts_last_made": parse_date("accounts_last_made"),
            }
        )
    )


def _match_cells_to_stored_amounts(companies: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the listed cells for each stored figure, with its ``lowest`` and ``highest`` stored amounts."""

    def get_stored_bound(agg_func: str) -> Column:
        return coalesce(
            *(
                when(col("column_name") == name, col(f"{agg_func}_{name}"))
                for name in MONEY_COLUMNS
            )
        )

    bounds = (
        expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in MONEY_COLUMNS
        for agg_func in ("min", "max")
    )
    filings = join_lookup(
        _get_listed_filings(rows),
        prevent_broadcast(companies.groupBy(*_FILING_KEY).agg(*bounds)),
        _FILING_KEY,
    )
    # Repartition to avoid skew: the range filter removes few candidates when many companies share a filing key.
    cells = filings.repartition(*_FILING_KEY, *MONEY_COLUMNS).select(
        "*", unpivot_columns(MONEY_COLUMNS, "cell")
    )
    cells_with_bounds = cells.select(
        *_FIGURE_KEY,
        "cell",
        "seen",
        get_stored_bound("min").alias("lowest"),
        get_stored_bound("max").alias("highest"),
    )
    return cells_with_bounds.dropna(subset=["cell", "lowest"])


def _derive_corrections(matched_cells: DataFrame) -> DataFrame:
    """Return the correction from the latest matching cell for each filing, column and candidate ``old_amount``.

    A listed amount matches if its magnitude is over 100 times the old amount's and, expressed in thousands, millions
    or billions, it is within 1 of the old amount. This gives about a dozen candidates per cell, which allows an
    equi-join. Candidates outside the stored range are filtered out as they are generated. An old amount within 1
    of any cell's unscaled amount is considered correct and gets no correction.
    """
    candidates = (
        matched_cells.withColumn("new_amount", parse_money_exact("cell"))
        .withColumn("factor", explode(lit([1, *EXTENDED_MONEY_UNITS.values()])))
        .withColumn("step", explode(lit([-1, 0, 1])))
        .withColumn("old_amount", expr("try_add(new_amount DIV factor, step)"))
        .filter(col("old_amount").between(col("lowest"), col("highest")))
        .withColumn("amount", col("new_amount").cast("decimal(20, 0)"))
        .filter("abs(amount - decimal(factor) * old_amount) <= factor")
        .filter("factor = 1 OR abs(amount) > abs(100BD * old_amount)")
        .withColumn(
            "correction", expr("if(factor > 1, (seen, new_amount, cell), NULL)")
        )
    )
    latest_corrections = candidates.groupBy(*_FIGURE_KEY, "old_amount").agg(
        expr("min(factor) AS factor"), expr("max(correction) AS last")
    )
    return latest_corrections.filter("factor > 1").select(
        *_FIGURE_KEY, "old_amount", "last.new_amount", "last.seen.row_id", "last.cell"
    )


def build_repair_log(companies: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per repair: ``company``, ``column_name``, old and new amounts, source ``row_id`` and ``cell``."""
    stored_amounts = companies.select(
        "company", *_FILING_KEY, unpivot_columns(MONEY_COLUMNS, "old_amount")
    )
    repairs = join_lookup(
        stored_amounts,
        _derive_corrections(_match_cells_to_stored_amounts(companies, rows)),
        [*_FIGURE_KEY, "old_amount"],
    )
    return repairs.select(
        "company", "column_name", "old_amount", "new_amount", "row_id", "cell"
    )


def apply_repairs(companies: DataFrame, repair_log: DataFrame) -> DataFrame:
    """Apply the logged corrections to ``companies`` and list the corrected column names in ``repaired``."""
    repairs_by_company = repair_log.groupBy("company").agg(
        expr("map_from_entries(collect_list((column_name, new_amount))) AS mended")
    )
    corrected_amounts = {
        name: coalesce(col("mended")[name], name) for name in MONEY_COLUMNS
    }
    repaired_columns = expr(
        "coalesce(sort_array(map_keys(mended)), array()) AS repaired"
    )
    return (
        companies.join(repairs_by_company, "company", "left")
        .withColumns(corrected_amounts)
        .select(*companies.columns, repaired_columns)
    )
