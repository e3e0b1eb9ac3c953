"""Parse the 32 text cells of a listing row into a typed company record.

A cell that cannot be parsed becomes null and is reported in the row's ``faults``. The row is never dropped.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, transform, upper, when

from firmlake.functions import cells
from firmlake.functions.basics import built_once
from firmlake.functions.codes import is_full_postcode, postcode_of_address
from firmlake.schema import (
    CELL_COLUMNS,
    COMPANY_COLUMNS,
    DATE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
)


class _CellType(NamedTuple):
    """The columns and parser for a non-text cell type."""

    columns: Sequence[str]
    read: Callable[[Column], Column]


# A populated cell that fails to parse is reported with the reason "bad_<type>".
_CELL_TYPES = {
    "money": _CellType(MONEY_COLUMNS, cells.parse_money),
    "date": _CellType(DATE_COLUMNS, cells.parse_date),
    "percent": _CellType(PERCENT_COLUMNS, cells.parse_percent),
    "number": _CellType(NUMBER_COLUMNS, cells.parse_number),
}


@built_once
def _parse_cells() -> dict[str, Column]:
    """Return the intermediate columns parsed from a row's cells.

    All cells of the same type are parsed as one array. Repeating the parser expression for each column
    would make the generated method too large for the JVM to JIT-compile, so it would run slower.
    """
    return {
        **{
            f"_{name}": transform(array(*cell_type.columns), cell_type.read)
            for name, cell_type in _CELL_TYPES.items()
        },
        "_company": company_name(),
        "_address": cells.address_part("company"),
        "_extra_parts": cells.has_extra_parts("company"),
        "_postcode": postcode_of_address("address"),
    }


def _is_filled(name: str) -> str:
    return f"{name} NOT IN ('', '{cells.PLACEHOLDER}')"


def _record_columns() -> list[str]:
    parsed_exprs = {name: f"_{name}" for name in ("company", "address", "postcode")}
    parsed_exprs |= {
        column: f"_{name}[{i}]"
        for name, cell_type in _CELL_TYPES.items()
        for i, column in enumerate(cell_type.columns)
    }
    text_exprs = {
        name: f"if({_is_filled(name)}, {name}, NULL)" for name in COMPANY_COLUMNS
    }
    return [f"{expr} AS {name}" for name, expr in (text_exprs | parsed_exprs).items()]


def _cell_errors_sql() -> str:
    reasons = {
        "company": "CASE WHEN _company IS NULL THEN 'no_company' WHEN _extra_parts THEN 'extra_parts' END",
        "address": "if(_postcode IS NULL, 'no_postcode', NULL)",
    }
    for name, cell_type in _CELL_TYPES.items():
        for i, column in enumerate(cell_type.columns):
            reasons[column] = (
                f"if(_{name}[{i}] IS NULL AND {_is_filled(column)}, 'bad_{name}', NULL)"
            )
    checks = (
        f"('{name}' AS column_name, {name} AS cell, {reason} AS reason)"
        for name, reason in reasons.items()
    )
    return f"filter(array({', '.join(checks)}), fault -> fault.reason IS NOT NULL) AS faults"


def company_name() -> Column:
    """Extract the name from a raw row's company cell, used as its storage key; null if missing."""
    return cells.name_part(cells.filled("company"))


def parse_records(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows into the 33 typed company columns, preceded by the columns in ``keep``."""
    return rows.withColumns(_parse_cells()).selectExpr(*keep, *_record_columns())


def parse_and_validate_records(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse rows like ``parse_records``, adding the raw ``cells`` and their ``faults`` (column_name, cell, reason)."""
    raw_cells = f"struct({', '.join(CELL_COLUMNS)}) AS cells"
    return rows.withColumns(_parse_cells()).selectExpr(
        *keep, *_record_columns(), raw_cells, _cell_errors_sql()
    )


def apply_requested_postcode(records: DataFrame) -> DataFrame:
    """Override the postcode parsed from the address with ``code`` when it is a full postcode."""
    requested_postcode = when(is_full_postcode("code"), upper("code"))
    return records.withColumn("postcode", coalesce(requested_postcode, "postcode"))
