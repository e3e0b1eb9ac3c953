"""Parsers for the text cells of a listing. Unparseable cells return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    find_in_set,
    instr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
    trim,
    try_add,
    upper,
    when,
)

from firmlake.functions.basics import ColumnOrName, as_column, finite_or_null, let

# The site uses an en dash for missing values and two spaces between a company's name and address.
PLACEHOLDER = "–"
NAME_SEPARATOR = "  "

# Multipliers for monetary units. Any other unit, including "K" and "bn", has a multiplier of 1.
MONEY_UNITS = {"k": 1_000, "m": 1_000_000}

# All units used by the site, matched case-insensitively.
EXTENDED_MONEY_UNITS = MONEY_UNITS | {"bn": 1_000_000_000}

MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

PLAIN_NUMBER = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_DAY_MONTH_YEAR = r"\A\s*\d{1,2}\s+\p{Alpha}{3}\s+(?!0000)\d{4}\s*\z"


def has_value(cell: ColumnOrName) -> Column:
    """Check that the cell is neither empty nor the placeholder. Return null for null input."""
    return ~as_column(cell).isin("", PLACEHOLDER)


def filled(cell: ColumnOrName) -> Column:
    """Replace empty and placeholder cells with null."""
    return when(has_value(cell), as_column(cell))


def numeric_part(cell: ColumnOrName) -> Column:
    """Strip all characters except ASCII digits, decimal points and hyphens."""
    return regexp_replace(cell, r"[^0-9.\-]+", "")


def _has_unit(cell: Column, unit_pattern: str) -> Column:
    """Check whether the cell contains ``unit_pattern`` and no other ASCII letters."""
    return cell.rlike(rf"\A\P{{Alpha}}*+{unit_pattern}\P{{Alpha}}*+\z")


def _unit_pattern(unit: str) -> str:
    """Build a regex for ``unit`` that allows non-letter characters between its letters."""
    return r"\P{Alpha}*+".join(unit)


def _unit_multiplier(cell: Column) -> Column:
    return coalesce(
        *(when(_has_unit(cell, unit), factor) for unit, factor in MONEY_UNITS.items()),
        lit(1),
    )


def parse_money(cell: ColumnOrName) -> Column:
    """Parse an amount to whole pounds, matching the values stored in the company table.

    Amounts with a unit are scaled in double precision and truncated, so '£8.2m' becomes 8199999.
    Existing tables contain these values, and a reload must not report them as changed.
    Amounts without a unit must be integers.
    """
    text = as_column(cell)
    number = numeric_part(filled(text))
    scaled = (number.try_cast("double") * _unit_multiplier(text)).try_cast("bigint")
    # The cast clamps 2 ** 63 to the maximum bigint, which no other double produces. Adding 1 detects this overflow.
    overflow_checked = try_add(scaled, lit(1)) - 1
    return when(_has_unit(text, ""), number.try_cast("bigint")).otherwise(
        overflow_checked
    )


def parse_money_exactly(cell: ColumnOrName) -> Column:
    """Parse an amount to whole pounds without floating-point error: '£8.2m' becomes 8200000.

    Truncate to six decimal places first. Further digits are insignificant for every supported unit,
    and the cast could round them up.
    """
    text = as_column(cell)
    number = numeric_part(filled(text))
    truncated = regexp_replace(number, r"(?<=\.[0-9]{6})[0-9]+", "").try_cast(
        "decimal(25, 6)"
    )
    scaled = (truncated * _unit_multiplier(text)).try_cast("bigint")
    return when(_has_unit(text, ""), number.try_cast("bigint")).otherwise(scaled)


def parse_money_exact(cell: ColumnOrName) -> Column:
    """Parse exact whole pounds with case-insensitive 'k', 'm' and 'bn' units. Return null for other units."""
    text = as_column(cell)
    number = numeric_part(filled(text))
    factor = coalesce(
        *(
            when(_has_unit(text, f"(?i){_unit_pattern(unit)}"), n)
            for unit, n in EXTENDED_MONEY_UNITS.items()
        )
    )
    truncated = regexp_replace(number, r"(?<=\.[0-9]{9})[0-9]+", "").try_cast(
        "decimal(26, 9)"
    )
    return when(_has_unit(text, ""), number.try_cast("bigint")).otherwise(
        (truncated * factor).try_cast("bigint")
    )


def has_unknown_unit(cell: ColumnOrName) -> Column:
    """Check for a unit outside ``MONEY_UNITS``, which leaves the amount unscaled and far too small."""
    return ~_has_unit(as_column(cell), f"[{''.join(MONEY_UNITS)}]?")


def parse_percent(cell: ColumnOrName) -> Column:
    """Parse a percentage as a fraction rounded to four decimals: '12.5%' and '12.5' both become 0.125."""
    return finite_or_null(
        F.round(numeric_part(filled(cell)).try_cast("double") / 100, 4)
    )


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a plain number: an optional minus sign, digits and at most one decimal point."""
    text = as_column(cell)
    return finite_or_null(when(text.rlike(PLAIN_NUMBER), text).try_cast("double"))


def parse_date(cell: ColumnOrName) -> Column:
    """Parse a date such as '07 Mar 2019', independent of the session time zone and time parser policy."""

    def to_year_month_day(compact_date: Column) -> Column:
        day = substring(compact_date, 1, octet_length(compact_date) - 7)
        year = substring(compact_date, -4, 4)
        month = find_in_set(lower(substring(compact_date, -7, 3)), lit(MONTHS))
        return concat(year, lit("-"), month.cast("string"), lit("-"), day)

    text = as_column(cell)
    without_whitespace = regexp_replace(
        when(text.rlike(_DAY_MONTH_YEAR), text), r"\s+", ""
    )
    return let(without_whitespace, to_year_month_day).try_cast("date")


def date_text(cell: ColumnOrName) -> Column:
    """A date in the text form of older exports ('2019-03-07 00:00:00'); unreadable cells pass through."""
    return coalesce(concat(parse_date(cell).cast("string"), lit(" 00:00:00")), cell)


def parse_count(heading: ColumnOrName) -> Column:
    """The number formed by the digits before a heading's first space: '1,234 Companies' gives 1234."""
    return regexp_replace(substring_index(heading, " ", 1), "[^0-9]+", "").try_cast(
        "bigint"
    )


def name_part(company_cell: ColumnOrName) -> Column:
    """Extract the company name before the first double space, or the whole cell if there is no separator."""
    return substring_index(company_cell, NAME_SEPARATOR, 1)


def address_part(company_cell: ColumnOrName) -> Column:
    """Extract the address after the first double space, or null if there is no separator."""
    separator_pos = instr(company_cell, NAME_SEPARATOR)
    return when(
        separator_pos > 0, substr(company_cell, separator_pos + len(NAME_SEPARATOR))
    )


def has_extra_parts(company_cell: ColumnOrName) -> Column:
    """Check whether the company cell has fields beyond the name and address."""
    return coalesce(address_part(company_cell).contains(NAME_SEPARATOR), lit(False))


def director_names(directors: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct uppercase names. Return an empty array for null input."""
    names = regexp_extract_all(upper(directors), lit("[^, ](?:[^,]*[^, ])?"), 0)
    return coalesce(array_distinct(names), array())


def normalize_text(text: ColumnOrName) -> Column:
    """Collapse whitespace, trim and uppercase text so manually entered values can be compared."""
    return upper(trim(regexp_replace(text, r"\s+", " ")))
