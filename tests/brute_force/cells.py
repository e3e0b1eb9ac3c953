"""Reference parsers for cells and exported values, using Python's standard number and date types."""

import json
import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from firmlake.schema import (
    COMPANY_COLUMNS,
    DATE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
)
from tests.support import Record

_DECIMAL_PATTERN = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def _parse_or_none(parse, *args):
    try:
        return parse(*args)
    except (ValueError, OverflowError):
        return None


def _bigint(value: int | None) -> int | None:
    return value if value is not None and -(2**63) <= value < 2**63 else None


def _finite(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def money(text: str, number_type: type = float) -> int | None:
    digits = re.sub("[^0-9.-]", "", text)
    unit = re.sub("[^A-Za-z]", "", text)
    scale = 10 ** {"k": 3, "m": 6}.get(unit, 0)
    return _bigint(
        _parse_or_none(
            lambda: math.trunc((number_type if unit else int)(digits) * scale)
        )
    )


def exact_money(text: str) -> int | None:
    return money(text, Fraction)


def percent(text: str) -> float | None:
    return _finite(
        _parse_or_none(lambda: round(float(re.sub("[^0-9.-]", "", text)) / 100, 4))
    )


def number(text: str) -> float | None:
    return _finite(float(text)) if _DECIMAL_PATTERN.fullmatch(text) else None


def day(text: str) -> date | None:
    if not re.fullmatch(r"\s*\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s*", text, re.ASCII):
        return None
    return _parse_or_none(lambda: datetime.strptime(text.strip(), "%d %b %Y").date())


def count(heading: str) -> int | None:
    return _bigint(_parse_or_none(int, re.sub("[^0-9]", "", heading.partition(" ")[0])))


_PARSERS = {
    **dict.fromkeys(MONEY_COLUMNS, money),
    **dict.fromkeys(PERCENT_COLUMNS, percent),
    **dict.fromkeys(NUMBER_COLUMNS, number),
    **dict.fromkeys(DATE_COLUMNS, day),
}


def parse_record(raw: Record) -> Record:
    record = {
        name: (
            None
            if raw.get(name) in (None, "", "–")
            else _PARSERS.get(name, str)(raw[name])
        )
        for name in COMPANY_COLUMNS
    }
    tokens = (record["address"] or "").split(" ")
    record["postcode"] = "-".join(tokens[-2:]).upper() if len(tokens) > 1 else None
    name, separator, street = (record["company"] or "").partition("  ")
    return record | {
        "company": record["company"] and name,
        "address": street if separator else None,
    }


def _coerce_value(name: str, value):
    is_integer = type(value) is int
    is_number = (
        is_integer
        or isinstance(value, Decimal)
        or (isinstance(value, str) and _DECIMAL_PATTERN.fullmatch(value))
    )
    if name in MONEY_COLUMNS:
        return (
            _bigint(int(Decimal(value)))
            if is_number and Decimal(value) == int(Decimal(value))
            else None
        )
    if name in NUMBER_COLUMNS + PERCENT_COLUMNS:
        return _finite(float(value)) if is_number else None
    if name in DATE_COLUMNS:
        is_iso_format = isinstance(value, str) and re.fullmatch(
            r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", value, re.ASCII
        )
        return (
            _parse_or_none(lambda: datetime.fromisoformat(value).date())
            if is_iso_format
            else None
        )
    return str(value) if is_integer or isinstance(value, str) else None


def _parse_json_number(text: str) -> Decimal:
    """Parse a number exactly, except that values that underflow a double become 0, as in JSON readers."""
    return Decimal(text) if float(text) else Decimal(0)


def parse_exported_record(body: str | None) -> Record | None:
    """Cast an exported row to the company schema and count failed casts. Return None if it is not a JSON object."""
    values = _parse_or_none(
        lambda: json.loads(body or "", parse_float=_parse_json_number)
    )
    if not isinstance(values, dict):
        return None
    record = {
        name: _coerce_value(name, values.get(name.upper())) for name in COMPANY_COLUMNS
    }
    return record | {
        "misfits": sum(
            record[name] is None and values.get(name.upper()) is not None
            for name in record
        )
    }
