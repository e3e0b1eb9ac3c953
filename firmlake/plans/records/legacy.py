"""Parse JSON exports from legacy single-file databases, which did not enforce column types.

Each JSON value is read as a variant and represented by its ``kind`` (STRING, BIGINT, DECIMAL(4,1), ...) and
its ``text``. The ``_as_`` functions cast that struct to the target type, or return null if it is incompatible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from firmlake.functions.basics import finite_or_null, let
from firmlake.functions.cells import parse_number
from firmlake.operators.ranking import keep_last
from firmlake.schema import COMPANY_COLUMNS, COMPANY_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_PATTERN = r"\A-?(?:\d++\.?|\.0)0*\z"
_STORED_DATE_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def _as_string(value: Column) -> Column:
    overflows_bigint = (
        value.kind.like("DECIMAL(%,0)") & value.text.try_cast("bigint").isNull()
    )
    return when(value.kind.isin("STRING", "BIGINT") | overflows_bigint, value.text)


def _as_double(value: Column) -> Column:
    return when(
        value.kind == "DOUBLE", finite_or_null(value.text.try_cast("double"))
    ).otherwise(parse_number(value.text))


def _as_bigint(value: Column) -> Column:
    number = value.text.try_cast("double")
    is_integer = when(value.kind == "DOUBLE", number % 1 == 0).otherwise(
        value.text.rlike(_INTEGER_PATTERN)
    )
    return when(is_integer, value.text.try_cast("decimal(38, 0)").try_cast("bigint"))


def _as_date(value: Column) -> Column:
    return regexp_extract(value.text, _STORED_DATE_PATTERN, 1).try_cast("date")


_CONVERTERS = {
    "string": _as_string,
    "double": _as_double,
    "bigint": _as_bigint,
    "date": _as_date,
}
_COLUMNS_BY_TYPE = {
    dtype: [
        field.name for field in COMPANY_SCHEMA if field.dataType.simpleString() == dtype
    ]
    for dtype in _CONVERTERS
}


def _parse_json_fields(value_type: str) -> Column:
    """Parse ``body`` into a struct with upper-cased column names, or null unless it is a single JSON object.

    ``from_json`` ignores anything after the first value, so the body is wrapped as the first element
    of a two-element array. Trailing content or truncated input then invalidates the array.
    """
    schema = ", ".join(f"{name.upper()} {value_type}" for name in COMPANY_COLUMNS)
    wrapped = concat(lit("["), "body", lit(",null]"))
    parsed = from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    return let(parsed, lambda elements: when(size(elements) == 2, elements[0]))


def _extract_raw_values(columns: list[str]) -> Column:
    """Return an array with one (``kind``, ``text``) struct for each of the given columns.

    A variant cannot hold an object with duplicate keys, so nested values are detected from their raw text.
    """

    def to_value_struct(variant: Column, raw_text: Column) -> Column:
        text = variant.cast("string")
        is_nested = substring(raw_text, 1, 1).isin("{", "[") & ~text.eqNullSafe(
            raw_text
        )
        scalar = struct(schema_of_variant(variant).alias("kind"), text.alias("text"))
        return when(
            is_nested, struct(lit("NESTED").alias("kind"), raw_text.alias("text"))
        ).otherwise(scalar)

    variants, texts = (
        array(*(f"{struct_name}.{name.upper()}" for name in columns))
        for struct_name in ("variants", "texts")
    )
    return zip_with(variants, texts, to_value_struct)


def parse_legacy_companies(records: DataFrame) -> DataFrame:
    """Add the 33 typed columns, the number of failed casts (``misfits``) and the rejection ``reason``.

    A value incompatible with its column type, such as 77.5 for whole pounds, becomes null and counts as
    a failed cast. The rejection reasons are not_an_object and no_company.
    """
    typed_columns = [
        f"fitted_{dtype}[{i}] AS {name}"
        for dtype, columns in _COLUMNS_BY_TYPE.items()
        for i, name in enumerate(columns)
    ]
    failed_cast_counts = [
        f"size(array_compact(given_{dtype}.text)) - size(array_compact(fitted_{dtype}))"
        for dtype in _CONVERTERS
    ]
    reason = "CASE WHEN unreadable THEN 'not_an_object' WHEN company IS NULL THEN 'no_company' END"
    return (
        records.withColumns(
            {
                "variants": _parse_json_fields("variant"),
                "texts": _parse_json_fields("string"),
            }
        )
        .withColumns(
            {
                f"given_{dtype}": _extract_raw_values(columns)
                for dtype, columns in _COLUMNS_BY_TYPE.items()
            }
        )
        .withColumns(
            {
                f"fitted_{dtype}": transform(f"given_{dtype}", converter)
                for dtype, converter in _CONVERTERS.items()
            }
        )
        .selectExpr(
            *records.columns,
            *typed_columns,
            f"{' + '.join(failed_cast_counts)} AS misfits",
            "texts IS NULL AS unreadable",
        )
        .selectExpr("* EXCEPT (unreadable)", f"{reason} AS reason")
    )


def get_latest_exports(companies: DataFrame) -> DataFrame:
    """Return the latest valid export of each company from the output of ``parse_legacy_companies``."""
    return keep_last(
        companies.filter("reason IS NULL"), ["company"], ["exported_at", "record_id"]
    )
