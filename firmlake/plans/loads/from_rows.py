"""Select one record per company from the extracted text rows.

Deduplication runs on the raw rows so that only the selected rows need to be parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from firmlake.functions.cells import filled
from firmlake.operators.merge import not_stored, upsert
from firmlake.operators.ranking import deduplicate_by_id, keep_first, keep_last
from firmlake.plans.records.formatting import (
    company_name,
    apply_requested_postcode,
    parse_records,
)
from firmlake.plans.visits.reads import deduplicate_visit_rows
from firmlake.schema import COMPANY_COLUMNS, COMPANY_SCHEMA

FETCH_ORDER = ("fetched_at", "row_id")

# Absolute tolerance within which two doubles are considered equal.
TOLERANCE = 1e-9


def _to_company_records(rows: DataFrame) -> DataFrame:
    records = apply_requested_postcode(parse_records(rows, keep=["row_id", "code"]))
    return records.selectExpr(*COMPANY_COLUMNS, "row_id")


def _filter_named_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", company_name()).filter("key IS NOT NULL")


def get_rows_missing_name(rows: DataFrame) -> DataFrame:
    """Return the rows rejected for a missing company name, deduplicated by ``row_id``."""
    return deduplicate_by_id(rows.filter(company_name().isNull()), "row_id").selectExpr(
        "*", "'no_company' AS reason"
    )


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest fetched record per company, considering only its first occurrence in each visit."""
    return _to_company_records(
        keep_last(
            deduplicate_visit_rows(_filter_named_rows(rows)), ["key"], FETCH_ORDER
        )
    )


def get_new_company_records(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest fetched record for each company that is not in ``stored``."""
    earliest_rows = keep_first(_filter_named_rows(rows), ["key"], FETCH_ORDER)
    return _to_company_records(
        not_stored(stored.selectExpr("company AS key"), earliest_rows, "key")
    )


def detect_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the companies that ``incoming`` would insert or update, with their changed columns."""

    def build_change_predicate(column: str) -> str:
        is_distinct = f"old.{column} IS DISTINCT FROM new.{column}"
        if COMPANY_SCHEMA[column].dataType.simpleString() != "double":
            return is_distinct
        return f"{is_distinct} AND coalesce(abs(old.{column} - new.{column}) > {TOLERANCE}, true)"

    changed_columns_sql = ", ".join(
        f"if({build_change_predicate(name)}, '{name}', NULL)"
        for name in sorted(COMPANY_COLUMNS)
        if name != "company"
    )
    joined = incoming.alias("new").join(
        stored.alias("old"), expr("new.company = old.company"), "left"
    )
    return joined.selectExpr(
        "new.company",
        "if(old.company IS NULL, 'insert', 'update') AS change",
        f"if(old.company IS NULL, array(), array_compact(array({changed_columns_sql}))) AS changed_columns",
        "old.status AS old_status",
        "new.status AS new_status",
        "old.net_assets AS old_net_assets",
        "new.net_assets AS new_net_assets",
    ).filter("change = 'insert' OR size(changed_columns) > 0")


def get_records_missing_reg_no(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return listed and stored records with no registration number. Stored records have a null ``row_id``."""
    listed_records = parse_records(
        deduplicate_by_id(rows.filter(filled("reg_no").isNull()), "row_id"),
        keep=["row_id"],
    )
    return listed_records.unionByName(
        stored.filter("reg_no IS NULL"), allowMissingColumns=True
    )


def deduplicate_by_reg_no(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one record per registration number, with its alternative company names in ``other_names``.

    The latest fetched row takes precedence. For a number found only in ``stored``, the first record by name is kept.
    """
    rows = rows.filter(filled("reg_no").isNotNull())
    stored = stored.filter("reg_no IS NOT NULL")
    listed_records = parse_records(keep_last(rows, ["reg_no"], FETCH_ORDER))
    merged_records = upsert(
        keep_first(stored, ["reg_no"], ["company"]), listed_records, "reg_no"
    )
    names_by_reg_no = (
        rows.select("reg_no", company_name().alias("company"))
        .union(stored.select("reg_no", "company"))
        .groupBy("reg_no")
        .agg(collect_set("company").alias("names"))
    )
    return merged_records.join(names_by_reg_no, "reg_no", "left").selectExpr(
        *COMPANY_COLUMNS,
        "sort_array(array_except(names, array(company))) AS other_names",
    )
