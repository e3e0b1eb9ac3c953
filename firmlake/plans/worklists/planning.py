"""Build work lists from the postcode dictionary. ``entries`` has one row per listed ``code``.

Join keys are upper-cased only on the dictionary side, so a postcode stored in lower case marks no entry as done.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, upper

from firmlake.functions.codes import outward_of
from firmlake.operators.joins import join_lookup
from firmlake.operators.windows import SplitWindow

# Default resume point for an outward run called from Python. The CLI defaults to all codes.
RESUME_MARKER = "SE14"


def count_companies_per_postcode(companies: DataFrame) -> DataFrame:
    """Count the ``companies`` per non-null ``postcode``, without normalizing the postcode."""
    return (
        companies.filter("postcode IS NOT NULL")
        .groupBy("postcode")
        .agg(count("*").alias("companies"))
    )


def get_distinct_postcodes(entries: DataFrame) -> DataFrame:
    """Return the dictionary's distinct upper-cased codes as ``postcode``."""
    return entries.selectExpr("upper(code) AS postcode").distinct()


def get_pending_entries(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the entries whose postcode has no stored companies, preserving duplicates."""
    stored_postcodes = count_companies_per_postcode(companies).select("postcode")
    keyed_entries = entries.withColumn("postcode", upper("code"))
    return join_lookup(keyed_entries, stored_postcodes, "postcode", "left_anti").drop(
        "postcode"
    )


def pending_codes(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the work list for a full-postcode run: each distinct ``code`` with no stored companies."""
    pending = get_distinct_postcodes(entries).join(
        count_companies_per_postcode(companies), "postcode", "left_anti"
    )
    return pending.withColumnRenamed("postcode", "code")


def outward_codes(entries: DataFrame, marker: str | None) -> DataFrame:
    """Return the work list for an outward run: each distinct outward ``code``.

    Runs process codes in descending order, so resuming keeps codes less than or equal to ``marker``,
    which need not be in the dictionary. Without a marker, all codes are returned.
    """
    codes = entries.select(outward_of("code").alias("code")).distinct()
    return codes.filter(col("code") <= marker.upper()) if marker else codes


def number_descending(codes: DataFrame) -> DataFrame:
    """Return each code as ``outward``, with a zero-based ``work_no`` in descending code order and the ``total`` count."""
    unit_counts = codes.selectExpr("code", "1 AS n")
    running_counts = SplitWindow(codes, [], ["code"]).annotate(
        unit_counts, running=["n"], total=["n"]
    )
    return running_counts.selectExpr(
        "code AS outward", "total_n - running_n AS work_no", "total_n AS total"
    )


def find_changed_postcodes(
    crawled_codes: DataFrame, saved_codes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the postcodes added or removed between two dictionaries, with their stored company counts."""
    all_postcodes = crawled_codes.selectExpr(
        "upper(code) AS postcode", "'added' AS change"
    ).union(saved_codes.selectExpr("upper(code)", "'removed'"))
    changed_postcodes = (
        all_postcodes.groupBy("postcode")
        .agg(
            expr("bool_or(change = 'added') AS is_fresh"),
            expr("bool_or(change = 'removed') AS is_saved"),
        )
        .filter("is_fresh != is_saved")
    )
    return changed_postcodes.join(
        count_companies_per_postcode(companies), "postcode", "left"
    ).selectExpr(
        "postcode",
        "if(is_fresh, 'added', 'removed') AS change",
        "coalesce(companies, 0) AS stored_companies",
    )
