"""Measure the new companies collected by each successive read of a visit.

Within a visit, the company cell is the deduplication key, compared with null-safe equality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, struct

from firmlake.directory import MAX_READS
from firmlake.operators.cover import greedy_cover
from firmlake.operators.ranking import keep_first, top_n_per_group
from firmlake.operators.windows import SplitWindow
from firmlake.plans.visits.log import parse_visit_log

ROW_ORDER = ("read_no", "row_no", "row_id")


def deduplicate_visit_rows(rows: DataFrame) -> DataFrame:
    """Keep the first row per visit and company cell. This also removes redelivered rows."""
    return keep_first(rows, ["visit_id", "company"], ROW_ORDER)


def number_distinct_visit_rows(rows: DataFrame) -> DataFrame:
    """Return the first row per visit and company cell, with its zero-based index in the visit and occurrence count."""
    first_rows = (
        rows.select("visit_id", "company", *ROW_ORDER)
        .distinct()
        .groupBy("visit_id", "company")
        .agg(F.min(struct(*ROW_ORDER)).alias("first"), count("*").alias("sightings"))
        .selectExpr("visit_id", "company", "first.*", "sightings", "1 AS kept")
    )
    numbered = SplitWindow(rows, ["visit_id"], ROW_ORDER).annotate(
        first_rows, running=["kept"]
    )
    return numbered.selectExpr(
        "row_id",
        "visit_id",
        "running_kept - 1 AS record_no",
        "read_no",
        "company",
        "sightings",
    )


def growth_by_read(
    visits: DataFrame, rows: DataFrame, max_reads: int = MAX_READS
) -> DataFrame:
    """Compute each visit's cumulative company count per read, up to the first read that meets a stop condition.

    The crawler keeps the first read as is and deduplicates from the second read onwards. It stops when
    the collected count equals the advertised count, after ``max_reads`` reads, or when no reads remain.
    """
    distinct_rows = (
        rows.select("visit_id", "read_no", "row_id")
        .distinct()
        .selectExpr("visit_id", "read_no", "false AS is_new")
    )
    first_occurrences = rows.groupBy("visit_id", "company").agg(
        F.min("read_no").alias("read_no")
    )
    read_counts = (
        distinct_rows.union(first_occurrences.selectExpr("visit_id", "read_no", "true"))
        .groupBy("visit_id", "read_no")
        .agg(expr("count_if(NOT is_new) AS shown"), expr("count_if(is_new) AS added"))
    )
    non_empty_visits = (
        parse_visit_log(visits)
        .filter("advertised > 0")
        .select("visit_id", "advertised")
    )
    ranked_reads = top_n_per_group(
        read_counts, ["visit_id"], ["read_no"], max_reads, "cycle_no"
    ).join(non_empty_visits, "visit_id")

    # From here on a visit has at most ``max_reads`` rows, which bounds the window partition size.
    visit_window = Window.partitionBy("visit_id").orderBy("read_no")
    stop_reason = f"""CASE WHEN collected = advertised THEN 'complete'
                           WHEN cycle_no = {max_reads} THEN 'limit'
                           WHEN next_read IS NULL THEN 'no_more_reads' END"""
    return (
        ranked_reads.withColumns(
            {
                "seen": F.sum("added").over(visit_window),
                "next_read": lead("read_no").over(visit_window),
            }
        )
        .withColumn("collected", expr("if(cycle_no = 1, shown, seen)"))
        .withColumn("stop_reason", expr(stop_reason))
        .withColumn(
            "stops",
            count("stop_reason").over(
                visit_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("stops = 0")
        .select("visit_id", "cycle_no", "read_no", "collected", "stop_reason")
    )


def yield_by_sort_order(rows: DataFrame) -> DataFrame:
    """Count the reads, rows shown and new rows for each sort column and direction."""
    group_keys = ["sort_column", "sort_order"]
    rows = rows.select("visit_id", "company", *ROW_ORDER, *group_keys).fillna(
        "default", subset=group_keys
    )
    read_counts = rows.groupBy(*group_keys, "visit_id", "read_no").agg(
        expr("count(DISTINCT row_id) AS shown")
    )
    new_rows = deduplicate_visit_rows(rows).selectExpr(*group_keys, "NULL AS shown")
    totals = (
        read_counts.select(*group_keys, "shown")
        .union(new_rows)
        .groupBy(*group_keys)
        .agg(
            expr("count(shown) AS reads"),
            expr("sum(shown) AS rows_shown"),
            expr("count_if(shown IS NULL) AS new_rows"),
        )
    )
    return totals.selectExpr("*", "new_rows / reads AS new_per_read")


def plan_sort_orders(rows: DataFrame, steps: int = MAX_READS - 1) -> DataFrame:
    """Select a fixed sequence of sort orders by greedy set cover, each adding the most uncovered companies.

    Companies returned by the unsorted first read count as already covered.
    """
    is_sorted = "sort_column IS NOT NULL AND sort_order IS NOT NULL"
    sort_options = (
        rows.filter("company IS NOT NULL")
        .groupBy("visit_id", "company")
        .agg(
            expr(
                f"if(every({is_sorted}), sort_array(collect_set((sort_column, sort_order))), NULL) AS options"
            )
        )
    )
    return greedy_cover(sort_options, steps).select(
        "step_no", "option.*", "gain", "covered"
    )
