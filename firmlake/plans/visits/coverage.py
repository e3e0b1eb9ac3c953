"""Coverage metrics: collected versus advertised company counts, per visit and per run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake.functions.basics import percent_of
from firmlake.plans.visits.log import parse_visit_log

_OUTCOME_SQL = """
    CASE WHEN advertised IS NULL THEN 'no_count'
         WHEN advertised = 0 THEN 'empty'
         WHEN collected = advertised THEN 'complete'
         WHEN collected < advertised THEN 'short'
         ELSE 'over' END
"""


def with_coverage(visits: DataFrame) -> DataFrame:
    """Add ``coverage_pct`` and ``outcome`` to visits that have ``advertised`` and ``collected``."""
    return visits.withColumns(
        {
            "coverage_pct": percent_of("collected", "advertised"),
            "outcome": expr(_OUTCOME_SQL),
        }
    )


def _count_distinct_cells(rows: DataFrame) -> DataFrame:
    """Count the distinct company ``cells`` per visit, treating null as a value."""
    return (
        rows.select("visit_id", "company")
        .distinct()
        .groupBy("visit_id")
        .agg(expr("count(*) AS cells"))
    )


def coverage_by_visit(visits: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute the coverage of each logged visit. Single-read visits are not deduplicated by company cell."""
    single_read_counts = rows.groupBy("visit_id").agg(
        expr("if(min(read_no) = max(read_no), count(DISTINCT row_id), NULL) AS shown")
    )
    return with_coverage(
        parse_visit_log(visits)
        .join(single_read_counts, "visit_id", "left")
        .join(_count_distinct_cells(rows), "visit_id", "left")
        .selectExpr(
            "visit_id", "code", "advertised", "coalesce(shown, cells, 0) AS collected"
        )
    )


def coverage_by_run(runs: DataFrame, visits: DataFrame, rows: DataFrame) -> DataFrame:
    """Aggregate visits, failures, advertised and collected companies, and the last code visited per run."""
    aggregations = {
        "visits": "count(*)",
        "failed_visits": "count_if(advertised IS NULL)",
        "empty_visits": "count_if(advertised = 0)",
        "advertised": "try_sum(coalesce(advertised, 0))",
        "collected": "sum(coalesce(cells, 0))",
    }
    run_totals = (
        parse_visit_log(visits)
        .join(_count_distinct_cells(rows), "visit_id", "left")
        .groupBy("run_id")
        .agg(
            *(expr(agg_expr).alias(name) for name, agg_expr in aggregations.items()),
            expr("max_by(code, (started_at, visit_id)) AS last_code"),
        )
    )
    return runs.join(run_totals, "run_id", "left").selectExpr(
        "run_id",
        "run_kind",
        "ended_at IS NULL AS stopped",
        *(f"if(visits IS NULL, 0, {name}) AS {name}" for name in aggregations),
        "last_code",
    )
