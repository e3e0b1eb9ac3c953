"""Parse and analyze the visit log, which has one row per attempt to read a code's listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper, when

from firmlake.functions.cells import parse_count
from firmlake.functions.codes import is_full_postcode, outward_of
from firmlake.functions.fetches import request_succeeded
from firmlake.operators.ranking import keep_last
from firmlake.operators.windows import SplitWindow

VISIT_ORDER = ("started_at", "visit_id")


def parse_visit_log(visits: DataFrame) -> DataFrame:
    """Upper-case the codes and add ``succeeded`` and the ``advertised`` count (null if failed or unparseable)."""
    succeeded = request_succeeded()
    return visits.withColumns(
        {
            "code": upper("code"),
            "succeeded": succeeded,
            "advertised": when(succeeded, parse_count("header_text")),
        }
    )


def get_latest_counts(visits: DataFrame) -> DataFrame:
    """Return the latest non-null ``advertised`` count and its ``visit_id`` for each ``code``."""
    visits_with_count = parse_visit_log(visits).filter("advertised IS NOT NULL")
    return keep_last(visits_with_count, ["code"], VISIT_ORDER).select(
        "code", "visit_id", "advertised"
    )


def reconcile_outward_counts(visits: DataFrame) -> DataFrame:
    """Compare each outward code's count with the sum over its visited postcodes; ``gap`` is the difference."""
    latest_counts = get_latest_counts(visits).withColumn(
        "is_postcode", is_full_postcode("code")
    )
    outward_totals = latest_counts.groupBy(outward_of("code").alias("outward")).agg(
        expr("max(advertised) FILTER (WHERE NOT is_postcode) AS outward_count"),
        expr("count_if(is_postcode) AS postcodes"),
        expr("try_sum(if(is_postcode, advertised, 0)) AS postcode_sum"),
    )
    return outward_totals.selectExpr("*", "outward_count - postcode_sum AS gap")


def find_failure_streaks(visits: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed requests per run and worker, with the recovery time of each.

    Gaps and islands: the failures in a streak and the success that ends it have the same number of
    preceding successes, so one running count and one aggregation identify both.
    """
    visit_log = parse_visit_log(visits).selectExpr(
        "run_id", "worker_id", *VISIT_ORDER, "code", "int(succeeded) AS ok"
    )
    running_counts = SplitWindow(visits, ["run_id", "worker_id"], VISIT_ORDER).annotate(
        visit_log, running=["ok"]
    )
    streaks = running_counts.groupBy(
        "run_id", "worker_id", expr("running_ok - ok")
    ).agg(
        expr(
            "sort_array(collect_list((started_at, visit_id, code)) FILTER (WHERE ok = 0)) AS failed"
        ),
        expr("max(started_at) FILTER (WHERE ok = 1) AS recovered_at"),
    )
    return streaks.filter("size(failed) > 0").selectExpr(
        "failed[0].visit_id AS first_visit_id",
        "run_id",
        "worker_id",
        "failed[0].started_at AS started_at",
        "bigint(size(failed)) AS visits",
        "failed.code AS codes",
        "recovered_at",
    )
