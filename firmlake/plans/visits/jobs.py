"""Jobs over the visit log and the listing rows collected by each visit."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.directory import MAX_READS
from firmlake.plans.visits import coverage, log, reads
from firmlake.sources.snapshot import Snapshot


def first_seen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows across each visit's reads, keeping the first per company cell, and number them."""
    return reads.number_distinct_visit_rows(
        Snapshot(spark, data_dir).read("listing_rows")
    )


def visit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the collected and advertised company counts of every logged visit."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.coverage_by_visit(
        snapshot.read("code_visits"), snapshot.read("listing_rows")
    )


def reads_until_complete(
    spark: SparkSession, data_dir: str, max_reads: int = MAX_READS
) -> DataFrame:
    """Compute each visit's cumulative company count per read, until it completes or meets another stop condition."""
    snapshot = Snapshot(spark, data_dir)
    return reads.growth_by_read(
        snapshot.read("code_visits"), snapshot.read("listing_rows"), max_reads
    )


def sort_order_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number of new companies per read for each sort column and direction."""
    return reads.yield_by_sort_order(Snapshot(spark, data_dir).read("listing_rows"))


def greedy_sort_plan(
    spark: SparkSession, data_dir: str, max_reads: int = MAX_READS
) -> DataFrame:
    """Greedily select a sequence of sort orders from past visits to minimize the reads needed per listing."""
    return reads.plan_sort_orders(
        Snapshot(spark, data_dir).read("listing_rows"), steps=max_reads - 1
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: visits, failures, advertised and collected companies, and the last code visited."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.coverage_by_run(
        snapshot.read("crawl_runs"),
        snapshot.read("code_visits"),
        snapshot.read("listing_rows"),
    )


def outward_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each outward code's advertised company count against the total of its visited postcodes."""
    return log.reconcile_outward_counts(Snapshot(spark, data_dir).read("code_visits"))


def failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per run and worker, and the codes that failed to load in each."""
    return log.find_failure_streaks(Snapshot(spark, data_dir).read("code_visits"))
