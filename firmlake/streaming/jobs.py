"""Structured Streaming jobs.

Each job processes the available input files and returns the current state of its output table. Rerunning
with the same ``out_dir`` resumes from the checkpoint and reads only new files. ``read_table`` can read the
same table at any time, including while the stream is running.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.company_table import CompanyTable, read_current_companies
from firmlake.sources.scratch import resolve_output_folder
from firmlake.streaming import companies, crawler
from firmlake.streaming.feed import Feed


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Extract and clean rows from incoming listing pages and upsert them into the company table.

    The table is shared with the batch loads, so either can build on what the other wrote.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    feed = Feed(spark, data_dir, output_dir)
    table = CompanyTable(spark, table_path or f"{output_dir}/companies", feed.snapshot)
    return companies.ingest_pages(feed, feed.stream("listing_pages"), table)


def stream_distinct_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each company in a listing exactly once, deduplicating repeated and redelivered rows."""
    return companies.append_distinct_companies(Feed(spark, data_dir, out_dir))


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report company status changes between observations, correcting the output for late-arriving rows."""
    return companies.track_status_changes(Feed(spark, data_dir, out_dir))


def stream_visit_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track visit progress from incoming log entries and rows, and report which listings are complete."""
    return crawler.track_visit_progress(Feed(spark, data_dir, out_dir))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly fetch metrics: total, failed and late page counts, and HTML size."""
    return crawler.track_fetch_health(Feed(spark, data_dir, out_dir))


def stream_worker_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_seconds: int = crawler.SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each worker's visits to show where it stopped and at which code it resumed."""
    return crawler.track_sessions(Feed(spark, data_dir, out_dir), gap_seconds)


def stream_new_postcodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Queue postcodes from discovered URLs that are missing from the company table."""
    feed = Feed(spark, data_dir, out_dir)
    return crawler.queue_postcodes(
        feed, read_current_companies(feed.snapshot, table_path)
    )
