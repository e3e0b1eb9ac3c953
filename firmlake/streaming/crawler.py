"""Streaming jobs that monitor crawler activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    timestamp_seconds,
    unix_micros,
    upper,
)

from firmlake.concurrency import meanwhile
from firmlake.functions.basics import MICROS_PER_SECOND, time_bucket
from firmlake.functions.codes import compose_code
from firmlake.functions.fetches import has_page_content
from firmlake.operators.joins import join_lookup
from firmlake.plans.crawl.urls import with_url_codes
from firmlake.plans.visits.log import parse_visit_log
from firmlake.sources.scratch import stage
from firmlake.streaming.feed import (
    Feed,
    StreamTable,
    distinct_rows,
    deduplicate_stream,
    make_sum_merge,
)

SECONDS_PER_HOUR = 3600

# A page is late if it arrives more than this long after it was fetched.
LATE_AFTER_SECONDS = 3600

# A worker's session ends when the gap between visits exceeds this timeout.
SESSION_GAP_SECONDS = 1800

_VISIT_STRUCT = "struct<started_at timestamp, visit_id bigint, code string>"


def _merge_session_group(stretches: DataFrame, group_column: str) -> DataFrame:
    """Aggregate each worker's partial sessions into one row per ``group_column`` value."""
    merged_df = stretches.groupBy("worker_id", "gap_seconds", group_column).agg(
        expr("min(first_visit) AS first_visit"),
        expr("max(last_visit) AS last_visit"),
        expr("sum(visits) AS visits"),
        expr("sum(failed_visits) AS failed_visits"),
    )
    return merged_df.drop(group_column)


def merge_sessions(stretches: DataFrame) -> DataFrame:
    """Merge each worker's partial sessions (``stretches``) that are at most ``gap_seconds`` apart.

    Partial sessions starting in the same gap-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, regardless of the worker's visit volume.
    """
    gap = col("gap_seconds")
    bucketed_df = _merge_session_group(
        stretches.withColumn("slot", time_bucket("first_visit.started_at", gap)), "slot"
    )
    worker_window = Window.partitionBy("worker_id").orderBy("first_visit.started_at")
    previous_end = F.max("last_visit.started_at").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_visit.started_at") - unix_micros(previous_end)
    flagged_df = bucketed_df.withColumn(
        "is_break", idle_micros > gap * MICROS_PER_SECOND
    )
    return _merge_session_group(
        flagged_df.withColumn("session", count_if("is_break").over(worker_window)),
        "session",
    )


def _merge_discovered_postcodes(findings: DataFrame) -> DataFrame:
    return findings.groupBy("postcode").agg(
        expr("min(first_found_at) AS first_found_at"),
        expr("sum(sightings) AS sightings"),
    )


PROGRESS = StreamTable(
    "progress",
    "visit_id bigint, log_lines bigint, advertised bigint, reads bigint, collected bigint",
    make_sum_merge("visit_id", "log_lines", "advertised", "reads", "collected"),
    view=lambda df: df.selectExpr(
        "visit_id",
        "log_lines > 0 AS logged",
        "advertised",
        "reads",
        "collected",
        "advertised <=> collected AS complete",
    ),
)
HOURS = StreamTable(
    "hours",
    "hour_start timestamp, pages bigint, failed_pages bigint, late_pages bigint, html_chars bigint",
    make_sum_merge("hour_start", "pages", "failed_pages", "late_pages", "html_chars"),
    view=lambda df: df.selectExpr("*", "failed_pages / pages AS failure_rate"),
)
SESSIONS = StreamTable(
    "sessions",
    f"worker_id bigint, gap_seconds bigint, first_visit {_VISIT_STRUCT}, last_visit {_VISIT_STRUCT},"
    " visits bigint, failed_visits bigint",
    merge_sessions,
    view=lambda df: df.selectExpr(
        "worker_id",
        "first_visit.started_at AS session_start",
        "last_visit.started_at AS session_end",
        "first_visit.code AS first_code",
        "last_visit.code AS last_code",
        "visits",
        "failed_visits",
    ),
)
QUEUE = StreamTable(
    "queue",
    "postcode string, first_found_at timestamp, sightings bigint",
    _merge_discovered_postcodes,
)
MALFORMED_URLS = StreamTable(
    "malformed_urls", "url_id bigint, found_at timestamp, url string", distinct_rows
)
TABLES = (PROGRESS, HOURS, SESSIONS, QUEUE, MALFORMED_URLS)


def track_visit_progress(feed: Feed) -> DataFrame:
    """Maintain ``progress``: per visit, the company count advertised in the log and the count collected so far.

    Both inputs are unioned into a stream of visit events, and each distinct event is counted on first arrival.
    Unlike a stream-stream join, this needs no bound on the delay between the two inputs.
    """
    listing_events_df = feed.stream("listing_rows").selectExpr(
        "visit_id",
        "stack(2, 'read', string(read_no), 'company', company) AS (kind, value)",
    )
    log_events_df = parse_visit_log(feed.stream("code_visits")).selectExpr(
        "visit_id", "'log'", "string(advertised)"
    )
    increments_df = deduplicate_stream(
        listing_events_df.union(log_events_df)
    ).selectExpr(
        "visit_id",
        "int(kind = 'log') AS log_lines",
        "if(kind = 'log', try_cast(value AS bigint), NULL) AS advertised",
        "int(kind = 'read') AS reads",
        "int(kind = 'company') AS collected",
    )
    feed.run(increments_df, feed.sink(PROGRESS).add)
    return feed.read(PROGRESS)


def track_fetch_health(feed: Feed) -> DataFrame:
    """Maintain ``hours``: total, failed and late page counts and HTML size per UTC fetch hour."""
    delay_micros = unix_micros("loaded_at") - unix_micros("fetched_at")
    pages_df = feed.stream("listing_pages").select(
        "page_id",
        timestamp_seconds(
            time_bucket("fetched_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        (~has_page_content()).cast("int").alias("failed_pages"),
        (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND)
        .cast("int")
        .alias("late_pages"),
        expr("coalesce(length(html), 0) AS html_chars"),
    )
    feed.run(
        deduplicate_stream(pages_df).selectExpr("*", "1 AS pages"), feed.sink(HOURS).add
    )
    return feed.read(HOURS)


def track_sessions(feed: Feed, gap_seconds: int) -> DataFrame:
    """Maintain ``sessions`` by sessionizing each worker's visits. A late visit may merge two sessions."""
    visits_df = parse_visit_log(feed.stream("code_visits")).selectExpr(
        "worker_id",
        f"{gap_seconds}L AS gap_seconds",
        "(started_at, visit_id, code) AS first_visit",
        "(started_at, visit_id, code) AS last_visit",
        "1 AS visits",
        "int(NOT succeeded) AS failed_visits",
    )
    feed.run(visits_df, feed.sink(SESSIONS).add)
    return feed.read(SESSIONS)


def queue_postcodes(feed: Feed, companies_df: DataFrame) -> DataFrame:
    """Maintain ``queue``: discovered postcodes not in ``companies_df``. Invalid codes go to ``malformed_urls``."""
    existing_df = stage(companies_df.select("postcode").distinct(), "stored-postcodes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        discovered_df = batch_df.filter("reason IS NULL").select(
            upper(compose_code("outward", "inward")).alias("postcode"),
            expr("found_at AS first_found_at"),
            expr("1 AS sightings"),
        )
        malformed_df = batch_df.filter("reason = 'bad_code'").select(
            "url_id", "found_at", "url"
        )
        with meanwhile(
            feed.spark, lambda: feed.sink(MALFORMED_URLS).add(malformed_df, batch_id)
        ):
            feed.sink(QUEUE).add(
                join_lookup(
                    _merge_discovered_postcodes(discovered_df),
                    existing_df,
                    "postcode",
                    "left_anti",
                ),
                batch_id,
            )

    feed.run(with_url_codes(feed.stream("leaf_urls")), process_batch)
    return feed.read(QUEUE)
