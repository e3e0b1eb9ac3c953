"""Streaming jobs for company upserts, first sightings and status changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from firmlake.concurrency import meanwhile
from firmlake.functions.cells import has_value
from firmlake.functions.codes import requested_code
from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import deduplicate_by_id, keep_last
from firmlake.operators.windows import SplitWindow
from firmlake.plans.pages.collection import parse_pages_for_load
from firmlake.plans.pages.parsing import extract_company_rows
from firmlake.plans.records.formatting import (
    parse_and_validate_records,
    apply_requested_postcode,
)
from firmlake.sources.company_table import STREAM_ORDER, CompanyTable
from firmlake.streaming.feed import (
    Feed,
    StreamTable,
    distinct_rows,
    deduplicate_stream,
    held,
    unchanged,
)

# Number of hash buckets for partitioning sightings by registration number. Must not change for an existing table.
SIGHTING_BUCKETS = 64


def _deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    key_columns = ("reg_no", "fetched_at", "row_id", "status", "bucket")
    return sightings.groupBy(*key_columns).agg(expr("min(batch_id) AS batch_id"))


REJECTED_PAGES = StreamTable(
    "rejected_pages",
    "page_id bigint, url string, visit_id bigint, reason string, html string",
    lambda df: deduplicate_by_id(df, "page_id"),
)
CELL_FAULTS = StreamTable(
    "cell_faults",
    "page_id bigint, row_no int, column_name string, cell string, reason string",
    distinct_rows,
)
COMPANIES_SEEN = StreamTable("companies_seen", "code string, company string", unchanged)
SIGHTINGS = StreamTable(
    "sightings",
    "reg_no string, fetched_at timestamp, row_id bigint, status string, batch_id bigint, bucket int",
    _deduplicate_sightings,
    view=lambda df: df.drop("batch_id", "bucket"),
    partition_by="bucket",
)
STATUS_CHANGES = StreamTable(
    "status_changes",
    "row_id bigint, reg_no string, old_status string, new_status string, changed_at timestamp, batch_id bigint",
    lambda df: keep_last(df, ["row_id"], ["batch_id"]),
    view=lambda df: df.filter("old_status != new_status").drop("batch_id"),
)
TABLES = (REJECTED_PAGES, CELL_FAULTS, COMPANIES_SEEN, SIGHTINGS, STATUS_CHANGES)


def _extract_page_records(parsed_df: DataFrame) -> DataFrame:
    code = requested_code("url").alias("code")
    listings_df = parsed_df.filter("company_count > 0").select(
        "fetched_at", "page_id", code, "grid"
    )
    validated_df = parse_and_validate_records(
        extract_company_rows(listings_df), keep=["code", *STREAM_ORDER]
    )
    return apply_requested_postcode(validated_df).drop("cells", "code")


def ingest_pages(
    feed: Feed, pages_df: DataFrame, company_table: CompanyTable
) -> DataFrame:
    """Upsert companies from the ``pages_df`` stream into ``company_table`` and return its contents.

    Pages are processed independently. Invalid pages go to ``rejected_pages`` and invalid cells to ``cell_faults``.
    """
    if company_table.is_streamed() and not feed.has_started():
        raise FileNotFoundError(
            "A stream has written to this company table; resume it from its own checkpoint"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(parse_pages_for_load(batch_df)) as parsed_df, held(
            _extract_page_records(parsed_df)
        ) as records_df:
            company_table.add_streamed(
                records_df.filter("company IS NOT NULL"), batch_id
            )
            rejected_df = parsed_df.filter("reason IS NOT NULL").select(
                "page_id", "url", "visit_id", "reason", "html"
            )
            with meanwhile(
                feed.spark, lambda: feed.sink(REJECTED_PAGES).add(rejected_df, batch_id)
            ):
                feed.sink(CELL_FAULTS).add(
                    records_df.selectExpr("page_id", "row_no", "inline(faults)"),
                    batch_id,
                )

    feed.run(pages_df, process_batch)
    return company_table.read()


def append_distinct_companies(feed: Feed) -> DataFrame:
    """Append each distinct (code, company) pair to ``companies_seen`` when it first arrives."""
    listings_df = feed.stream("listing_rows").filter(has_value("company"))
    feed.run(
        deduplicate_stream(listings_df.selectExpr("upper(code) AS code", "company")),
        feed.sink(COMPANIES_SEEN).add,
    )
    return feed.read(COMPANIES_SEEN)


def _read_company_histories(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return all sightings of the companies in ``batch_df``, scanning only their buckets."""
    buckets = [row.bucket for row in batch_df.select("bucket").distinct().collect()]
    pruned_df = history_df.filter(col("bucket").isin(buckets))
    return _deduplicate_sightings(
        join_lookup(
            pruned_df, batch_df.select("reg_no").distinct(), "reg_no", "left_semi"
        )
    )


def _recompute_transitions(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute the old and new status for each sighting affected by this micro-batch.

    A new sighting affects its own transition and the next one in event time. The next one is emitted
    even if it is no longer a status change, which retracts any change previously reported for it.
    """
    return (
        SplitWindow(history_df, ["reg_no"], ["fetched_at", "row_id"])
        .annotate(history_df, previous=["status", "batch_id"])
        .filter(
            f"if(batch_id = {batch_id}, status != previous_status, previous_batch_id = {batch_id})"
        )
        .selectExpr(
            "row_id",
            "reg_no",
            "previous_status AS old_status",
            "status AS new_status",
            "fetched_at AS changed_at",
            f"bigint({batch_id}) AS batch_id",
        )
    )


def track_status_changes(feed: Feed) -> DataFrame:
    """Maintain ``status_changes``: sightings whose status differs from the company's previous sighting.

    A late row can fall between any two sightings, so the full history is retained. It is stored in the
    ``sightings`` table because a frequently listed company would overflow per-key streaming state.
    """
    sightings_sink = feed.sink(SIGHTINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sightings_df = sightings_sink.add(
            batch_df.selectExpr("*", f"bigint({batch_id}) AS batch_id"), batch_id
        )
        with held(
            _read_company_histories(new_sightings_df, sightings_sink.unmerged())
        ) as history_df:
            feed.sink(STATUS_CHANGES).add(
                _recompute_transitions(history_df, batch_id), batch_id
            )

    listings_df = feed.stream("listing_rows").filter(
        has_value("reg_no") & has_value("status")
    )
    bucket = f"int(pmod(xxhash64(reg_no), {SIGHTING_BUCKETS})) AS bucket"
    feed.run(
        listings_df.selectExpr("reg_no", "fetched_at", "row_id", "status", bucket),
        process_batch,
    )
    return feed.read(STATUS_CHANGES)
