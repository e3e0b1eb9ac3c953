"""Archive a table of pages as WARC files with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from firmlake.functions.basics import let
from firmlake.llm.text import null_to_empty
from firmlake.llm.warc import read_warc, write_warc
from firmlake.operators.joins import LookupTable
from firmlake.sources.files import get_total_bytes

# WARC extension headers that link a record back to its source table.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

# Base32 alphabets used by Spark and RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MAX_PARTITION_BYTES = 128 * 2**20


def _base32_sha1(payload: Column) -> Column:
    def encode(hex_digest: Column) -> Column:
        chunks = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(concat(*chunks), _SPARK_DIGITS, _RFC_DIGITS)

    return let(sha1(payload), encode)


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so revisits can reference their original and task retries reuse IDs."""
    digest = md5(concat_ws("/", page_id_col, lit(warc_date), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``), treating null HTML as empty.

    For duplicate payloads of at least ``min_revisit_bytes``, the highest ``page_id`` becomes the response record and
    the rest become revisit records. Duplicate rows each get a record, and pages with a null ID are always responses.
    Only digests are shuffled to find duplicates. Payloads are never truncated, extra columns are ignored,
    and empty input produces a directory with no archives.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages_df = pages_df.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    # Use SHA-256 as the deduplication key, since SHA-1 is vulnerable to collision attacks.
    pages_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = pages_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")

    is_revisit = col("page_id") != col("original")
    records_df = (
        LookupTable(duplicates, "originals")
        .join(pages_df, "content", "left")
        .select(
            _record_id("page_id", warc_date).alias("record_id"),
            when(is_revisit, _record_id("original", warc_date)).alias("refers_to"),
            lit(warc_date).alias("date"),
            make_valid_utf8("url").alias("target_uri"),
            lit("text/html; charset=utf-8").alias("mime_type"),
            create_map(
                lit(PAGE_FIELD),
                "page_id",
                lit(ORIGINAL_PAGE_FIELD),
                when(is_revisit, col("original")),
            )
            .cast("map<string,string>")
            .alias("headers"),
            "payload",
        )
    )
    write_warc(records_df, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Build an inventory of the ``archive_pages`` output, recomputing the digest of every stored payload.

    Return one row per page with ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    (a revisit's original page ID) and ``url``. Revisits report the original's length and digest from their headers.
    """
    bytes_per_core = (
        get_total_bytes(spark, path) // spark.sparkContext.defaultParallelism
    )
    columns = [
        "record_type",
        "target_uri",
        "payload_digest",
        "headers",
        "http_headers",
        "payload",
    ]
    is_page_record = col("record_type").isin("response", "revisit")
    records_df = read_warc(
        spark,
        path,
        columns,
        is_page_record,
        partitionBytes=min(bytes_per_core, _MAX_PARTITION_BYTES),
    )
    is_response = col("record_type") == "response"
    declared_bytes = col("http_headers")["content-length"].cast("bigint")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records_df.select(
        col("headers")[PAGE_FIELD.lower()].cast("bigint").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, _base32_sha1(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        col("headers")[ORIGINAL_PAGE_FIELD.lower()].cast("bigint").alias("refers_to"),
        col("target_uri").alias("url"),
    )
