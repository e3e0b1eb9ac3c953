"""Test the WARC data source: round trips, third-party archives, pushdown and corruption. All records are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from firmlake.llm.archiving import archive_pages, read_archive_inventory
from firmlake.llm.jobs import archive_and_verify_pages
from firmlake.llm.warc import WarcReader, WarcWriter, read_warc
from firmlake.llm.warc_format import CorruptArchiveError, compress_record
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    run_reference_query,
    read_table_records,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(record_type: str, block: bytes, *header_lines: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *header_lines,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
EXTERNAL_WARC_RECORDS = [
    build_warc_record("warcinfo", b"software: made up", "Note: folded\r\n\tline"),
    build_warc_record(
        "response",
        b"HTTP/1.1 404 Gone\r\nContent-Type: Text/HTML; q\r\n\r\nWARC/1.0\r\n",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    build_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    build_warc_record("metadata", b"", "WARC-Target-URI: https://a.example/x"),
]


def read_without_spark(archive_dir, columns, filters=(), **options) -> list[tuple]:
    schema = StructType()
    for name in columns:
        schema.add(
            name,
            {"payload": "binary", "http_status": "integer"}.get(name, StringType()),
        )
    reader = WarcReader(schema, {"path": archive_dir.as_uri(), **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def expected_inventory(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("revisit", canonical_id)
            if canonical_id != page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *dedup_fields))
    return sorted(rows)


@pytest.mark.parametrize(
    "stored",
    [
        b"".join(EXTERNAL_WARC_RECORDS),
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS)),
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)),
    ],
    ids=len,
)
def test_reads_third_party_archives(tmp_path, stored):
    (tmp_path / "a.warc").write_bytes(stored)
    assert read_without_spark(
        tmp_path, ["record_type", "http_status", "mime_type", "payload"]
    ) == [
        ("warcinfo", None, None, b"software: made up"),
        ("response", 404, "text/html", b"WARC/1.0\r\n"),
        ("response", 200, None, b"abc"),
        ("metadata", None, None, b""),
    ]
    assert len(read_without_spark(tmp_path, ["record_type"])) == 4


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            source.In(("record_type",), ("warcinfo", "metadata")),
            ["warcinfo", "metadata"],
        ),
        (source.Not(source.EqualTo(("http_status",), 404)), ["response"]),
        (source.Not(source.In(("record_type",), ("response", None))), []),
        (source.StringStartsWith(("target_uri",), "https://a."), ["metadata"]),
        (source.Not(source.StringContains(("target_uri",), "b.example")), ["metadata"]),
        (source.IsNull(("http_status",)), ["warcinfo", "metadata"]),
        (source.LessThan(("content_length",), 1), ["metadata"]),
    ],
)
def test_pushed_predicates_follow_sql_semantics(tmp_path, condition, kinds):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    assert read_without_spark(tmp_path, ["record_type"], [condition]) == list(
        zip(kinds)
    )


def test_pruned_or_filtered_payloads_are_not_decompressed(tmp_path):
    # The middle of the first payload is corrupted on purpose.
    corrupt_record = bytearray(
        compress_record(
            {"WARC-Type": "resource"}, random.Random(1).randbytes(200_000), 6
        )
    )
    corrupt_record[100_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + compress_record({"WARC-Type": "metadata"}, b"fine", 6)
    )
    assert read_without_spark(tmp_path, ["record_type"]) == [
        ("resource",),
        ("metadata",),
    ]
    assert read_without_spark(
        tmp_path, ["payload"], [source.EqualTo(("record_type",), "metadata")]
    ) == [(b"fine",)]
    with pytest.raises(CorruptArchiveError):
        read_without_spark(tmp_path, ["payload"])


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, store):
    (tmp_path / "a.warc").write_bytes(
        store(EXTERNAL_WARC_RECORDS[0]) + store(EXTERNAL_WARC_RECORDS[1])[:-20]
    )
    with pytest.raises(CorruptArchiveError, match="a.warc"):
        read_without_spark(tmp_path, ["payload"])
    assert read_without_spark(tmp_path, ["payload"], skipDamaged="true") == [
        (b"software: made up",)
    ]


def test_packs_files_into_partitions_and_ignores_pending_files(tmp_path):
    for name, size in {
        "a.warc": 900,
        "b.warc": 400,
        "c.warc.gz": 500,
        "d.warc": 5000,
        "e.warc.gz.pending": 1,
    }.items():
        (tmp_path / name).write_bytes(b"\n" * size)
    partitions = WarcReader(
        StructType(), {"path": tmp_path.as_uri(), "partitionBytes": "1000"}
    ).partitions()
    assert [
        [path.rpartition("/")[2][0] for path in partition.value]
        for partition in partitions
    ] == [["d"], ["a"], ["c", "b"]]


def test_predicate_can_reference_unselected_columns(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    column_predicate = (col("record_type") == "response") & (col("http_status") < 400)
    for predicate in (
        "Record_Type = 'response' AND http_status < 400",
        column_predicate,
    ):
        filtered_df = read_warc(spark, str(tmp_path), ["payload"], predicate)
        assert collect_sorted_tuples(filtered_df) == [(b"abc",)] and not re.search(
            "= response|< 400", get_final_plan(filtered_df)
        )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), ["record_type"], "headers.note = 'folded line'")
    ) == [("warcinfo",)]


def test_aborted_write_deletes_only_its_own_files(tmp_path):
    (tmp_path / "earlier.warc").write_bytes(EXTERNAL_WARC_RECORDS[0])
    writer = WarcWriter({"path": tmp_path.as_uri()})
    batch = pa.record_batch({"target_uri": ["u"], "payload": [b"x"]})
    committed = writer.write(iter([batch]))
    pending = writer.write(iter([batch]))
    writer.commit([committed])
    writer.abort([committed, None, pending])
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.warc"]


def test_sample_data_round_trips(spark, data_root):
    pages = [
        tuple(row.values()) for row in read_table_records(data_root / "sf0.01", "pages")
    ]
    inventory_df = archive_and_verify_pages(spark, str(data_root / "sf0.01"))
    assert collect_sorted_tuples(inventory_df.drop("url")) == expected_inventory(pages)
    assert_same_rows(
        inventory_df,
        run_reference_query(data_root / "sf0.01", "archive_and_verify_pages"),
    )


def test_edge_case_pages_round_trip_with_predicate_pushdown(spark, tmp_path):
    large_html = "<p>é\x00\U0001f600</p>" * 200_000
    archive_dir = str(tmp_path / "with blank")
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "https://a.example/\r\nWARC-Type: forged", large_html),
        (4, "ü", large_html),
    ]
    pages += [
        (5, "u", "\r\n\r\nWARC/1.1\r\n"),
        (5, "u", "\r\n\r\nWARC/1.1\r\n"),
        (-6, "v", "x"),
        (7, "w", "x"),
    ]
    pages_df = with_clashing_columns(
        create_dataframe(spark, PAGE_SCHEMA, [*pages, (None, "n", "x")])
    )
    archive_pages(
        pages_df,
        archive_dir,
        min_revisit_bytes=1,
        captured_at=datetime(2024, 7, 1, tzinfo=UTC),
    )
    null_id_row, *inventory = collect_sorted_tuples(
        read_archive_inventory(spark, archive_dir).drop("url")
    )
    assert (
        inventory == expected_inventory(pages, min_bytes=1)
        and null_id_row[3] == "response"
    )

    responses_df = read_warc(
        spark, archive_dir, where="record_type = 'response' AND content_length > 1000"
    )
    assert not re.search("= response|> 1000", get_final_plan(responses_df))
    [(record_id, payload)] = collect_sorted_tuples(
        responses_df.select("record_id", "payload")
    )
    assert payload == large_html.encode()

    archive_df = read_warc(spark, archive_dir)
    revisits_df = archive_df.filter(archive_df.refers_to == record_id)
    assert collect_sorted_tuples(
        revisits_df.select("target_uri", "date", "payload")
    ) == [("https://a.example/%0D%0AWARC-Type: forged", "2024-07-01T00:00:00Z", b"")]
    assert archive_df.count() == len(pages) + 1
    assert archive_df.filter("refers_to IS NULL").union(revisits_df).count() == len(
        pages
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(create_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "archives"))
    assert read_archive_inventory(spark, str(tmp_path / "archives")).isEmpty()
