"""Readers for a crawl's output tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmlake.schema import CELL_COLUMNS, COMPANY_SCHEMA
from firmlake.sources.files import glob

_READ_METADATA_DDL = (
    "sort_column string, sort_order string, fetched_at timestamp, loaded_at timestamp"
)
_CELL_COLUMNS_DDL = ", ".join(f"{name} string" for name in CELL_COLUMNS)

SCHEMAS = {
    "browse_pages": "page_id bigint, url string, fetched_at timestamp, http_status int, html string",
    "listing_pages": (
        f"page_id bigint, url string, visit_id bigint, read_no int, {_READ_METADATA_DDL}, http_status int, html string"
    ),
    "listing_rows": f"row_id bigint, visit_id bigint, code string, read_no int, row_no int, {_READ_METADATA_DDL}, {_CELL_COLUMNS_DDL}",
    "code_visits": (
        "visit_id bigint, run_id bigint, worker_id bigint, code string, started_at timestamp,"
        " http_status int, header_text string"
    ),
    "crawl_runs": "run_id bigint, run_kind string, started_at timestamp, ended_at timestamp",
    "leaf_urls": "url_id bigint, found_at timestamp, url string",
    "postcode_files": "file_id bigint, saved_at timestamp, body string",
    "legacy_records": "record_id bigint, exported_at timestamp, body string",
    "company_store": COMPANY_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """A folder with one Parquet file or folder per crawl table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the snapshot includes the table."""
        return bool(glob(self.spark, self.folder, f"{table}.parquet"))

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, bytes_per_batch: int) -> DataFrame:
        """Read the table as a file stream, with about ``bytes_per_batch`` bytes per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file source accepts a single file only through a glob pattern, hence the braces.
        return reader.parquet(self.path(f"{{{table}}}"))
