"""The company table, keyed by company and maintained by the load jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from firmlake.operators.merge import upsert
from firmlake.operators.ranking import keep_first
from firmlake.schema import COMPANY_SCHEMA
from firmlake.sources.files import glob
from firmlake.sources.merging import MergingTable
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import VersionedTable

# Ordering columns stored with each streamed record so that a late page cannot overwrite a newer record.
STREAM_ORDER = ("fetched_at", "page_id", "row_no")
_STREAM_COLUMNS = "fetched_at timestamp, page_id bigint, row_no int, table_version int"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate the company columns' presence and types, then select them in schema order, followed by ``keep``."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, declared {field.dataType.simpleString()}"
        for field in COMPANY_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*COMPANY_SCHEMA.names, *keep)


def conform_to_schema(df: DataFrame, schema: StructType = COMPANY_SCHEMA) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name; missing columns and failed casts become null."""
    source_columns = {name.lower(): name for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({source_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def create_empty_companies(spark: SparkSession) -> DataFrame:
    """Create a company DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).limit(0))


def read_stored_companies(snapshot: Snapshot) -> DataFrame:
    """Read the snapshot's company table and validate its schema; return an empty DataFrame if it is missing."""
    if not snapshot.has("company_store"):
        return create_empty_companies(snapshot.spark)
    return check_schema(snapshot.spark.read.parquet(snapshot.path("company_store")))


def _get_latest_stream_records(records: DataFrame) -> DataFrame:
    """Return the latest record per company, keeping the first delivery if it was delivered more than once."""
    return keep_first(records, ["company"], [*map(desc, STREAM_ORDER), "table_version"])


class CompanyTable:
    """The company table at ``path``, written by batch loads and a single stream, one writer at a time.

    The table is initialized from the read-only ``seed`` snapshot, or starts empty if that has no company table.
    A batch load writes a full new version. The stream only appends records under ``stream``, tagged with the current
    table version. Records tagged with the latest version are merged on read, so the next batch load includes them.

    ``origin`` maps additional lineage columns to the default SQL expression to use when the column is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: Snapshot | None = None,
        origin: Mapping[str, str] | None = None,
    ) -> None:
        self._table = VersionedTable(spark, str(path))
        self._seed, self._origin = seed, origin or {}
        streamed_schema = StructType(
            [*COMPANY_SCHEMA, *StructType.fromDDL(_STREAM_COLUMNS)]
        )
        self._streamed = MergingTable(
            spark, f"{path}/stream", streamed_schema, _get_latest_stream_records
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._table.versions())

    def version(self) -> int:
        """Return the latest version number, first initializing the table from its seed if needed."""
        if not self.exists():
            self.write(self._seeded())
        return max(self._table.versions())

    def written_version(self) -> int:
        """Return ``version()``, or -1 while reads fall back to the seed, to avoid copying the seed."""
        return self.version() if self._unwritten_seed() is None else -1

    def is_streamed(self) -> bool:
        """Return whether a stream has ever written to the table."""
        return self._streamed.exists()

    def read(self) -> DataFrame:
        """Read the current table, with one row per company."""
        if (seed := self._unwritten_seed()) is not None:
            return self._shaped(seed)
        version = self.version()
        base_df = self._shaped(self._table.read(version))
        is_current = col("table_version") == version
        # ``first`` stops at the first split with a matching record, whereas ``isEmpty`` starts scanning all splits.
        if (
            not self.is_streamed()
            or self._streamed.unmerged()
            .select("table_version")
            .filter(is_current)
            .first()
            is None
        ):
            return base_df
        updates_df = (
            self._streamed.read()
            .filter(is_current)
            .withColumn("loaded_by", lit("stream"))
        )
        return upsert(base_df, self._shaped(updates_df), "company")

    def write(self, companies: DataFrame) -> DataFrame:
        """Atomically replace the table's contents and read them back."""
        return self._table.write(self._shaped(companies))

    def add_streamed(self, records: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch without rewriting the table. ``records`` must have the ``STREAM_ORDER`` columns.

        A streamed record overrides any batch-loaded row, but never a newer streamed record.
        """
        version = lit(self.version()).alias("table_version")
        self._streamed.add(
            records.select(*COMPANY_SCHEMA.names, *STREAM_ORDER, version), batch_id
        )

    def _unwritten_seed(self) -> DataFrame | None:
        return (
            self._seeded()
            if self._seed and not self.exists() and self._seed.has("company_store")
            else None
        )

    def _seeded(self) -> DataFrame:
        path = self._table.path
        if glob(self._table.spark, path, "*.parquet"):
            raise ValueError(
                f"{path} holds plain Parquet files; give them as the snapshot's company_store"
            )
        if self._seed is None:
            raise FileNotFoundError(f"No company table at {path}")
        return read_stored_companies(self._seed)

    def _shaped(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: expr(default)
            for name, default in self._origin.items()
            if name not in df.columns
        }
        return check_schema(df.withColumns(missing_columns), keep=list(self._origin))


def read_current_companies(snapshot: Snapshot, table_path: str | None) -> DataFrame:
    """Read companies for reporting from ``table_path`` if given, otherwise from the snapshot."""
    return (
        CompanyTable(snapshot.spark, table_path).read()
        if table_path
        else snapshot.read("company_store")
    )
