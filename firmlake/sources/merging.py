"""A merge-on-read table that micro-batches append to."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.sources.tables import VersionedTable

# Merges rows into one per key. The result must not depend on the order or number of partial merges.
Merge = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 32


class MergingTable:
    """A merge-on-read table made up of a compacted ``base`` and subsequent ``batches``, both under ``path``.

    Each micro-batch writes only its own rows, so its cost does not grow with the table. Writes are
    idempotent: the version number is derived from the batch ID, so a replayed batch writes nothing.
    Every ``compact_every`` batches, the table is compacted into a new base. Setting ``partition_by``
    enables partition pruning on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge,
        compact_every: int = COMPACT_EVERY,
        partition_by: str | None = None,
    ) -> None:
        self._base = VersionedTable(spark, f"{path}/base", schema)
        self._batches = VersionedTable(spark, f"{path}/batches", schema)
        self._merge = merge
        self._compact_every = compact_every
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any micro-batch has been committed."""
        return bool(self._base.versions() or self._batches.versions())

    def _write(self, table: VersionedTable, df: DataFrame, version: int) -> DataFrame:
        output_df = (
            df.hint("rebalance", self._partition_by) if self._partition_by else df
        )
        return table.write(output_df, version, self._partition_by)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge the rows within one micro-batch, append them to the table and read them back."""
        version = batch_id + 1
        if self._batches.versions(version):
            # The stream commits its state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            written_df = self._batches.read(version)
        else:
            written_df = self._write(self._batches, self._merge(batch_df), version)
        if version % self._compact_every == 0 and not self._base.versions(version):
            self._write(self._base, self.read(), version)
        return written_df

    def _folders(self) -> list[str]:
        base_folders = self._base.versions()
        base_version = max(base_folders, default=0)
        folders = [base_folders[base_version]] if base_folders else []
        return folders + [
            folder
            for version, folder in self._batches.versions().items()
            if version > base_version
        ]

    def _load(self, folders: list[str]) -> DataFrame:
        if self._partition_by and folders:
            # Spark's partition discovery supports only one root path at a time.
            return reduce(
                DataFrame.union, (self._batches.load([folder]) for folder in folders)
            )
        return self._batches.load(folders)

    def unmerged(self) -> DataFrame:
        """Read the base and subsequent batches without merging, so that callers can filter first."""
        return self._load(self._folders())

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch. A single base or batch was already merged on write."""
        folders = self._folders()
        df = self._load(folders)
        return df if len(folders) == 1 else self._merge(df)
