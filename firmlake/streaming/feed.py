"""Run streaming queries over a snapshot's tables, with the checkpoint stored alongside the output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from firmlake.sources.files import glob
from firmlake.sources.merging import Merge, MergingTable
from firmlake.sources.scratch import resolve_output_folder
from firmlake.sources.snapshot import Snapshot

# Session config keys. The first limits micro-batch size so that a backlog is processed in restartable
# steps. The second sets a trigger interval, such as "1 minute", and makes the stream run until stopped.
BATCH_BYTES_SETTING = "spark.firmlake.stream.bytesPerBatch"
INTERVAL_SETTING = "spark.firmlake.stream.interval"

DEFAULT_BATCH_BYTES = 256 * 2**30

# Keys are never evicted from state, so store it on disk in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the default view and as the merge function for already unique rows."""
    return rows


@dataclass(frozen=True)
class StreamTable:
    """A streaming output table definition: how partial results are stored and merged, and the ``view`` for readers."""

    name: str
    schema: str
    merge: Merge
    view: Callable[[DataFrame], DataFrame] = unchanged
    partition_by: str | None = None

    def at(self, spark: SparkSession, path: str) -> MergingTable:
        """Open the table of partial results at ``path``."""
        return MergingTable(
            spark, path, self.schema, self.merge, partition_by=self.partition_by
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.view(self.at(spark, path).read())


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Feed:
    """The sources and sinks of one streaming job. Rerunning with the same ``out_dir`` resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None) -> None:
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self._out = resolve_output_folder(spark, out_dir)
        if not self.has_started() and glob(spark, self._out, "*/batches"):
            # Batch IDs would restart from 0, so new batches would be mistaken for replays.
            raise FileNotFoundError(
                f"{self._out} holds a stream's tables but not its checkpoint"
            )

    def stream(self, table: str) -> DataFrame:
        """Read a snapshot table as a file stream."""
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        return self.snapshot.stream(table, int(batch_bytes))

    def has_started(self) -> bool:
        """Return whether there is a checkpoint to resume from."""
        return bool(glob(self.spark, self._out, "checkpoint/metadata"))

    def sink(self, table: StreamTable) -> MergingTable:
        """Open one of this job's output tables for writing."""
        return table.at(self.spark, f"{self._out}/{table.name}")

    def read(self, table: StreamTable) -> DataFrame:
        """Read one of this job's output tables with its view applied."""
        return table.view(self.sink(table).read())

    def run(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Run the stream until it terminates, calling ``process_batch`` with each micro-batch and its ID."""
        interval = self.spark.conf.get(INTERVAL_SETTING, None)
        writer = rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._out}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_config_defaults(self.spark, _ROCKSDB_STATE_CONFIG):
            query = writer.foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for multiple writes and unpersist on exit. Partitions are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. The state holds the timestamps of the first and last micro-batch
    containing the row, and the row is new while the two are equal.
    """
    flagged_df = (
        rows.withColumn("batch_time", current_timestamp())
        .groupBy(*rows.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def make_sum_merge(key: str, *measures: str) -> Merge:
    """Build a merge function that sums ``measures`` by ``key``."""
    return lambda rows: rows.groupBy(key).agg(
        *(expr(f"sum({name}) AS {name}") for name in measures)
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows. Used as the merge function for tables keyed on all columns."""
    return rows.distinct()
