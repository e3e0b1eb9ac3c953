"""Versioned tables, where each write creates a new version alongside the previous ones.

A table is a folder of subfolders named ``v<number>-<attempt>``. A version is committed once Spark
writes its ``_SUCCESS`` marker, so partial writes are never read and the previous version stays
readable throughout. Nothing is overwritten or deleted. A table supports only one writer
at a time.
"""

import logging
import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.sources.files import glob

log = logging.getLogger(__name__)

_SUCCESS_MARKER_PATTERN = re.compile(r"(?P<folder>.*/v(?P<number>\d+)-\d+)/_SUCCESS")


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``path``. If ``schema`` is omitted, Spark infers it from the files."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def versions(self, number: int | None = None) -> dict[int, str]:
        """Map each committed version number to its folder, optionally filtering to version ``number``."""
        pattern = "v*/_SUCCESS" if number is None else f"v{number:08d}-*/_SUCCESS"
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch, glob(self.spark, self.path, pattern)
        )
        return {int(match["number"]): match["folder"] for match in matches if match}

    def read(self, number: int | None = None) -> DataFrame:
        """Read a committed version (the latest by default)."""
        versions = self.versions(number)
        if not versions:
            raise FileNotFoundError(
                f"No such finished version of a table at {self.path}"
            )
        return self.load([versions[max(versions)]])

    def load(self, folders: list[str]) -> DataFrame:
        """Load the given version folders into a single DataFrame."""
        return self.spark.read.load(
            folders, format=self.file_format, schema=self.schema, **self.options
        )

    def write(
        self, df: DataFrame, number: int | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as version ``number`` (the next version by default) and read it back."""
        if number is None:
            number = max(self.versions(), default=-1) + 1
        folder = f"{self.path}/v{number:08d}-{time.time_ns()}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            folder, format=self.file_format, partitionBy=partition_by, **self.options
        )
        log.info("Wrote %s", folder)
        return self.spark.read.load(
            folder,
            format=self.file_format,
            schema=self.schema or df.schema,
            **self.options,
        )


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the current version of the Parquet table at ``path`` and read it back."""
    return VersionedTable(df.sparkSession, path).write(df, partition_by=partition_by)


def publish_compacted(df: DataFrame, path: str) -> None:
    """Rebalance and publish ``df``, so that a heavily filtered scan does not produce one small file per split."""
    publish(df.hint("rebalance"), path)
