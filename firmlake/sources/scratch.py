"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.files import create_temp_folder


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="firmlake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as this process.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file://{_get_local_temp_folder().name}"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can be expired together."""
    return f"{get_shared_folder(spark)}/firmlake-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def create_staging_path(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is deleted when the application exits, and return an unused path inside it."""
    folder = new_scratch_path(spark, prefix)
    create_temp_folder(spark, folder)
    return f"{folder}/rows"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output path in the shared folder."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in a staging table so that it can be reused without recomputation.

    Unlike a cache, the table survives executor loss. It also supports column pruning and gives
    the optimizer accurate size statistics.
    """
    return stage_at(df, create_staging_path(df.sparkSession, prefix))


def stage_at(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint; faster than ``stage`` for narrow rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
