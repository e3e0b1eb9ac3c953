"""Size limit for the Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is already configured.

    The JVM and the Python worker each hold several off-heap copies of a batch. With Spark's default,
    batches of full documents use a few hundred megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
