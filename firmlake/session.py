"""SparkSession setup for the CLI. The jobs themselves accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session is created.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred generated classes, which the next load or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults, applied only if not already set by the cluster or spark-submit.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum split size. Parsing 512 KB of compressed pages already takes a second.
    "spark.sql.files.openCostInBytes": "512k",
}

# Compressed Parquet expands about 5x in a shuffle, so this input size yields a partition of roughly 300 MB.
_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 100_000


def build_session(
    app_name: str = "firmlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs; ``settings`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def estimate_shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Estimate a partition count so that each fits in memory, with at least one per core; AQE coalesces any excess."""
    return max(min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS), cores)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless it was configured at session startup."""
    sc = spark.sparkContext
    config_key = "spark.sql.shuffle.partitions"
    if not sc.getConf().contains(config_key):
        spark.conf.set(
            config_key, estimate_shuffle_partitions(input_bytes, sc.defaultParallelism)
        )
