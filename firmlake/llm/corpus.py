"""Table reader and training mixture configuration shared by the corpus jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.mixing import Mixture, cyclic_weights


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and up to 2 copies per document."""
    return Mixture(docs, cyclic_weights([3, 1, 2]), total_share=1.5, max_copies=2)
