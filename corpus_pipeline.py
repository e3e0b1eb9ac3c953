"""Pipeline that turns raw documents into training batches: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.corpus import read, build_training_mixture
from firmlake.llm.language import LanguageIdentifier
from firmlake.llm.packing import LengthBuckets
from firmlake.llm.quality import QualityRules
from firmlake.llm.simhash import drop_near_duplicates
from firmlake.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return QualityRules(docs).kept_documents()


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return build_training_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to positions in training batches."""
    return LengthBuckets(docs).placements()


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
