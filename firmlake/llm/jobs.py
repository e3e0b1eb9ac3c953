"""Corpus jobs with production settings, run on a directory of ``documents``, ``embeddings`` and ``pages`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from firmlake.llm.archiving import archive_pages, read_archive_inventory
from firmlake.llm.boilerplate import extract_main_text
from firmlake.llm.corpus import read, build_training_mixture
from firmlake.llm.language import LanguageIdentifier
from firmlake.llm.licences import LicenceScanner
from firmlake.llm.neighbours import PermutationIndex
from firmlake.llm.packing import LengthBuckets
from firmlake.llm.quality import QualityRules
from firmlake.llm.sharding import shuffle_into_shards
from firmlake.llm.simhash import near_duplicate_groups
from firmlake.llm.text import null_to_empty
from firmlake.sources.scratch import resolve_output_folder

# Size of the length prefix stored before each record's text.
RECORD_HEADER_BYTES = 8


def nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Run maximum inner product search on all embeddings, using ids divisible by ``query_every`` as queries."""
    vectors = read(spark, data_dir, "embeddings")
    return PermutationIndex(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), count
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return build_training_mixture(read(spark, data_dir, "documents")).allocation()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; a quarter are ``held_out`` from training to evaluate accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archive_and_verify_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``archives``, with duplicates as revisit records, and read back the inventory."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    archive_pages(read(spark, data_dir, "pages"), archive_dir)
    return read_archive_inventory(spark, archive_dir)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle documents into shards of equal row counts and return each document's position, size and checksum."""
    sharded = shuffle_into_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"), shards
    )
    return sharded.select(
        "doc_id",
        (
            octet_length(null_to_empty("text")).cast("bigint") + RECORD_HEADER_BYTES
        ).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds for its language and source."""
    return QualityRules(read(spark, data_dir, "documents")).verdicts()


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in every document."""
    docs = read(spark, data_dir, "documents")
    return LicenceScanner.fit(docs).scan(docs)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's words into length-bucketed batches."""
    return LengthBuckets(read(spark, data_dir, "documents")).placements()


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, without its site's template."""
    return extract_main_text(read(spark, data_dir, "pages"))
