"""Use fault injection to check that retrying partially completed tasks does not change results."""

from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from firmlake.llm.archiving import archive_pages, read_archive_inventory
from firmlake.llm.boilerplate import extract_main_text
from firmlake.llm.corpus import read, build_training_mixture
from firmlake.llm.language import LanguageIdentifier
from firmlake.llm.licences import LicenceScanner
from firmlake.llm.neighbours import PermutationIndex
from firmlake.llm.packing import LengthBuckets
from firmlake.llm.quality import QualityRules
from firmlake.llm.sharding import shuffle_into_shards
from firmlake.llm.simhash import drop_near_duplicates
from firmlake.session import build_session
from firmlake.sources.scratch import new_scratch_path, stage
from tests.support import collect_sorted_tuples


def archive_and_list(pages: DataFrame) -> DataFrame:
    archive_dir = new_scratch_path(pages.sparkSession, "archives")
    archive_pages(pages, archive_dir)
    return read_archive_inventory(pages.sparkSession, archive_dir)


OPERATORS = {
    "neighbours": (
        "embeddings",
        lambda vectors: PermutationIndex(vectors).search(vectors, 5),
    ),
    "mixing": ("documents", lambda docs: build_training_mixture(docs).documents()),
    "language": ("documents", lambda docs: LanguageIdentifier.fit(docs).predict(docs)),
    "simhash": ("documents", drop_near_duplicates),
    "archives": ("pages", archive_and_list),
    "sharding": ("documents", lambda docs: shuffle_into_shards(docs, 7)),
    "quality": ("documents", lambda docs: QualityRules(docs).kept_documents()),
    "licences": (
        "documents",
        lambda docs: LicenceScanner.fit(docs).scan(docs).drop("findings"),
    ),
    "packing": ("documents", lambda docs: LengthBuckets(docs).placements()),
    "extraction": ("pages", extract_main_text),
}


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("staged failure")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_both_ways(name: str, data_dir: str) -> tuple[list[tuple], list[tuple], int]:
    """Return an operator's baseline output, its output with injected failures, and the failed task count."""
    spark = build_session(
        settings={
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    table_name, operator = OPERATORS[name]
    df = stage(read(spark, data_dir, table_name).repartition(3), table_name)
    spark.sparkContext.setJobGroup(name, name)
    baseline = collect_sorted_tuples(operator(df))
    retried = collect_sorted_tuples(operator(inject_first_attempt_failure(df)))
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return (
        baseline,
        retried,
        sum(
            stage_info.numFailedTasks
            for stage_info in map(tracker.getStageInfo, stage_ids)
            if stage_info
        ),
    )


@pytest.fixture(scope="module")
def other_process() -> Iterator[ProcessPoolExecutor]:
    """Provide a subprocess, since the shared session never retries tasks and a process allows only one SparkContext."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(other_process, data_root, name):
    baseline, retried, num_failures = other_process.submit(
        run_both_ways, name, str(data_root / "sf0.001")
    ).result()
    assert num_failures and baseline and retried == baseline
