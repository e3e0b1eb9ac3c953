"""Test that every job succeeds on an empty snapshot."""

from concurrent.futures import ThreadPoolExecutor

from firmlake.catalog import JOBS
from firmlake.sources.snapshot import SCHEMAS
from tests.support import write_tables


def test_all_jobs_return_no_rows_for_empty_snapshot(spark, tmp_path):
    snapshot = write_tables(tmp_path, **{table: [] for table in SCHEMAS})
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda job: len(job(spark, snapshot).collect()), JOBS.values()
        )
        assert dict(zip(JOBS, counts, strict=True)) == dict.fromkeys(JOBS, 0)
