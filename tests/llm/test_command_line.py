"""Tests for the corpus jobs CLI."""

from firmlake.cli import main
from firmlake.llm.__main__ import PARSER
from firmlake.reading import read_table
from tests.support import collect_sorted_tuples


def test_runs_job_with_cli_options(spark, data_root, tmp_path):
    snapshot = str(data_root / "sf0.001")
    main(
        [
            "shard-documents",
            "--snapshot",
            snapshot,
            "--shards",
            "2",
            "--result",
            str(tmp_path),
        ],
        spark,
        PARSER,
    )
    assert collect_sorted_tuples(
        read_table(spark, tmp_path).groupBy("shard").count()
    ) == [(0, 100), (1, 100)]
