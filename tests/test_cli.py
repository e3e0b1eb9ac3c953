"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from firmlake.catalog import JOBS
from firmlake.cli import build_parser, main
from firmlake.reading import read_table
from firmlake.session import estimate_shuffle_partitions
from firmlake.sources.files import get_total_bytes
from tests.brute_force import pages as brute
from tests.brute_force.crawl import Crawl
from tests.support import assert_same_rows, read_table_records, collect_sorted_tuples


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_a_command_with_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name.replace("_", "-"), "--help"])
    assert "--snapshot" in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if f"- `{name.replace('_', '-')}`" not in readme
    ] == []


def test_load_uses_built_dictionary_and_table_path_from_env_var(
    spark, hostile, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATABASE_PATH", f"{tmp_path}/table")
    common_args = ["--snapshot", hostile, "--output", str(tmp_path)]
    main(["build-postcode-dictionary", *common_args, "--depth", "2"], spark)
    main(
        ["load-outward-codes", *common_args, "--dictionary", f"{tmp_path}/dictionary"],
        spark,
    )

    codes = {outward.upper() for outward in Crawl(hostile).dictionary(depth=2)}
    expected = brute.load(
        read_table_records(hostile, "company_store"),
        brute.listing_pages(hostile),
        codes,
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/table"), expected)


def test_load_defaults_to_all_codes_and_non_strict_mode():
    command = ["load-outward-codes", "--snapshot", "in", "--output", "out"]
    default_args, resume_args = (
        build_parser().parse_args(command + options)
        for options in ([], ["--marker", "SE14", "--strict"])
    )
    assert (
        default_args.marker,
        default_args.strict,
        resume_args.marker,
        resume_args.strict,
    ) == (None, False, "SE14", True)


def test_table_option_overrides_env_var(monkeypatch):
    monkeypatch.setenv("DATABASE_PATH", "from-environment")
    arguments = [
        "load-full-postcodes",
        "--snapshot",
        "in",
        "--output",
        "out",
        "--table",
        "given",
    ]
    assert build_parser().parse_args(arguments).table_path == "given"


def test_report_is_written_to_result_path(spark, hostile, tmp_path):
    main(
        [
            "overdue-accounts",
            "--snapshot",
            hostile,
            "--day",
            "2030-01-01",
            "--result",
            str(tmp_path),
        ],
        spark,
    )
    assert set(
        collect_sorted_tuples(read_table(spark, str(tmp_path)).select("overdue_share"))
    ) == {(1.0,)}


def test_shuffle_partitions_scale_with_snapshot_size(spark, hostile):
    size = get_total_bytes(spark, hostile)
    assert size == sum(file.stat().st_size for file in Path(hostile).glob("*/*"))
    assert [
        estimate_shuffle_partitions(size, cores=8) for size in (size, 2**40, 2**50)
    ] == [8, 16_384, 100_000]
