"""Tests for versioned tables, both postcode dictionary formats and the shared scratch folder."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from firmlake.concurrency import meanwhile
from firmlake.reading import read_table
from firmlake.sources.company_table import CompanyTable, conform_to_schema
from firmlake.sources.dictionary import (
    PostcodeDictionary,
    find_malformed_files,
    parse_file_entries,
    read_saved_files,
    write_saved_files,
)
from firmlake.sources.files import create_temp_folder
from firmlake.sources.scratch import get_shared_folder, stage
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import VersionedTable, publish
from tests.support import create_dataframe, collect_records, collect_sorted_tuples


def test_reads_latest_version_by_default(spark, tmp_path):
    path = f"{tmp_path}/with space"
    publish(spark.range(2), path)
    publish(read_table(spark, path).selectExpr("id + 10 AS id"), path)
    assert collect_sorted_tuples(read_table(spark, path)) == [(10,), (11,)]
    assert collect_sorted_tuples(VersionedTable(spark, path).read(0)) == [(0,), (1,)]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException, match="made to fail"):
        publish(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made to fail')) AS id"
            ),
            str(tmp_path),
        )
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [(0,), (1,)]


def test_ignores_versions_without_success_marker(spark, tmp_path):
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/v00000000-1")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [(0,)]


def test_company_table_rejects_plain_parquet_folder(spark, hostile):
    with pytest.raises(ValueError, match="plain Parquet"):
        CompanyTable(
            spark, f"{hostile}/company_store.parquet", seed=Snapshot(spark, hostile)
        ).read()


def test_conform_to_schema_matches_by_name_and_nulls_invalid_casts(spark):
    df = create_dataframe(
        spark,
        "TURNOVER string, extra int, company string, net_assets string",
        [("12", 1, "Acme", "many")],
    )
    (record,) = collect_records(conform_to_schema(df))
    assert {name: value for name, value in record.items() if value is not None} == {
        "company": "Acme",
        "turnover": 12,
    }


def test_reads_saved_dictionaries_from_multiline_json(spark, tmp_path):
    (tmp_path / "whole.json").write_text(json.dumps({"al2": ["3bj", "1aa"]}, indent=4))
    (tmp_path / "cut.json").write_text('{\n "al3": [')
    files_df = read_saved_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        parse_file_entries(files_df).select("pos", "code")
    ) == [(1, "al2-3bj"), (2, "al2-1aa")]
    assert [
        Path(file["file_id"]).name
        for file in collect_records(find_malformed_files(files_df))
    ] == ["cut.json"]
    assert (
        parse_file_entries(read_saved_files(spark, f"{tmp_path}/whole.json")).count()
        == 2
    )


def test_read_saved_files_raises_when_dictionary_is_missing(spark, tmp_path):
    (tmp_path / "v00000000-1").mkdir()
    with pytest.raises(FileNotFoundError):
        read_saved_files(spark, str(tmp_path))


def test_saved_files_are_plain_json_objects_of_bounded_size(spark, tmp_path):
    pairs_df = spark.range(1000).selectExpr(
        "if(id < 10, 'a1', concat('hot', id % 2)) AS outward", "string(id) AS inward"
    )
    write_saved_files(pairs_df, str(tmp_path), codes_per_file=200)
    files = [json.loads(file.read_text()) for file in tmp_path.glob("v*/area=*/part-*")]
    pairs_per_file = [
        [(outward, inward) for outward in file for inward in file[outward]]
        for file in files
    ]
    assert sorted(
        pair for file_pairs in pairs_per_file for pair in file_pairs
    ) == collect_sorted_tuples(pairs_df)
    assert max(map(len, pairs_per_file)) < 300
    assert collect_sorted_tuples(
        parse_file_entries(read_saved_files(spark, str(tmp_path))).select(
            "outward", "inward"
        )
    ) == collect_sorted_tuples(pairs_df)


def test_large_area_is_split_into_files_by_outward_code(spark, tmp_path):
    pairs_df = spark.range(1000).selectExpr(
        "concat('ab', id % 20) AS outward", "string(id) AS inward"
    )
    write_saved_files(pairs_df, str(tmp_path), codes_per_file=200)
    files = [
        json.loads(file.read_text()) for file in tmp_path.glob("v*/area=AB/part-*")
    ]
    assert [len(file) for file in files] == [4] * 5


def test_skewed_outward_code_is_chunked_on_write_and_reassembled_on_read(
    spark, tmp_path
):
    entries_df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 'a1', 'hot') AS outward", "string(id) AS inward", "id"
    )
    dictionary = PostcodeDictionary(spark, str(tmp_path))
    dictionary.write(entries_df, order=["id"])
    lines = [
        json.loads(line)
        for file in tmp_path.glob("v*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert max(len(line["inwards"]) for line in lines) < 1500
    assert dict(collect_sorted_tuples(dictionary.lists()))["hot"] == [
        str(number) for number in range(3000) if number % 10
    ]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))


def test_side_output_failure_propagates_to_job(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
