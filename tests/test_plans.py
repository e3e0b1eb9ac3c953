"""Tests for physical plans when the input is too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from firmlake.catalog import JOBS
from firmlake.operators.merge import upsert
from firmlake.sources.snapshot import Snapshot
from tests.support import settings

PAGE_JOBS = [
    "folder_links",
    "latest_page_snapshot",
    "advertised_counts",
    "page_table_rows",
    "raw_company_rows",
    "sortable_columns",
    "recover_malformed_tables",
    "header_drift",
    "code_page_lookup",
]


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield get_plan


def _get_shuffled_columns(plan):
    return {
        name
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan)
        for name in re.findall(r"(\w+)#", inputs)
    }


def _get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_html_is_read_once_parsed_once_and_never_shuffled(
    spark, hostile, explain, name
):
    plan = explain(JOBS[name](spark, hostile))
    assert sum("html" in columns for columns in _get_scanned_columns(plan)) == 1
    assert _get_shuffled_columns(plan) and "html" not in _get_shuffled_columns(plan)
    assert not re.search(r"Condition : .*regexp_extract.*html#", plan)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["load_outward_codes", "resume_full_postcode_load", "strict_page_load"]
)
def test_load_shuffles_only_quarantined_html_when_broadcast_is_disabled(
    spark, hostile, monkeypatch, name
):
    plans = {}

    def capture_plan(write):
        def wrapper(writer, path, **options):
            plans[path] = spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
            write(writer, path, **options)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plan(getattr(DataFrameWriter, method))
        )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        JOBS[name](spark, hostile)
    tables_shuffling_html = {
        path.split("/")[-2]
        for path, plan in plans.items()
        if "html" in _get_shuffled_columns(plan)
    }
    assert tables_shuffling_html == {"rejected_pages"}


def test_small_batch_upsert_does_not_shuffle_target_table(spark, hostile, explain):
    target_df = Snapshot(spark, hostile).read("company_store")
    assert "directors" not in _get_shuffled_columns(
        explain(upsert(target_df, target_df.coalesce(1).limit(2), "company"))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stored_postcodes", {"postcode"}),
        ("split_company_address", {"row_id", "company", "address"}),
        ("top_companies_by_outward", {"company", "net_assets", "postcode"}),
    ],
)
def test_unused_columns_are_pruned(spark, hostile, explain, name, columns):
    assert _get_scanned_columns(explain(JOBS[name](spark, hostile))) == [columns]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("code_page_lookup", "EqualTo(read_no,1)"),
        ("overdue_accounts", "EqualTo(status,Active)"),
    ],
)
def test_predicates_are_pushed_down(spark, hostile, explain, name, pushed):
    assert pushed in explain(JOBS[name](spark, hostile))
