"""Test each stage of the corpus pipeline on synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from firmlake.sources.scratch import stage
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_records


def results_by_stage(spark, docs) -> dict[str, list[dict]]:
    results, input_dtypes = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, "unused"), name)
        results[name] = collect_records(docs)
    return results


def test_each_stage_drops_only_expected_documents(spark):
    clean_rows = [
        (n, generate_text(n, 80 + n % 50, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 60, 100)
    ]
    low_quality_rows = [
        (300, generate_text(1, 50).replace(" ", " | "), "aa", "s0"),
        (301, "buy now " * 40, "aa", "s0"),
    ]
    numeric_rows = [
        (n, " ".join(str(n * i) for i in range(10, 50)), None, "tables")
        for n in range(400, 432)
    ]
    near_duplicate_rows = [
        (500, clean_rows[0][1].replace(" ", "\t"), "aa", "s1"),
        (501, f"{generate_text(4, 60_000)} ka", "aa", "s1"),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *make_edge_case_documents(),
                *clean_rows,
                *low_quality_rows,
                *numeric_rows,
                *near_duplicate_rows,
            ],
        )
    )
    results = results_by_stage(spark, docs)
    ids = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }

    assert ids["near_duplicates"] == Counter([None, 4, 5, 6, 7, *range(100, 220)])
    assert ids["language_id"] - ids["near_duplicates"] == Counter([7, 8, 500, 501])
    assert ids["quality_rules"] - ids["language_id"] == Counter(range(400, 432))
    assert (
        set(ids["source_mixing"]) <= set(ids["near_duplicates"])
        and max(ids["source_mixing"].values()) == 2
    )
    mixed_word_count = sum(
        len(split_words(row["text"])) for row in results["source_mixing"]
    )
    assert sum(row["length"] for row in results["packing"]) == mixed_word_count


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]], ids=len)
def test_empty_or_all_null_input_yields_empty_output(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
