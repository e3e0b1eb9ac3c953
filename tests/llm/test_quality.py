"""Test quality metrics against a Python reference, sketches against exact quantiles, and verdicts against labels."""

import re
from collections import Counter

import numpy as np
import pytest

from firmlake.llm import sketches
from firmlake.llm.jobs import judge_quality
from firmlake.llm.quality import QualityRules, text_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import (
    get_final_plan,
    create_dataframe,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 2700).tolist()
    df = create_dataframe(
        spark,
        "whole int, part int, value double",
        [(0, n % 7, value) for n, value in enumerate(values)],
    )
    merged_df = sketches.merge(
        sketches.build_quantile_sketch(df, ["whole", "part"], "value"), ["whole"]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        sketches.build_quantile_sketch(df, ["whole"], "value")
    )
    probabilities = [0.05, 0.25, 0.5, 0.99, 1.0]
    [(_, count, *estimates)] = collect_sorted_tuples(
        sketches.estimate_quantiles(
            merged_df, ["whole"], dict(zip("abcde", probabilities, strict=True))
        )
    )
    assert count == 3000
    assert estimates == pytest.approx(
        np.quantile(values, probabilities, method="inverted_cdf"),
        rel=sketches.RELATIVE_ERROR,
    )


def test_keeps_clean_and_drops_low_quality_sample_documents(spark, data_root):
    verdicts_df = judge_quality(spark, str(data_root / "sf0.01"))
    docs = read_table_records(data_root / "sf0.01", "documents")
    assert collect_sorted_tuples(verdicts_df.select(BASE_METRIC_COLUMNS)) == sorted(
        reference_base_metrics(row["doc_id"], row["text"]) for row in docs
    )
    passed_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_records(verdicts_df)
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_records(data_root / "sf0.01", "labels")
        if row["doc_id"] in passed_by_id
    ]
    assert (
        np.mean([passed_by_id[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([passed_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_outlier_thresholds_are_computed_per_source(spark):
    def generate_hashtag_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" k", " #k")

    rows = [(n, generate_text(n, 80), "aa", "news") for n in range(200)]
    rows += [(n, generate_hashtag_text(n), "aa", "forum") for n in range(200, 240)]
    rows += [
        (1000, generate_hashtag_text(1), "aa", "news"),
        (1001, generate_hashtag_text(1), "aa", "forum"),
        (1002, generate_hashtag_text(1), "aa", "tiny"),
    ]
    rules = QualityRules(documents(spark, rows))
    rejected_df = rules.verdicts().filter("NOT kept").select("doc_id", "outlying")
    assert collect_sorted_tuples(rejected_df) == [
        (1000, ["symbols_per_word"]),
        (1002, ["symbols_per_word"]),
    ]
    upper_bounds = dict(
        collect_sorted_tuples(
            rules.thresholds()
            .filter("signal = 'symbols_per_word'")
            .select("source", "high")
        )
    )
    assert upper_bounds["forum"] > upper_bounds["news"] == upper_bounds["tiny"]


def test_handles_edge_case_documents(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "x\r\nx\n \n \nx\n",
        "ab c d e f a bc d e f",
    ]
    rows = [
        *make_edge_case_documents(),
        *((n, text, None, None) for n, text in enumerate(texts, 20)),
        (7, "shared", "aa", "web"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    rules = QualityRules(docs)
    assert Counter(
        collect_sorted_tuples(rules.verdicts().select(BASE_METRIC_COLUMNS))
    ) == Counter(reference_base_metrics(*row[:2]) for row in rows)
    accepted_df = rules.kept_documents()
    assert accepted_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(accepted_df.select("doc_id")) == collect_sorted_tuples(
        rules.verdicts().filter("kept").select("doc_id")
    )
    assert [row[0] for row in collect_sorted_tuples(accepted_df)][:7] == [
        None,
        4,
        5,
        6,
        7,
        7,
        8,
    ]
    assert not re.search(
        "Python|Arrow|Exchange", get_final_plan(docs.select(text_counts("text")))
    )


def test_handles_empty_input(spark):
    rules = QualityRules(documents(spark, []))
    assert rules.verdicts().isEmpty() and rules.thresholds().isEmpty()
