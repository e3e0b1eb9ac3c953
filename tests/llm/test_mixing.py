"""Test source mixing against reference implementations of water-filling and Pareto sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from firmlake.llm.corpus import build_training_mixture
from firmlake.llm.mixing import Mixture, named_weights
from firmlake.llm.text import deterministic_uniform
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_records, read_table_records, collect_sorted_tuples


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
            strict=False,
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(allocation: list[dict], rows: list[tuple]) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter(row["doc_id"] for row in allocation) == Counter(
        row[0] for row in rows
    )
    for row in allocation:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] in (
            0,
            1,
            2,
        )
        rows_by_source[row["source"]].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_sample_data_meets_targets_regardless_of_partitioning(spark, data_root):
    records = read_table_records(data_root / "sf0.01", "documents")
    rows = [
        (
            row["doc_id"],
            row["text"],
            None,
            row["source"] if row["doc_id"] % 3 else "hot",
        )
        for row in records
    ]
    allocation_df = build_training_mixture(documents(spark, rows)).allocation()
    assert_meets_targets(collect_records(allocation_df), rows)
    assert collect_sorted_tuples(
        build_training_mixture(documents(spark, rows[::-1]).repartition(7)).allocation()
    ) == collect_sorted_tuples(allocation_df)


def test_equal_document_sizes_match_fixed_size_pareto_sampling(spark):
    docs = documents(spark, [(n, "word", None, "web") for n in range(1000)])
    priority = when(col("doc_id") < 50, 1000).when(col("doc_id") < 500, 3).otherwise(1)
    mixture = Mixture(
        docs, named_weights({"web": 1}), total_share=0.42, priority=priority
    )
    sampled_ids = {row["doc_id"] for row in collect_records(mixture.documents())}

    def pareto_rank(doc_id: int, draw: float) -> float:
        inclusion_prob = 1 if doc_id < 50 else 0.6 if doc_id < 500 else 0.2
        return draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob

    ranked = sorted(
        collect_sorted_tuples(
            docs.select("doc_id", deterministic_uniform(0, "doc_id"))
        ),
        key=lambda pair: pareto_rank(*pair),
    )
    assert sampled_ids == {doc_id for doc_id, _ in ranked[:420]} >= set(range(50))
    assert sum(doc_id >= 500 for doc_id in sampled_ids) == pytest.approx(100, abs=30)


def test_excludes_unweighted_sources_and_caps_others_at_max_copies(spark):
    docs = documents(
        spark, [(n, generate_text(n, 10), None, "ab"[n % 2]) for n in range(10)]
    )
    mixed_df = Mixture(
        docs, named_weights({"a": 1}), total_share=5, max_copies=3
    ).documents()
    assert Counter(row["doc_id"] for row in collect_records(mixed_df)) == dict.fromkeys(
        range(0, 10, 2), 3
    )


def test_meets_targets_with_many_duplicate_and_null_ids(spark):
    rows = [(1, generate_text(1, 20), None, "a")] * 1200
    rows += [(None, generate_text(n, 20), None, "b") for n in range(700)]
    rows += [(2, generate_text(n, 20), None, "c") for n in range(800)]
    mixture = build_training_mixture(
        with_clashing_columns(documents(spark, rows)).repartition(5)
    )
    allocation = collect_records(mixture.allocation())
    assert_meets_targets(allocation, rows)
    expected_counts = Counter(
        row["source"] for row in allocation for _ in range(row["copies"])
    )
    assert (
        Counter(row["source"] for row in collect_records(mixture.documents()))
        == expected_counts
    )


def test_handles_edge_case_documents(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    mixture = build_training_mixture(docs)
    allocation = collect_records(mixture.allocation())
    mixed_df = mixture.documents()
    assert_meets_targets(allocation, make_edge_case_documents())
    assert mixed_df.dtypes == docs.dtypes and set(
        collect_sorted_tuples(mixed_df)
    ) <= set(collect_sorted_tuples(docs))
    expected_counts = Counter(
        row["doc_id"] for row in allocation for _ in range(row["copies"])
    )
    assert Counter(
        row["doc_id"] for row in collect_records(mixed_df)
    ) == expected_counts and not expected_counts.keys() & {1, 2, 3}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_words_yields_empty_mixture(spark, rows):
    mixture = build_training_mixture(documents(spark, rows))
    assert collect_sorted_tuples(mixture.allocation()) == [
        (1, 0, 0, 0.0, 0, 0, None)
    ] * len(rows)
    assert mixture.documents().isEmpty()
