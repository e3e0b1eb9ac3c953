"""Test length bucketing against an exhaustive search, and check that batches round-trip losslessly."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, sequence

from firmlake.llm.jobs import pack_documents
from firmlake.llm.packing import LengthBuckets, optimal_boundaries
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    split_words,
    with_clashing_columns,
)
from tests.support import collect_records, read_table_records, collect_sorted_tuples


def total_padding(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def assert_valid_batches(placements: list[dict], token_budget: int) -> None:
    batches = defaultdict(list)
    for row in placements:
        batches[row["batch_id"]].append(row)
    assert all(row["length"] == 0 for row in batches.pop(None, []))
    assert sorted(batches) == list(range(len(batches)))
    boundaries = {row["padded_length"] for rows in batches.values() for row in rows}
    partial_batch_counts = Counter()
    for rows in batches.values():
        [padded_length] = {row["padded_length"] for row in rows}
        assert (
            sorted(row["position"] for row in rows) == list(range(len(rows)))
            and len(rows) * padded_length <= token_budget
        )
        assert all(
            padded_length == min(b for b in boundaries if b >= row["length"])
            for row in rows
        )
        partial_batch_counts[padded_length] += len(rows) < token_budget // padded_length
    assert max(partial_batch_counts.values()) <= 1


@pytest.mark.parametrize("seed", range(20))
def test_optimal_boundaries_minimise_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 1, 2, 50])
        for length in rng.sample(range(1, 40), rng.randint(1, 11))
    }
    for num_buckets in (1, 2, 3, 5, 20):
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        boundaries = optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets
        assert total_padding(histogram, boundaries) == min(
            total_padding(histogram, [*candidate, max_length])
            for candidate in candidates
        )


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, data_root):
    placements = collect_records(pack_documents(spark, str(data_root / "sf0.01")))
    assert_valid_batches(placements, 65_536)
    word_count = sum(
        len(split_words(row["text"]))
        for row in read_table_records(data_root / "sf0.01", "documents")
    )
    assert sum(row["length"] for row in placements) == word_count
    assert sum(row["padded_length"] or 0 for row in placements) < 1.15 * word_count


def test_edge_case_documents_round_trip_losslessly(spark):
    rows = [
        *make_edge_case_documents(),
        *[(9, "a much copied text", None, None)] * 600,
        (9, "another text", None, None),
    ]
    packer = LengthBuckets(
        with_clashing_columns(documents(spark, rows)),
        max_length=32,
        token_budget=200,
        buckets=3,
    )
    placements = collect_records(packer.placements())
    batches = {row["batch_id"]: row for row in collect_records(packer.batches())}
    assert_valid_batches(placements, 200)
    tokens_by_doc = defaultdict(list)
    for row in sorted(placements, key=lambda row: row["start"]):
        tokens = (
            batches[row["batch_id"]]["sequences"][row["position"]]
            if row["length"]
            else []
        )
        tokens_by_doc[row["doc_id"], row["copy"]] += tokens
    reconstructed = Counter(
        (doc_id, *tokens) for (doc_id, _), tokens in tokens_by_doc.items()
    )
    assert reconstructed == Counter((row[0], *split_words(row[1])) for row in rows)
    repartitioned_packer = LengthBuckets(
        documents(spark, rows[::-1]).repartition(5),
        max_length=32,
        token_budget=200,
        buckets=3,
    )
    assert collect_sorted_tuples(
        repartitioned_packer.placements()
    ) == collect_sorted_tuples(packer.placements())


def test_packs_custom_token_column(spark):
    docs = documents(spark, [(3, None, None, None), (None, None, None, None)])
    batches_df = LengthBuckets(
        docs, sequence(lit(1), "doc_id"), max_length=2, token_budget=2
    ).batches()
    assert collect_sorted_tuples(batches_df) == [
        (0, 1, [3], [[3]]),
        (1, 2, [3], [[1, 2]]),
    ]


def test_handles_empty_input(spark):
    packer = LengthBuckets(documents(spark, []))
    assert packer.boundaries == [] and packer.placements().isEmpty()
