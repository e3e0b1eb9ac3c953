"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from firmlake.llm.jobs import nearest_neighbours
from firmlake.llm.neighbours import IndexSettings, InvertedIndex, PermutationIndex
from tests.llm.corpus import with_clashing_columns
from tests.support import create_dataframe, read_table_records, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbour_pairs(vectors: np.ndarray, k: int) -> set[tuple[int, int]]:
    pairs = set()
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        pairs |= {(query_id, vec_id) for vec_id in ranked_ids[:k]}
    return pairs


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    signatures = np.array([rng.permutation(30)[:5] for _ in range(200)])
    query = rng.permutation(30)[:9]
    query_ranks = {pivot: rank for rank, pivot in enumerate(query)}
    expected = [
        sum(
            abs(query_ranks.get(pivot, 9) - rank)
            for rank, pivot in enumerate(signature)
        )
        for signature in signatures
    ]
    assert InvertedIndex(signatures, 30).footrule(query).tolist() == expected


def test_recall_and_exact_scores_on_sample_data(spark, data_root):
    rows = sorted(
        read_table_records(data_root / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    hits = collect_sorted_tuples(nearest_neighbours(spark, str(data_root / "sf0.1")))
    expected = exact_neighbour_pairs(vectors, 20)
    assert len(hits) == len(expected)
    assert len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in hits} & expected
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in hits
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "a third are copies"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    vectors_df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    index = PermutationIndex(vectors_df, IndexSettings(shard_rows=2000, query_rows=100))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = exact_neighbour_pairs(vectors, 20)
    recall = len(
        {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in collect_sorted_tuples(
                index.search(queries_df, 20)
            )
        }
        & expected
    ) / len(expected)
    assert recall >= 0.9
    if shape == "even":
        assert index.recall(queries_df, 20) == pytest.approx(recall)


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-3.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        create_dataframe(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    hits = collect_sorted_tuples(PermutationIndex(vectors_df).search(vectors_df, 20))
    assert hits[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -3.0)]
    assert [query_id for query_id, *_ in hits] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_empty_index_returns_no_neighbours(spark):
    index = PermutationIndex(create_dataframe(spark, SCHEMA, []))
    assert (
        collect_sorted_tuples(
            index.search(create_dataframe(spark, SCHEMA, [(1, [1.0])]), 5)
        )
        == []
    )


def test_deduplicates_ids_by_keeping_minimum_vector(spark):
    rows = [
        (1, [9.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [50.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.1]),
        (3, [3.0, 0.0]),
    ]
    vectors_df = create_dataframe(spark, "vec_id bigint, embedding array<double>", rows)
    hits_df = PermutationIndex(vectors_df).search(vectors_df.filter("vec_id = 1"), 5)
    assert collect_sorted_tuples(hits_df) == [(1, 1, 3, 3.0), (1, 2, 2, 2.0)]
