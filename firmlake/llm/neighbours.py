"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. Vectors with similar directions rank the pivots
similarly, so the Spearman footrule distance between rankings selects candidates for exact reranking.

The index is split into shards of bounded size, each with one posting list per pivot. Pivots are never used as
shuffle keys, so hot pivots and heavily duplicated vectors do not cause task skew.
A pivot ranking captures direction but not magnitude, so each shard holds vectors with similar norms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    xxhash64,
)

from firmlake.llm.text import sample_fixed_size, deterministic_uniform
from firmlake.operators.joins import BloomFilter
from firmlake.operators.ranking import keep_first, top_n_per_group
from firmlake.sources.scratch import stage

# Norms within a band differ by less than 20%. The range of a double spans fewer than 9,000 bands.
_BANDS_PER_DOUBLING = 4
_SIGNATURE_BATCH_SIZE = 512
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Index and search parameters. The defaults achieve recall above 0.9 even on unclustered vectors.

    pivots:           number of vectors sampled as pivots; nothing else is fitted.
    indexed_pivots:   number of nearest pivots each vector is indexed under.
    searched_pivots:  number of nearest pivots whose posting lists each query reads.
    rerank_share:     fraction of each shard to rerank exactly, lowest footrule distance first.
    rerank_factor:    minimum number of candidates to rerank, as a multiple of the neighbours requested.
    shard_rows:       upper bound on the average number of vectors per shard.
    query_rows:       upper bound on the average number of queries run against a shard at a time.
    """

    pivots: int = 4096
    indexed_pivots: int = 32
    searched_pivots: int = 128
    rerank_share: float = 0.1
    rerank_factor: int = 16
    shard_rows: int = 8192
    query_rows: int = 8192
    seed: int = 0


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(list_array), -1)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and the log2 of its norm, scaling first to avoid overflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norm = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (
        vectors / max_abs / scaled_norm,
        (np.log2(max_abs) + np.log2(scaled_norm)).ravel(),
    )


def nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest pivots for each unit vector, nearest first."""
    distances = -(unit_vectors @ pivots.T)
    top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
    sort_order = np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1)
    return np.take_along_axis(top_k, sort_order, axis=1).astype(np.int32)


class InvertedIndex:
    """Posting lists for one shard, mapping each pivot to the vectors indexed under it and its rank in each."""

    def __init__(self, signatures: np.ndarray, pivot_count: int) -> None:
        self._size, self._depth = signatures.shape
        pivot_order = np.argsort(signatures.ravel(), kind="stable")
        self._members, self._places = np.divmod(pivot_order, self._depth)
        self._lengths = np.bincount(signatures.ravel(), minlength=pivot_count)
        self._ends = np.cumsum(self._lengths)

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``query``. Pivots missing from it get rank ``len(query)``."""
        missing_rank = len(query)
        lengths = self._lengths[query]
        postings = np.repeat(
            self._ends[query] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        ranks = self._places[postings]
        reductions = (
            missing_rank
            - ranks
            - np.abs(np.repeat(np.arange(missing_rank), lengths) - ranks)
        )
        max_distance = (missing_rank - np.arange(self._depth)).sum()
        return max_distance - np.bincount(
            self._members[postings], reductions, self._size
        ).astype(np.int64)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, settings: IndexSettings
) -> pa.Table:
    """Return each query's top ``k`` results by reranking the shard's vectors with the lowest footrule distance."""
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    ids, row_indices = np.unique(shard["vec_id"].to_numpy(), return_index=True)
    vectors = _to_matrix(shard["embedding"])[row_indices].astype(np.float64)
    index = InvertedIndex(_to_matrix(shard["signature"])[row_indices], settings.pivots)
    rerank_size = max(
        math.ceil(settings.rerank_share * len(ids)), settings.rerank_factor * k, k + 1
    )
    candidate_count = min(rerank_size, len(ids))
    tie_breaker = np.arange(len(ids))

    query_vectors = _to_matrix(queries["embedding"]).astype(np.float64)
    signatures = _to_matrix(queries["signature"])
    results = []
    for query_id, row in zip(
        *np.unique(queries["vec_id"].to_numpy(), return_index=True), strict=True
    ):
        candidates = np.argpartition(
            index.footrule(signatures[row]) * len(ids) + tie_breaker,
            candidate_count - 1,
        )[:candidate_count]
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so duplicate vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], query_vectors[row])
        top_k = np.lexsort((candidates, -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = vectors_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _with_signatures(
    vectors_df: DataFrame, pivots: np.ndarray, depth: int
) -> DataFrame:
    """Filter to valid vectors and add their nearest-pivot ``signature`` and norm ``band``."""
    vectors_df = _filter_valid_vectors(vectors_df).filter(
        size("embedding") == pivots.shape[1]
    )
    depth = min(depth, len(pivots))

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                chunk = batch.slice(start, _SIGNATURE_BATCH_SIZE)
                unit_vectors, log_norms = _normalize_vectors(
                    _to_matrix(chunk["embedding"]).astype(np.float64)
                )
                offsets = np.arange(len(chunk) + 1, dtype=np.int32) * depth
                signatures = pa.ListArray.from_arrays(
                    offsets, nearest_pivots(unit_vectors, pivots, depth).ravel()
                )
                bands = pa.array(
                    np.rint(log_norms * _BANDS_PER_DOUBLING).astype(np.int32)
                )
                yield chunk.append_column("signature", signatures).append_column(
                    "band", bands
                )

    embedding_type = vectors_df.schema["embedding"].dataType.simpleString()
    return vectors_df.mapInArrow(
        add_signatures,
        f"vec_id bigint, embedding {embedding_type}, signature array<int>, band int",
    )


def _deduplicate_by_id(signatures_df: DataFrame) -> DataFrame:
    """Keep the row with the smallest embedding per ID. A Bloom filter lets most unique rows skip the shuffle."""
    duplicate_filter = BloomFilter(
        signatures_df.groupBy("vec_id").count().filter("count > 1"), "vec_id"
    )
    return duplicate_filter.held_back(signatures_df).union(
        keep_first(duplicate_filter.passed(signatures_df), ["vec_id"], ["embedding"])
    )


def _sample_pivots(vectors_df: DataFrame, settings: IndexSettings) -> np.ndarray:
    """Sample distinct unit vectors as pivots, keeping only those with the sample's most common dimension."""
    sample = sample_fixed_size(
        _filter_valid_vectors(vectors_df),
        deterministic_uniform(settings.seed, "vec_id"),
        settings.pivots,
    ).toArrow()
    if not len(sample):
        return np.empty((0, 0))
    embeddings = sample["embedding"].combine_chunks()
    dimensions = embeddings.value_lengths().to_numpy()
    valid_embeddings = embeddings.filter(dimensions == np.bincount(dimensions).argmax())
    return np.unique(
        _normalize_vectors(_to_matrix(valid_embeddings).astype(np.float64))[0], axis=0
    )


class PermutationIndex:
    """A permutation index over ``vectors_df`` (``vec_id``, ``embedding``). Other columns are ignored.

    A row is excluded, both as a query and as a neighbour, if its ID or vector is null, or if the vector is zero,
    has a null or non-finite component, or does not have the most common dimension. Rows are deduplicated by ID,
    keeping the lexicographically smallest vector.
    """

    def __init__(
        self, vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        if settings.indexed_pivots > settings.searched_pivots:
            raise ValueError(
                "A query must read at least as many pivots as a vector is posted under"
            )
        self._settings = settings
        self._pivots = _sample_pivots(vectors_df, settings)
        signatures_df = _deduplicate_by_id(
            stage(
                _with_signatures(vectors_df, self._pivots, settings.indexed_pivots),
                "signatures",
            )
        )

        self._shard_count = 0
        bands = []
        shard_offsets = []
        shard_counts = []
        for band, row_count in sorted(signatures_df.groupBy("band").count().collect()):
            bands.append(band)
            shard_offsets.append(self._shard_count)
            shard_counts.append(math.ceil(row_count / settings.shard_rows))
            self._shard_count += shard_counts[-1]
        shard_offset, shard_count = (
            map_from_arrays(
                lit(bands).cast("array<int>"), lit(values).cast("array<int>")
            )[col("band")]
            for values in (shard_offsets, shard_counts)
        )
        self._shards = signatures_df.withColumn(
            "shard", (shard_offset + pmod(xxhash64("vec_id"), shard_count)).cast("int")
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each query, excluding the query's own ID.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double
        precision. Ties go to the smaller ID. An index with fewer than ``k`` vectors returns all of them, and an
        empty index returns no rows.
        """
        return self._search(queries_df, k, self._settings)

    def recall(self, queries_df: DataFrame, k: int) -> float:
        """Return the recall@k of ``search`` against a brute-force search, or 1 if there are no true neighbours."""
        exact_df = self._search(
            queries_df, k, replace(self._settings, rerank_share=1.0)
        )
        approx_df = self.search(queries_df, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        return joined_df.selectExpr(
            "coalesce(try_divide(count(found), count(*)), 1.0D)"
        ).first()[0]

    def _search(
        self, queries_df: DataFrame, k: int, settings: IndexSettings
    ) -> DataFrame:
        """Run each block of queries against each shard once, then merge the per-shard top ``k`` results."""
        queries_df = stage(
            _with_signatures(queries_df, self._pivots, settings.searched_pivots),
            "queries",
        )
        block_count = max(math.ceil(queries_df.count() / settings.query_rows), 1)
        queries_df = _deduplicate_by_id(queries_df).withColumn(
            "block", pmod(F.hash("vec_id"), lit(block_count))
        )
        queries_df = queries_df.withColumn(
            "shard", explode(sequence(lit(0), lit(max(self._shard_count - 1, 0))))
        )
        shards_df = self._shards.withColumn(
            "block", explode(sequence(lit(0), lit(block_count - 1)))
        )
        candidates_df = (
            shards_df.groupBy("shard", "block")
            .cogroup(queries_df.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, settings),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        nearest_df = top_n_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return nearest_df.select("query_id", "rank", "vec_id", "score")
