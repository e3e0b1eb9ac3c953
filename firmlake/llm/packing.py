"""Length-bucketed batching of documents, minimising padding for a given number of buckets.

Every sequence is padded to the length of its bucket. The bucket lengths are chosen by dynamic programming over
the histogram of sequence lengths, which has at most ``max_length`` entries regardless of corpus size. Within a
bucket, sequences are shuffled deterministically and assigned to batches that fill the token budget.
"""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from firmlake.functions.basics import bisect_right
from firmlake.llm.text import split_words
from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import keep_first
from firmlake.operators.windows import SplitWindow
from firmlake.sources.scratch import stage


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending boundaries that minimise padding for a sequence length histogram.

    Uses divide-and-conquer optimisation: the optimal start of the last bucket is non-decreasing in its end, so
    each added bucket is solved at the midpoint first, which narrows the search range on either side.
    """
    lengths = sorted(histogram)
    prefix_sums = np.array([0, *accumulate(histogram[length] for length in lengths)])
    min_costs = prefix_sums * np.array([0, *lengths])
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_costs, starts = min_costs.copy(), np.zeros(len(prefix_sums), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                costs = min_costs[candidates] + lengths[end - 1] * (
                    prefix_sums[end] - prefix_sums[candidates]
                )
                starts[end], next_costs[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        min_costs = next_costs
        backpointers.append(starts)
    ends = accumulate(
        reversed(backpointers), lambda end, starts: starts[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


class LengthBuckets:
    """Batch ``docs`` (``doc_id``, ``text``) by sequence length without truncation.

    ``tokens`` is any array column of the documents, such as token ids; it defaults to their words. A document
    longer than ``max_length`` is split into several sequences. A batch holds as many padded sequences as fit into
    ``token_budget``; only the last batch of each bucket may hold fewer.

    Rows with duplicate ids, such as the copies in a data mix, are all packed and distinguished by ``copy``. Null or
    empty texts are not batched. Other columns are ignored and cannot cause name collisions. Empty input yields no
    buckets. The result depends only on the rows and the seed, even when several sets of boundaries are optimal.
    """

    def __init__(
        self,
        docs: DataFrame,
        tokens: Column | None = None,
        max_length: int = 2048,
        token_budget: int = 65_536,
        buckets: int = 16,
        seed: int = 0,
    ) -> None:
        if not 0 < max_length <= token_budget or buckets < 1:
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit into the token budget"
            )
        tokens = split_words("text") if tokens is None else tokens
        self._tokenised = docs.select("doc_id", explode(array(tokens)).alias("tokens"))
        self._max_length = max_length
        self._token_budget = token_budget
        self._seed = seed
        self._sequences = stage(self._cut(self._numbered_copies()), "sequences")
        self._histogram = dict(
            self._sequences.filter("length > 0").groupBy("length").count().collect()
        )
        self.boundaries = optimal_boundaries(self._histogram, buckets)

    def placements(self) -> DataFrame:
        """Return one row per sequence (``doc_id``, ``copy``, ``start``, ``length``) with its batch assignment.

        The assignment is ``padded_length`` plus the contiguous, zero-based ``bucket``, ``batch_id`` and ``position``
        in the batch. A document without tokens has one row of length 0, in which these four columns are null.
        """
        return self._placed().drop("content")

    def batches(self) -> DataFrame:
        """Return one row per ``batch_id`` with ``padded_length`` and ordered ``doc_ids`` and unpadded ``sequences``."""

        def slice_chunk(start: Column) -> Column:
            return struct(
                start.alias("start"),
                F.slice("tokens", start + 1, self._max_length).alias("tokens"),
            )

        deduplicated = keep_first(
            self._tokenised.select(self._content(), "tokens"), ["content"], ["content"]
        )
        chunks = deduplicated.select(
            "content", inline(transform(self._starts(F.size("tokens")), slice_chunk))
        )
        with_tokens = join_lookup(
            self._placed().filter("length > 0"), chunks, ["content", "start"]
        )
        rows = sort_array(collect_list(struct("position", "doc_id", "tokens"))).alias(
            "rows"
        )
        batches = with_tokens.groupBy("batch_id", "padded_length").agg(rows)
        return batches.selectExpr(
            "batch_id",
            "padded_length",
            "rows.doc_id AS doc_ids",
            "rows.tokens AS sequences",
        )

    @staticmethod
    def _content() -> Column:
        return expr("(doc_id, xxhash64(tokens) AS tokens_hash)").alias("content")

    def _starts(self, size: Column) -> Column:
        return sequence(lit(0), greatest(size - 1, lit(0)), lit(self._max_length))

    def _numbered_copies(self) -> DataFrame:
        sizes = self._tokenised.select(
            "doc_id", self._content(), greatest(F.size("tokens"), lit(0)).alias("size")
        )
        sizes = stage(
            sizes.selectExpr(
                "*", "content.tokens_hash", "monotonically_increasing_id() AS place"
            ),
            "lengths",
        )
        doc_window = SplitWindow(sizes, ["doc_id"], ["tokens_hash", "place"])
        return doc_window.annotate(sizes.withColumn("copy", lit(1)), running=["copy"])

    def _cut(self, copies: DataFrame) -> DataFrame:
        exploded = copies.select("*", explode(self._starts(col("size"))).alias("start"))
        length = f"least(size - start, {self._max_length}) AS length"
        return exploded.selectExpr(
            "doc_id", "running_copy - 1 AS copy", "start", length, "content"
        )

    def _placed(self) -> DataFrame:
        capacities = [self._token_budget // length for length in self.boundaries]
        counts = [0] * len(self.boundaries)
        for length, count in self._histogram.items():
            counts[bisect_left(self.boundaries, length)] += count
        batch_counts = [
            -(-count // capacity)
            for count, capacity in zip(counts, capacities, strict=True)
        ]

        def get_by_bucket(values: list[int]) -> Column:
            return get(lit(values).cast("array<bigint>"), "bucket")

        bucket = bisect_right(
            lit(self.boundaries).cast("array<int>"),
            col("length") - 1,
            len(self.boundaries),
        )
        sort_key = xxhash64(lit(self._seed), "doc_id", "copy", "start")
        bucketed = self._sequences.filter("length > 0").withColumns(
            {"bucket": bucket, "draw": sort_key, "rank": lit(1)}
        )
        ranked = SplitWindow(
            bucketed, ["bucket"], ["draw", "doc_id", "copy", "start"]
        ).annotate(bucketed, running=["rank"])
        rank = col("running_rank") - 1
        capacity = get_by_bucket(capacities)
        assigned = ranked.select(
            *self._sequences.columns,
            "bucket",
            get_by_bucket(self.boundaries).cast("int").alias("padded_length"),
            (
                get_by_bucket([0, *accumulate(batch_counts)])
                + call_function("div", rank, capacity)
            ).alias("batch_id"),
            (rank % capacity).cast("int").alias("position"),
        )
        return assigned.unionByName(
            self._sequences.filter("length = 0"), allowMissingColumns=True
        )
