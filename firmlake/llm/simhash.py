"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

The search has no false negatives. If the bits are split into ``radius + 1`` blocks, two fingerprints within the
Hamming radius match on at least one block and share its bucket. A bucket too large for one task is split the same
way on its remaining bits. Splitting terminates because fingerprints are deduplicated before bucketing. All pairs
within a bucket are compared, but only the edges of a spanning star are emitted for each connected component.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
)
from xxhash import xxh64_intdigest

from firmlake.functions.basics import ColumnOrName, as_column
from firmlake.llm.batches import limit_arrow_batch_size
from firmlake.llm.bitslices import BITS, unpack_bits, find_hamming_pairs
from firmlake.operators.graph import connected_components
from firmlake.operators.joins import LookupTable, join_lookup
from firmlake.operators.ranking import keep_first
from firmlake.sources.scratch import stage

HASH_SEED = 42
MAX_BUCKET_ROWS = 2048
_COMPARISON_BATCH_SIZE = 2**16
_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += unpack_bits(np.fromiter(hashes, np.uint64, len(hashes))).sum(
            axis=0, dtype=np.uint16
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a bigint: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has the fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(as_column(text).cast("binary"))


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits into ``num_blocks`` blocks and return ``mask`` plus each, as signed 64-bit integers."""
    unset_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several buckets, keyed by masked bits, of at most ``max_bucket_rows`` rows."""
    bucket = struct("mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits"))
    pending, masks, assigned = (
        distinct_fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        None,
    )
    while masks:
        refined_masks = lit([_refine_mask(mask, radius + 1) for mask in masks]).cast(
            "array<array<bigint>>"
        )
        next_masks = map_from_arrays(lit(masks).cast("array<bigint>"), refined_masks)[
            col("mask")
        ]
        members = pending.select(
            "fingerprint", explode(next_masks).alias("mask")
        ).withColumn("bucket", bucket)
        oversized = stage(
            members.groupBy("bucket").count().filter(col("count") > max_bucket_rows),
            "crowded-buckets",
        )
        masks = [
            row.mask for row in oversized.select("bucket.mask").distinct().collect()
        ]
        if masks:
            members = stage(
                join_lookup(members, oversized, "bucket", "left"), "bucket-members"
            )
            pending = members.filter("count IS NOT NULL")
            members = members.filter("count IS NULL")
        members = members.select("bucket", "fingerprint")
        assigned = members if assigned is None else assigned.union(members)
    return assigned


def _build_star_edges(
    members: pa.Table, starts: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build an edge from each fingerprint to its component's root within its bucket; buckets begin at ``starts``."""
    fingerprints = members["fingerprint"].to_numpy()
    bounds = np.append(starts, len(fingerprints))
    parent = np.arange(len(fingerprints))
    for a, b in find_hamming_pairs(
        fingerprints.view(np.uint64), np.repeat(bounds[1:], np.diff(bounds)), radius
    ):
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[parent[non_roots]]}
    )


def _bucket_starts(members: pa.Table) -> np.ndarray:
    masks = members["mask"].to_numpy()
    bits = members["bits"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1])]
    )


def build_spanning_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius < max_bucket_rows.bit_length():
        raise ValueError(
            "The radius must not be negative, and a bucket must hold 2 ** radius fingerprints"
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _COMPARISON_BATCH_SIZE + max_bucket_rows:
                members = pa.Table.from_batches(buffer)
                starts = _bucket_starts(members)
                yield _build_star_edges(members[: starts[-1]], starts[:-1], radius)
                buffer = members[starts[-1] :].to_batches()
        if buffer:
            members = pa.Table.from_batches(buffer)
            yield _build_star_edges(members, _bucket_starts(members), radius)

    members = _assign_buckets(distinct_fingerprints, radius, max_bucket_rows).select(
        "bucket.*", "fingerprint"
    )
    partitioned = members.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits", "fingerprint"
    )
    return partitioned.mapInArrow(generate_edges, "a bigint, b bigint")


def _stage_fingerprints(
    docs: DataFrame, key: ColumnOrName, shingle_words: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return stage(
        docs.select(key, fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )


def _min_per_component(
    fingerprints: DataFrame, key_column: str, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum of ``key_column`` in its connected component, as ``first``."""
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(key_column).alias("first")),
        "distinct-fingerprints",
    )
    # Stage the edges: both steps run in Python, so in a single task they would need two workers per core.
    edges = stage(build_spanning_edges(nodes, radius), "links")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = stage(
        nodes.join(components, "fingerprint"), "linked-fingerprints"
    )
    min_keys = connected_nodes.groupBy("component").agg(F.min("first").alias("first"))
    with_min_keys = join_lookup(connected_nodes.drop("first"), min_keys, "component")
    return nodes.join(connected_nodes, "fingerprint", "left_anti").union(
        with_min_keys.select("fingerprint", "first")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` (the component's lowest id).

    Texts without words share the fingerprint 0 and are clustered like any others. Every input row is returned,
    including duplicates. ``component_id`` is null only if all ids in the component are null. Texts are never
    truncated, other columns are ignored and cannot cause name collisions, and empty input yields no rows.
    """
    fingerprints = _stage_fingerprints(docs, "doc_id", shingle_words)
    clustered = join_lookup(
        fingerprints, _min_per_component(fingerprints, "doc_id", radius), "fingerprint"
    )
    return clustered.selectExpr("doc_id", "fingerprint", "first AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster, with all its columns.

    Rows that share an id are distinguished by their text hash, and exact duplicates are reduced to one row.
    """
    doc_key = expr(
        "(doc_id IS NULL AS anonymous, doc_id AS id, xxhash64(text) AS text_hash)"
    ).alias("identity")
    fingerprints = _stage_fingerprints(docs, doc_key, shingle_words)
    keys_to_keep = (
        _min_per_component(fingerprints, "identity", radius)
        .selectExpr("first AS identity")
        .distinct()
    )
    key_counts = fingerprints.groupBy("identity").count()
    keys_to_drop = LookupTable(
        key_counts.select("identity").join(keys_to_keep, "identity", "left_anti"),
        "duplicates",
    )
    retained_docs = keys_to_drop.join(
        docs.select(struct("*").alias("doc"), doc_key), "identity", "left_anti"
    )
    has_duplicates = not key_counts.filter("count > 1").isEmpty()
    return (
        keep_first(retained_docs, ["identity"], ["identity"])
        if has_duplicates
        else retained_docs
    ).select("doc.*")
