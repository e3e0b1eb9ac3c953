"""Test that sharding produces exact shard sizes, contiguous slots and a uniform shuffle."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from firmlake.llm import sharding
from firmlake.llm.jobs import shard_documents
from tests.llm.corpus import documents, make_edge_case_documents, with_clashing_columns
from tests.support import collect_records, read_table_records, collect_sorted_tuples


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    base_size, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([2, 0, 3, 4])
    observed_counts = Counter(
        tuple(sharding.sample_multivariate_hypergeometric(rng, population, 4))
        for _ in range(6000)
    )
    for sample, count in observed_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and abs(count - 6000 * probability) < 4 * math.sqrt(
            6000 * probability
        )


def test_hypergeometric_sampling_supports_trillions_of_items():
    assert (
        sharding.sample_multivariate_hypergeometric(
            np.random.default_rng(1), np.full(24, 10**12), 7 * 10**12
        ).sum()
        == 7 * 10**12
    )


def test_communication_matrix_has_exact_marginals_across_bands(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARTITIONS_PER_BAND", 4)
    partition_sizes = {partition * 2: partition * 37 + 1 for partition in range(15)}
    end_offsets = dict(
        collect_sorted_tuples(
            sharding.communication_matrix(spark, partition_sizes, 7, seed=3)
        )
    )
    assert {
        partition: offsets[-1] for partition, offsets in end_offsets.items()
    } == partition_sizes
    assert (
        np.diff(list(end_offsets.values()), prepend=0).sum(axis=0).tolist()
        == [558] + [557] * 6
    )


def test_shuffle_is_deterministic_and_uncorrelated_with_input_order(spark):
    df = spark.range(0, 20_000, numPartitions=9)
    shuffled = collect_sorted_tuples(
        sharding.shuffle_into_shards(df, 5).drop("segment")
    )
    ids, shards, slots = np.array(shuffled).T
    assert ids.tolist() == list(range(20_000))
    assert_balanced_and_contiguous([row[1:] for row in shuffled], 5)
    for a, b in (
        (ids, shards),
        (ids, slots),
        (shards[1:], shards[:-1]),
        (slots[1:], slots[:-1]),
    ):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    assert (
        collect_sorted_tuples(sharding.shuffle_into_shards(df, 5).drop("segment"))
        == shuffled
    )


def test_shards_sample_data_evenly(spark, data_root):
    actual = collect_records(shard_documents(spark, str(data_root / "sf0.01")))
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 8
        for row in read_table_records(data_root / "sf0.01", "documents")
    }
    assert {row["doc_id"]: row["size"] for row in actual} == expected_sizes
    assert_balanced_and_contiguous([(row["shard"], row["slot"]) for row in actual], 24)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(500), 2), str(tmp_path / "shards")
    )
    files = sorted(
        tmp_path.glob("shards/shard=1/*/*.parquet"),
        key=lambda file: int(file.parent.name.split("=")[1]),
    )
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(250))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=len)
def test_handles_edge_case_documents_and_more_shards_than_rows(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = sharding.shuffle_into_shards(docs.withColumn("shard", lit("old")), 24)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "segment", "slot")
    ) == collect_sorted_tuples(docs)
    assert_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df.select("shard", "slot")), 24
    )
