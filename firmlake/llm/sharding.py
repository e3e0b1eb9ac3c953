"""A uniformly random shuffle into shards of exact sizes (Gustedt, 2003).

Under a uniform permutation, the row counts that each partition sends to each shard form a multivariate
hypergeometric matrix, so that matrix is sampled first. Each partition permutes its rows and splits them according
to its matrix row, the data is exchanged once, and each shard permutes the rows it received.

Randomness depends on a row's position, never its values, so there are no hot keys and duplicates are distributed
like any other rows.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from firmlake.functions.basics import bisect_right
from firmlake.operators.joins import LookupTable
from firmlake.sources.scratch import stage

# One matrix row is first sampled per band of this many partitions; a task then splits it among them.
PARTITIONS_PER_BAND = 1024
_SEGMENTS_PER_TASK = 8
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, count: int
) -> np.ndarray:
    """Sample ``count`` items without replacement and return the number drawn from each category.

    Each item gets a Bernoulli trial; conditional on their number, the successes are a uniform subset. Any excess or
    shortfall is resampled the same way. Unlike NumPy's sampler, this supports populations of over a billion items.
    """
    sampled = np.zeros_like(population)
    while count:
        successes = rng.binomial(population, count / population.sum())
        if successes.sum() > count:
            population = successes
        else:
            sampled = sampled + successes
            population = population - successes
            count = count - successes.sum()
    return sampled


def sample_hypergeometric_matrix(
    rng: np.random.Generator, row_sums: list[int], column_sums: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows of a random hypergeometric matrix with the given row and column sums."""
    for count in row_sums:
        row = sample_multivariate_hypergeometric(rng, column_sums, count)
        column_sums = column_sums - row
        yield row


def communication_matrix(
    spark: SparkSession, sizes: Mapping[int, int], shards: int, seed: int
) -> DataFrame:
    """Return the cumulative row counts (``ends``) that each ``partition`` in ``sizes`` sends to shard 0, 1, ..."""
    base_size, remainder = divmod(sum(sizes.values()), shards)
    bands = list(batched(sorted(sizes), PARTITIONS_PER_BAND))
    band_sizes = [[sizes[partition] for partition in band] for band in bands]
    quotas = sample_hypergeometric_matrix(
        np.random.default_rng(seed),
        list(map(sum, band_sizes)),
        base_size + (np.arange(shards) < remainder),
    )
    list_type = pa.list_(pa.int64())
    columns = {"partitions": bands, "sizes": band_sizes, "quota": list(quotas)}

    def split_band_quotas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for band in (band for batch in batches for band in batch.to_pylist()):
            rng = np.random.default_rng([seed, band["partitions"][0] + 1])
            ends = [
                row.cumsum()
                for row in sample_hypergeometric_matrix(
                    rng, band["sizes"], np.array(band["quota"])
                )
            ]
            yield pa.record_batch(
                {"partition": band["partitions"], "ends": pa.array(ends, list_type)}
            )

    bands_df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, list_type) for name, values in columns.items()}
        )
    )
    return bands_df.mapInArrow(
        split_band_quotas, "partition bigint, ends array<bigint>"
    )


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous ``slot`` within it, both zero-based. Accepts any schema.

    Shard sizes differ by at most one row; with fewer rows than shards, the trailing shards are empty. Slots are
    numbered per ``segment``, a consecutive range, so no task sorts a whole shard. These three columns replace input
    columns of the same name. Null, very long and duplicate rows are treated like any others, and empty input yields
    no rows. The order is deterministic for a given seed and input partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    # Materialise row positions before counting them, so that task retries cannot change them.
    permuted = df.select(struct("*").alias("row")).sortWithinPartitions(rand(seed))
    indexed = stage(
        permuted.withColumn("place", monotonically_increasing_id()), "permuted"
    )
    indexed = indexed.withColumn("partition", shiftright("place", _ROW_BITS))
    sizes = dict(indexed.groupBy("partition").count().collect())

    num_tasks = max(len(sizes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    segments_per_shard = math.ceil(_SEGMENTS_PER_TASK * num_tasks / shards)
    sort_key = xxhash64(lit(seed), "place")
    assigned = (
        LookupTable(communication_matrix(spark, sizes, shards, seed), "matrix")
        .join(indexed, "partition")
        .select(
            "row",
            bisect_right(col("ends"), col("place") % 2**_ROW_BITS, shards).alias(
                "shard"
            ),
            pmod(sort_key, lit(segments_per_shard)).cast("int").alias("segment"),
            sort_key.alias("draw"),
        )
    )

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("segment")) - col(
        "count"
    )
    offsets = (
        assigned.groupBy("shard", "segment")
        .count()
        .select("shard", "segment", offset.alias("offset"))
    )
    index_in_segment = (
        row_number().over(Window.partitionBy("shard", "segment").orderBy("draw")) - 1
    )
    with_offsets = LookupTable(offsets, "offsets").join(assigned, ["shard", "segment"])
    input_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "segment", "slot")
    ]
    return with_offsets.select(
        *input_columns,
        "shard",
        "segment",
        (index_in_segment + col("offset")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` to a new directory: one Parquet file per segment, in slot order."""
    sharded.sortWithinPartitions("shard", "segment", "slot").write.partitionBy(
        "shard", "segment"
    ).parquet(path)
