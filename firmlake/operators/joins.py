"""Helpers for many-to-one joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from firmlake.sources.files import get_total_bytes
from firmlake.sources.scratch import stage_at, create_staging_path

# A ``LookupTable`` is broadcast only if it is within both limits.
BROADCAST_ROWS = 1_000_000
BROADCAST_FILE_BYTES = 32 * 2**20

_PARTITION_COUNT_UPPER_BOUND = 2**24


def _clear_partitioning_metadata(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without merging partitions or moving data."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both sides grow with the input.

    Spark estimates size from file bytes, but exploded or highly compressed data is much larger in memory.
    """
    return df.hint("merge")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup if it is small enough; otherwise adaptive query execution (AQE) splits the hot key
    across tasks. AQE does not split a join that shares its partitioning with an upstream or downstream aggregate
    or window, which leaves the hot key in a single task throughout. Clearing the partitioning metadata before and
    after the join avoids this.

    If ``df`` has wide rows, stage the lookup first so Spark knows its size before it starts shuffling ``df``.
    """
    return _clear_partitioning_metadata(
        df.join(_clear_partitioning_metadata(lookup_df), on, how)
    )


class LookupTable:
    """A materialized lookup table of known size with one row per key, for joining to wide rows."""

    def __init__(self, df: DataFrame, staging_label: str) -> None:
        spark = df.sparkSession
        path = create_staging_path(spark, staging_label)
        self.rows = stage_at(df, path)
        self._is_small = (
            get_total_bytes(spark, path) <= BROADCAST_FILE_BYTES
            and self.rows.count() <= BROADCAST_ROWS
        )

    def join(self, df: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table, using a broadcast join if the table is small and ``join_lookup`` otherwise."""
        return (
            df.join(broadcast(self.rows), on, how)
            if self._is_small
            else join_lookup(df, self.rows, on, how)
        )


class BloomFilter:
    """Separate rows that may match a set of keys from rows that definitely do not, without shuffling them.

    Key hashes set bits in a table of at most ``BROADCAST_ROWS`` 64-bit words, which is broadcast regardless of
    the number of keys. With a million keys, the false positive rate is about 1 in 64.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        slot = pmod(xxhash64(key), lit(BROADCAST_ROWS))
        bit_mask = expr(f"shiftleft(1L, hash({key}) & 63)")
        self._words = broadcast(
            keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bit_mask).alias("_bits"))
        )
        self._is_set = (slot == col("_slot")) & (col("_bits").bitwiseAND(bit_mask) != 0)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus false positives. Rows with the same key get the same result."""
        return df.join(self._words, self._is_set, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match: the complement of ``passed``."""
        return df.join(self._words, self._is_set, "left_anti")
