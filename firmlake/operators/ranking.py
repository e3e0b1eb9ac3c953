"""Select the first, last or top N rows of each group.

Spark plans a filter on ``row_number`` as a window group limit that runs both before and after the shuffle.
Each input partition therefore shuffles at most ``limit`` rows per group, regardless of group size.
Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from firmlake.operators.joins import BloomFilter

_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``."""
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        # Spark skips the pre-shuffle group limit above this threshold, so apply it per input partition first.
        with_partition_id_df = df.withColumn("_share", spark_partition_id())
        df = _rank_and_limit(
            with_partition_id_df, [*keys, "_share"], order_by, limit, rank_col
        ).drop("_share", rank_col)
    return _rank_and_limit(df, keys, order_by, limit, rank_col)


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return _rank_and_limit(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorted by ``order_by`` with nulls first."""
    return keep_first(df, keys, [desc(name) for name in order_by])


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one arbitrary row for each value of ``id_col``.

    For wide rows this is faster than ``distinct``, which hashes every column, and ``dropDuplicates``,
    which aggregates every column.
    """
    return keep_first(df, [id_col], [id_col])


def drop_rare_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate like ``deduplicate_by_id``, optimized for a scan of very wide rows with few duplicates.

    The input is read twice, but only duplicates and Bloom filter false positives are shuffled as full rows.
    """
    duplicate_filter = BloomFilter(
        df.groupBy(id_col).count().filter("count > 1"), id_col
    )
    return duplicate_filter.held_back(df).union(
        deduplicate_by_id(duplicate_filter.passed(df), id_col)
    )
