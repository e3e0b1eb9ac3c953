"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in geometrically growing buckets, so any quantile is accurate to within ``RELATIVE_ERROR``.
Merging sums the counts, so results are independent of partitioning and row order, and Spark partially aggregates
hot keys before the shuffle. Values from 1e-9 to 1e9 need about 2,000 rows regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the ``count`` of non-negative values per group and ``bucket``. Zero maps to the null bucket."""
    bucket = ceil(log(value_column) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_column) >= 0).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. This is equivalent to sketching all the underlying values of each group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and a column per named quantile: the lowest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return (
        sketches.withColumn("share", cdf)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(
                F.min(when(col("share") >= q, bucket_value)).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
