"""Exact medians that, unlike Spark's built-in ``median``, never collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from firmlake.operators.windows import SplitWindow


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``median_<measure>`` per group: the middle value, or the mean of the two middle values.

    Nulls and NaNs are ignored, and groups with no values are omitted. Values are aggregated into
    frequency counts, and a cumulative count over the distinct values locates the median.
    """
    values_df = (
        df.selectExpr(*keys, *(f"double({name}) AS {name}" for name in measures))
        .unpivot(list(keys), list(measures), "measure", "value")
        .filter("NOT isnan(value) AND value IS NOT NULL")
    )
    counts_df = values_df.groupBy(*keys, "measure", "value").agg(count("*").alias("n"))
    totals_df = SplitWindow(values_df, [*keys, "measure"], ["value"]).annotate(
        counts_df, running=["n"], total=["n"]
    )
    middle_values_df = totals_df.filter(
        "2 * running_n >= total_n AND 2 * (running_n - n) <= total_n"
    )
    return middle_values_df.groupBy(*keys).agg(
        *(
            expr(f"avg(value) FILTER (WHERE measure = '{name}') AS median_{name}")
            for name in measures
        )
    )
