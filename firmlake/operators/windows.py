"""Skew-tolerant ordered window functions.

A standard window sorts each group in a single task. This module samples the data to detect hot groups
and range-partitions them into blocks at sampled split points. The window is evaluated per block, and
cross-block state (partial sums, boundary values) is joined in from a summary with one row per block.
Falls back to a standard window when there are no hot groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from firmlake.functions.basics import bisect_right

MAX_SPLIT_POINTS = 4096
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _wrap_in_struct(name: str) -> Column:
    """Wrap a column in a struct so that lag/lead can distinguish a null value from a missing row."""
    return expr(f"named_struct('value', {name})")


def _running_sum(name: str, window: WindowSpec, frame_end: int) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, frame_end))


def _sample_split_points(
    positions: DataFrame, group_key: Column, order: Sequence[str]
) -> list[Row]:
    """Sample up to ``MAX_SPLIT_POINTS`` points that split hot groups into evenly sized blocks.

    Each returned row holds the position as JSON and the hash of its group key.
    """
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = (
        min(_BLOCKS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS)
        * _SAMPLES_PER_BLOCK
    )
    row_count = positions.count()
    if row_count <= sample_size:
        return []
    group_window = Window.partitionBy(group_key).orderBy(*order)
    return (
        positions.sample(sample_size / row_count, seed=1)
        .limit(sample_size)
        .select(
            to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("position"),
            xxhash64(group_key).alias("group"),
            row_number().over(group_window).alias("before"),
            count("*")
            .over(group_window.rowsBetween(1, _SAMPLES_PER_BLOCK))
            .alias("after"),
        )
        .filter(f"before % {_SAMPLES_PER_BLOCK} = 0 AND after = {_SAMPLES_PER_BLOCK}")
        .collect()
    )


class SplitWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    The constructor eagerly counts and samples ``reference_df``. The sample affects only block balance, not
    correctness, so ``reference_df`` may be a cheaper DataFrame than the one being annotated.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        self._group = struct(lit(0), *keys)
        positions = reference_df.select(*keys, *order)
        split_points = _sample_split_points(positions, self._group, order)
        points_json = lit(f"[{','.join(point.position for point in split_points)}]")
        self._cuts = sort_array(
            from_json(points_json, ArrayType(positions.schema), _JSON_TIMESTAMP_OPTIONS)
        )
        self._hot_groups = sorted({point.group for point in split_points})
        self._cut_count = len(split_points)

    def _is_hot(self) -> Column:
        return xxhash64(self._group).isin(self._hot_groups)

    def block(self) -> Column:
        """Return the row's block index, or 0 outside hot groups.

        The index is the number of split points at or before the row, found by binary search.
        """
        if not self._hot_groups:
            return lit(0)
        position = struct(*self._keys, *self._order)
        return when(
            self._is_hot(), bisect_right(self._cuts, position, self._cut_count)
        ).otherwise(0)

    def annotate(
        self,
        df: DataFrame,
        *,
        running: Sequence[str] = (),
        total: Sequence[str] = (),
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """Add window function columns. For an input column ``x``, each argument adds:

        running:    ``running_x``, the cumulative sum of ``x`` including the current row.
        total:      ``total_x``, the sum of ``x`` over the group.
        previous:   ``previous_x``, the value in the previous row (lag); null in the first row.
        following:  ``following_x``, the value in the next row (lead); null in the last row.

        Summed columns must not contain nulls.
        """
        blocks = df.withColumns({"_group": self._group, "_block": self.block()})
        window = Window.partitionBy(*self._keys, "_block").orderBy(*self._order)
        sum_cols = {
            f"running_{name}": _running_sum(name, window, Window.currentRow)
            for name in running
        }
        sum_cols |= {
            f"total_{name}": _running_sum(name, window, Window.unboundedFollowing)
            for name in total
        }
        offset_cols = {
            f"previous_{name}": lag(_wrap_in_struct(name)).over(window)
            for name in previous
        }
        offset_cols |= {
            f"following_{name}": lead(_wrap_in_struct(name)).over(window)
            for name in following
        }
        partial_df = blocks.withColumns(sum_cols | offset_cols)
        if not self._hot_groups:
            return partial_df.selectExpr(
                *df.columns,
                *sum_cols,
                *(f"{name}.value AS {name}" for name in offset_cols),
            )

        # Safe to broadcast: each split point adds one block and at most one group (<= ``2 * MAX_SPLIT_POINTS`` rows).
        carryover = self._from_other_blocks(
            blocks.filter(self._is_hot()), running, total, previous, following
        )
        return partial_df.join(
            broadcast(carryover), ["_group", "_block"], "left"
        ).selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_carried.{name}, 0) AS {name}" for name in sum_cols),
            *(
                f"coalesce({name}, _carried.{name}).value AS {name}"
                for name in offset_cols
            ),
        )

    def _from_other_blocks(
        self,
        blocks: DataFrame,
        running: Sequence[str],
        total: Sequence[str],
        previous: Sequence[str],
        following: Sequence[str],
    ) -> DataFrame:
        """Return one row per block with the partial sums and boundary values from its group's other blocks."""
        sort_key = struct(*self._order)
        block_summary = blocks.groupBy("_group", "_block").agg(
            *(
                F.sum(name).alias(f"sum_{name}")
                for name in dict.fromkeys([*running, *total])
            ),
            *(
                max_by(_wrap_in_struct(name), sort_key).alias(f"last_{name}")
                for name in previous
            ),
            *(
                min_by(_wrap_in_struct(name), sort_key).alias(f"first_{name}")
                for name in following
            ),
        )
        group_window = Window.partitionBy("_group").orderBy("_block")
        carryover = {
            f"running_{name}": _running_sum(f"sum_{name}", group_window, -1)
            for name in running
        }
        for name in total:
            group_total = _running_sum(
                f"sum_{name}", group_window, Window.unboundedFollowing
            )
            carryover[f"total_{name}"] = group_total - col(f"sum_{name}")
        carryover |= {
            f"previous_{name}": lag(f"last_{name}").over(group_window)
            for name in previous
        }
        carryover |= {
            f"following_{name}": lead(f"first_{name}").over(group_window)
            for name in following
        }
        return block_summary.withColumns(carryover).select(
            "_group", "_block", struct(*carryover).alias("_carried")
        )
