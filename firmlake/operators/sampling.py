"""Sample a table like a paginated listing, by taking the top rows under multiple sort orders."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from firmlake.operators.joins import join_lookup
from firmlake.sources.scratch import stage

# Reduction factor per pass: a chunk holds about this many times the rows that its sort orders can select.
CHUNK_FACTOR = 16


class SortOrder(NamedTuple):
    """A sort column and direction."""

    column: str
    descending: bool = False


def plan_sort_orders(
    key: str, sort_columns: Sequence[str], max_orders: int
) -> list[SortOrder]:
    """Return up to ``max_orders`` sort orders: the default by ``key``, then each column ascending and descending."""
    column_orders = [
        SortOrder(column, descending)
        for column in sort_columns
        for descending in (False, True)
    ]
    return [SortOrder(key), *column_orders][:max_orders]


def _top_indices_sql(order: SortOrder, limit: int) -> str:
    """Build SQL for the indices of the top ``limit`` rows by ``order`` in the key-sorted ``members`` array."""
    sort_key = "value, -i" if order.descending else "value IS NULL, value"
    sort_entries_sql = (
        f"transform(members.{order.column}, (value, i) -> ({sort_key}, i AS place))"
    )
    return f"slice(sort_array({sort_entries_sql}, {not order.descending}), 1, {limit}).place"


def _top_rows_per_chunk(
    df: DataFrame,
    chunk_cols: Sequence[str],
    key: str,
    orders: Sequence[SortOrder],
    limit: int,
) -> DataFrame:
    """Select each chunk's top rows under every sort order in its ``route``. A chunk must fit in a single array."""
    fields_sql = ", ".join(dict.fromkeys([key, *(order.column for order in orders)]))
    cases_sql = " ".join(
        f"WHEN {index} THEN {_top_indices_sql(order, limit)}"
        for index, order in enumerate(orders)
    )
    indices_sql = f"flatten(transform(route, leg -> CASE leg {cases_sql} END))"
    dedup_sql = "transform(array_distinct(places), i -> (members[i] AS member, array_position(places, i) - 1 AS at))"
    return (
        df.groupBy(*chunk_cols)
        .agg(expr(f"sort_array(collect_list(struct({fields_sql}))) AS members"))
        .selectExpr(*chunk_cols, "members", f"{indices_sql} AS places")
        .selectExpr(
            *chunk_cols,
            f"least(size(members), {limit}) AS per_leg",
            f"inline({dedup_sql})",
        )
        .selectExpr(
            *chunk_cols,
            "member.*",
            "int(at DIV per_leg) + 1 AS leg",
            "int(at % per_leg) + 1 AS leg_rank",
        )
    )


def sample_by_sort_orders(
    df: DataFrame,
    group_col: str,
    key: str,
    orders: Sequence[SortOrder],
    limit: int,
    routes_df: DataFrame | None = None,
) -> DataFrame:
    """Return the keys that rank in the top ``limit`` rows of their group under any sort order.

    Groups must be non-null and keys unique within a group. By default, every group uses all ``orders`` in sequence.
    With ``routes_df``, only the listed groups are sampled, each by its ``route``: an array of indices into ``orders``.

    Nulls sort last in both directions, and ties go to the lower key. Each key appears once, with the route position
    of the first sort order that selects it (``leg``), its ``leg_rank`` there (both 1-based) and its ``group_size``.

    All sort orders share one shuffle: each group is collected into an array, which is sorted once per order.
    Oversized groups are first hash-partitioned into chunks. A row outside the top of its chunk cannot be in the
    top of its group, so each pass keeps only the selected rows, until a single chunk remains.
    """
    chunk_size = CHUNK_FACTOR * limit * len(orders)
    sizes_df = df.groupBy(group_col).agg(expr("count(*) AS group_size"))
    sizes_df = (
        sizes_df.withColumn("route", lit(list(range(len(orders)))))
        if routes_df is None
        else sizes_df.join(routes_df, group_col)
    )
    sizes_df = stage(sizes_df, "group-sizes")
    max_group_size = sizes_df.selectExpr("max(group_size)").first()[0] or 0
    group_keys = [group_col, "group_size", "route"]
    columns = list(
        dict.fromkeys([*group_keys, key, *(order.column for order in orders)])
    )

    candidates_df = join_lookup(df, sizes_df, group_col).selectExpr(*columns)
    reduction = 1
    small_df = candidates_df.filter(f"group_size <= {chunk_size}")
    large_df = candidates_df.filter(f"group_size > {chunk_size}")
    while max_group_size > chunk_size * reduction:
        chunk_id = expr(
            f"pmod(xxhash64({key}, {reduction}), ceil(group_size / {chunk_size * reduction}))"
        )
        large_df = _top_rows_per_chunk(
            large_df.withColumn("chunk", chunk_id),
            [*group_keys, "chunk"],
            key,
            orders,
            limit,
        )
        candidates_df = small_df.union(large_df.selectExpr(*columns))
        reduction = reduction * CHUNK_FACTOR
    return _top_rows_per_chunk(candidates_df, group_keys, key, orders, limit).select(
        group_col, key, "leg", "leg_rank", "group_size"
    )
