"""Merge a batch into a keyed table. Keys must be unique and non-null on both sides."""

from pyspark.sql import DataFrame


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing matched rows entirely and inserting the rest.

    Only the source keys are joined to the target, so a small batch does not shuffle a large table.
    """
    unchanged_df = target_df.join(source_df.select(key), key, "left_anti")
    return source_df.selectExpr(*target_df.columns).unionByName(unchanged_df)


def not_stored(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge."""
    return source_df.join(target_df.select(key), key, "left_anti")
