"""Trigram similarity self-join that uses prefix filtering to avoid comparing all pairs (Xiao et al., 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    col,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    try_divide,
)

from firmlake.operators.joins import join_lookup, prevent_broadcast
from firmlake.sources.scratch import stage

# Candidate filters lower the threshold by this margin so rounding errors cannot drop a pair exactly at the threshold.
_ROUNDING_MARGIN = 1e-9


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the lowercased text."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"(?s)\G(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )


def _prefix_trigrams(df: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix trigrams, at least one of which it must share with any similar text.

    A text's ``size`` trigrams are sorted by frequency within its block, and ``rest`` counts those from ``token``
    onwards. Trigrams unique to one text are dropped. Each remaining one sets a bit in the text's ``marks`` bitmap.
    """
    texts_df = stage(
        df.select("block", "text")
        .distinct()
        .withColumn("id", monotonically_increasing_id()),
        "texts",
    )
    text_trigrams = trigrams(col("text"))
    tokens_df = texts_df.withColumn("gram", explode(text_trigrams)).selectExpr(
        "id", "xxhash64(block, gram) AS token"
    )
    shared_tokens_df = tokens_df.groupBy("token").count().filter("count > 1")
    token_counts_df = join_lookup(
        tokens_df, prevent_broadcast(shared_tokens_df), "token"
    )
    sorted_tokens_df = token_counts_df.groupBy("id").agg(
        expr("sort_array(collect_list((count, token))).token AS tokens"),
        expr("bit_or(shiftleft(1L, int(token & 63))) AS marks"),
    )
    tokenized_df = texts_df.withColumn("size", size(text_trigrams)).join(
        prevent_broadcast(sorted_tokens_df), "id"
    )
    exploded_df = tokenized_df.selectExpr(
        "block", "text", "size", "marks", "size(tokens) AS shared", "posexplode(tokens)"
    )
    prefix_df = exploded_df.filter(f"shared - pos >= {threshold}D * size")
    return prefix_df.selectExpr(
        "block", "text", "size", "marks", "col AS token", "shared - pos AS rest"
    )


def candidate_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Generate a superset of the similar pairs in each ``block``, with ``text_a < text_b``. May contain duplicates.

    Similar texts overlap enough that their rarest shared trigram must be in both prefixes. Only prefix trigrams
    are used as join keys, so common terms such as "Management Limited" generate no candidates. Each differing bit
    in the ``marks`` bitmaps implies a trigram that only one text has, and pairs with too many are pruned.
    """
    threshold -= _ROUNDING_MARGIN
    overlap_ratio = threshold / (1 + threshold)
    prefix_df = stage(_prefix_trigrams(df, threshold), "rare-trigrams")
    shorter_df = prefix_df.filter(f"rest >= {2 * overlap_ratio}D * size").alias("a")
    longer_df = prefix_df.alias("b")
    bitmap_filter = (
        f"bit_count(a.marks ^ b.marks) <= {1 - 2 * overlap_ratio}D * (a.size + b.size)"
    )
    positional_filter = f"least(a.rest, b.rest) >= {overlap_ratio}D * (a.size + b.size)"
    return (
        shorter_df.join(prevent_broadcast(longer_df), ["block", "token"])
        .filter(
            f"{bitmap_filter} AND {positional_filter} AND (a.size, a.text) < (b.size, b.text)"
        )
        .selectExpr(
            "block",
            "least(a.text, b.text) AS text_a",
            "greatest(a.text, b.text) AS text_b",
        )
    )


def similar_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Find exactly the pairs of distinct ``text`` values per ``block`` with trigram Jaccard >= ``threshold``.

    Returns ``block``, ``text_a``, ``text_b`` and ``similarity``, with ``text_a < text_b``. Requires ``threshold > 0``.
    """
    similarity = jaccard(trigrams(col("text_a")), trigrams(col("text_b")))
    # The explode stops Spark from pushing this expensive predicate into the join, ahead of the cheap filters.
    pairs_df = candidate_pairs(df, threshold).withColumn(
        "similarity", explode(array(similarity))
    )
    return pairs_df.filter(col("similarity") >= threshold).distinct()
