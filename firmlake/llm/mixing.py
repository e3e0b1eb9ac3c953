"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is met in two steps. First, the whole source is repeated as many times as fits in the target.
The remainder is filled by a fixed-size sample whose inclusion probabilities follow document priority: documents
are ranked by random odds divided by their inclusion odds, and the lowest ranks are selected.
Sample size is measured in words, so a source misses its target by at most half a document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from firmlake.llm.text import deterministic_uniform, word_count
from firmlake.operators.joins import LookupTable, join_lookup
from firmlake.operators.windows import SplitWindow
from firmlake.sources.scratch import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        names = lit(list(weights))
        values = lit([float(weight) for weight in weights.values()])
        weight_map = map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        return sources_df.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(default))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.selectExpr("*", "source IS NULL AS unnamed", "1 AS place")
        numbered_df = SplitWindow(keyed_df, [], ["unnamed", "source"]).annotate(
            keyed_df, running=["place"]
        )
        weight = lit([float(weight) for weight in weights])[
            (col("running_place") - 1) % len(weights)
        ]
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def _water_filling_levels(items_df: DataFrame) -> DataFrame:
    """For each ``pool``, find the ``level`` at which ``least(cap, level * weight)`` sums to the pool's ``amount``.

    Items saturate in order of ``cap / weight``. Each item yields a candidate level, assuming only the items before
    it are saturated. No candidate exceeds the true level and one equals it, so the maximum is the solution.
    """
    items_df = items_df.filter("weight > 0").selectExpr(
        "pool", "amount", "cap", "weight", "cap / weight AS full_at"
    )
    steps_df = items_df.groupBy("pool", "amount", "full_at").agg(
        F.sum("cap").alias("cap"), F.sum("weight").alias("weight")
    )
    steps_df = stage(
        steps_df.withColumn("emptiest_first", -col("full_at")), "fill-steps"
    )
    cumulative_df = SplitWindow(steps_df, ["pool"], ["emptiest_first"]).annotate(
        steps_df, running=["cap", "weight"], total=["cap"]
    )
    return cumulative_df.groupBy("pool").agg(
        expr("max((amount - (total_cap - running_cap)) / running_weight) AS level")
    )


def _allocate_targets(
    sources_df: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the others by weight."""
    word_budget = total_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    sources_df = sources_df.withColumn("cap", col("source_size") * float(max_copies))
    level_row = _water_filling_levels(
        sources_df.withColumns({"pool": lit("all"), "amount": lit(float(word_budget))})
    ).first()
    target = least(
        "cap", greatest("weight", lit(0.0)) * (level_row.level if level_row else 0.0)
    )
    return sources_df.select("pool", "source_size", target.alias("target"))


class Mixture:
    """A sampling plan for ``docs`` (``doc_id``, ``text``, ``source``) that meets the target source weights.

    The mixture contains ``total_share`` times the input word count. No source contributes more than ``max_copies``
    times its own word count. ``priority`` is any positive column, such as a quality score. It defaults to the
    log of the document length, which favours full documents over stubs.

    The result depends only on the rows and the seed. Null is treated as a regular source. Documents with no words
    are never selected, and those without a positive, finite priority appear only in full copies of their source.
    Rows with a null ID derive their random draw from their text. Tied rows, such as duplicates, each count towards
    the sizes and are sampled shortest first until the budget is used up. Documents are never truncated, and all
    other columns are preserved regardless of name. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        total_share: float = 1.0,
        max_copies: int = 1,
        priority: Column | None = None,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._priority = priority
        self._seed = seed
        self._sized = stage(self._measured("doc_id"), "sizes")
        sources_df = self._sized.groupBy("pool").agg(F.sum("size").alias("source_size"))
        sources_df = stage(
            sources_df.withColumn("source", col("pool.source")), "sources"
        )
        self._plan = self._with_cuts(
            self._with_chances(
                _allocate_targets(weight_fn(sources_df), total_share, max_copies)
            )
        )

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, source size and target, words ``taken`` and ``copies``."""
        return self._with_copies(self._sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "pool.source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        allocated_df = self._with_copies(self._measured(struct("*").alias("doc")))
        return allocated_df.select(
            "doc", explode(array_repeat(lit(0), col("copies")))
        ).select("doc.*")

    def _measured(self, passthrough_col: Column | str) -> DataFrame:
        df = self._docs.select(
            passthrough_col,
            struct(col("source").alias("source")).alias("pool"),
            word_count("text").alias("size"),
            xxhash64("text").alias("content"),
            deterministic_uniform(
                self._seed, "doc_id", when(isnull("doc_id"), col("text"))
            ).alias("draw"),
            *(
                []
                if self._priority is None
                else [self._priority.cast("double").alias("priority")]
            ),
        )
        priority = log1p("size") if self._priority is None else col("priority")
        return df.withColumn(
            "priority",
            when((priority > 0) & (priority < float("inf")), priority).otherwise(0.0),
        )

    def _with_chances(self, targets: DataFrame) -> LookupTable:
        """Add each source's ``whole`` copies, ``amount`` left to sample and priority-to-probability scale ``level``."""
        targets = targets.selectExpr(
            "*", "coalesce(int(try_divide(target, source_size)), 0) AS whole"
        )
        targets = LookupTable(
            targets.selectExpr("*", "target - whole * source_size AS amount"), "targets"
        )
        priority_totals_df = self._sized.groupBy("pool", "priority").agg(
            F.sum("size").alias("cap")
        )
        levels_df = _water_filling_levels(
            targets.join(priority_totals_df, "pool").selectExpr(
                "*", "cap * priority AS weight"
            )
        )
        return LookupTable(
            targets.rows.join(levels_df, "pool", "left").fillna(0.0, ["level"]),
            "chances",
        )

    def _with_cuts(self, sampling_params: LookupTable) -> LookupTable:
        """Add each source's cutoff rank (``cut``), budget left there (``room``) and tie-break flag (``contest``)."""
        ranked_df = sampling_params.join(self._sized, "pool").select(
            "pool", "amount", "size", self._rank().alias("rank")
        )
        ranked_df = ranked_df.filter("size > 0 AND rank IS NOT NULL")
        rank_totals_df = ranked_df.groupBy("pool", "amount", "rank").agg(
            F.sum("size").alias("size"),
            F.min("size").alias("shortest"),
            count("*").alias("tied"),
        )
        cumulative_df = SplitWindow(ranked_df, ["pool"], ["rank"]).annotate(
            rank_totals_df, running=["size"]
        )
        within_budget_df = cumulative_df.selectExpr(
            "*", "amount - (running_size - size) AS room"
        ).filter("shortest / 2 < room")
        cutoff = expr(
            "max((rank AS cut, room, tied > 1 AND size > round(room) AS contest)) AS last"
        )
        cutoffs_df = (
            within_budget_df.groupBy("pool").agg(cutoff).select("pool", "last.*")
        )
        return LookupTable(
            join_lookup(sampling_params.rows, cutoffs_df, "pool", "left"), "mix-plan"
        )

    @staticmethod
    def _rank() -> Column:
        """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
        probability = least(col("level") * col("priority"), lit(1.0))
        draw = col("draw")
        return when(
            probability > 0,
            draw / (1 - draw) * try_divide(1 - probability, probability),
        )

    def _with_copies(self, doc_stats_df: DataFrame) -> DataFrame:
        """Add the ``copies`` column. Only rows tied at a cutoff are shuffled, to allocate the remaining budget."""
        df = self._plan.join(doc_stats_df, "pool", "left").withColumn(
            "sampled", self._rank() <= col("cut")
        )
        if not self._plan.rows.filter("contest").isEmpty():
            is_tied = (col("contest") & (self._rank() == col("cut"))).eqNullSafe(True)
            tied_df = stage(
                df.filter(is_tied).withColumn("place", monotonically_increasing_id()),
                "tied-rows",
            )
            tied_df = SplitWindow(
                tied_df, ["pool"], ["size", "draw", "content", "place"]
            ).annotate(tied_df, running=["size"])
            tied_df = tied_df.withColumn(
                "sampled", expr("running_size - size / 2 < room")
            )
            df = df.filter(~is_tied).union(tied_df.select(df.columns))
        return df.withColumn(
            "copies", expr("if(size > 0, whole + int(sampled IS TRUE), 0)")
        )
