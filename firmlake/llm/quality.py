"""Quality filters with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Distributions vary by group: German words are long, and forums use more symbols than newspapers. Each signal is
therefore sketched per language and source, and a document is rejected if it lies far outside its group's quartiles
(Tukey's fences). Unlike a percentile cutoff, this does not drop the tails of a clean group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from firmlake.functions.basics import let
from firmlake.llm import sketches
from firmlake.llm.text import WORD, null_to_empty, split_words
from firmlake.operators.joins import LookupTable, join_lookup
from firmlake.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
_START_BITS = 31


class QualitySignal(NamedTuple):
    """A quality metric: a SQL ``ratio`` of a document's counts, and whether to reject low or high outliers.

    ``least_spread`` is a floor on the interquartile range. Without it, a group in which most documents have no
    symbols would reject every document that has one.
    """

    name: str
    ratio: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.8, rejects_low=True),
    QualitySignal("symbols_per_word", "n_symbols / n_words", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.1),
    QualitySignal("stuttered_words", "n_stutters / n_words", 0.08),
    QualitySignal("capitals", "n_capitals / word_chars", 0.1),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.17),
)


def _find_duplicates_by_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(array: Column, element: Column, i: Column) -> Column:
        return key(element).isin(key(get(array, i - 1)), key(get(array, i + 1)))

    return let(
        sorted_array,
        lambda array: F.filter(
            array, lambda element, i: is_duplicate(array, element, i)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams of ``WINDOW_WORDS`` words that occur more than once in the text.

    Each n-gram is first packed into one integer, with its hash in the high bits and its start offset in the low
    bits. Only the few candidates with a duplicate hash are then compared by text.
    """

    def encode_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return shiftleft(ngram_hash, _START_BITS).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = pmod(code, lit(2**_START_BITS)).cast("int")
        return struct(
            concat_ws(" ", F.slice(tokens, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def count_covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(gaps, lit(0), lambda total, gap: total + gap)

    codes = transform(sequence(lit(0), size(tokens) - WINDOW_WORDS), encode_ngram)
    candidates = _find_duplicates_by_key(
        sort_array(codes), lambda code: shiftright(code, _START_BITS)
    )
    repeats = _find_duplicates_by_key(
        sort_array(transform(candidates, decode_ngram)), lambda ngram: ngram["text"]
    )
    return when(
        size(tokens) > WINDOW_WORDS, let(sort_array(repeats["start"]), count_covered)
    ).otherwise(0)


def text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text; all 0 for null."""
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


class QualityRules:
    """Fit quality thresholds to all of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) and evaluate each row.

    Each fence lies ``iqr_factor`` interquartile ranges beyond its quartile; a value exactly on a fence passes. A group
    smaller than ``min_documents`` falls back to the merged sketches of its language, then of the corpus. Null is a
    valid language or source. In any group, a document fails the base rules if it has fewer than ``MIN_WORDS`` words
    (including null or empty text) or is too repetitive. Duplicate rows are each counted and get the same result.
    Texts are never truncated, other columns may have any names, and empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        signals: Sequence[QualitySignal] = SIGNALS,
        iqr_factor: float = 3.0,
        min_documents: int = 30,
    ) -> None:
        self._docs, self._signals = docs, signals
        counts = docs.select(
            self._identity(), "lang", "source", inline(F.array(text_counts("text")))
        )
        self._counts = stage(counts, "text-counts").withColumn(
            "group", struct("lang", "source")
        )
        signal_structs = [
            expr(f"('{signal.name}' AS signal, double({signal.ratio}) AS value)")
            for signal in signals
        ]
        values = self._counts.filter("n_words > 0").select(
            "lang", "source", inline(F.array(*signal_structs))
        )
        self.sketches = stage(
            sketches.build_quantile_sketch(
                values, ["lang", "source", "signal"], "value"
            ),
            "quality-sketches",
        )
        self._fences = LookupTable(
            self._fences_per_group(iqr_factor, min_documents), "fences"
        )

    def thresholds(self) -> DataFrame:
        """Return the ``low`` and ``high`` fences per ``lang``, ``source`` and ``signal``; null means unbounded."""
        exploded = self._fences.rows.select(
            "group.*", explode("fences").alias("signal", "fence")
        )
        return exploded.select("lang", "source", "signal", "fence.*")

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, base counts, ``base_failed`` and ``kept`` flags, and ``outlying`` signals."""
        count_columns = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        return self._judged().select(
            "identity.doc_id", *count_columns, "base_failed", "kept", "outlying"
        )

    def kept_documents(self) -> DataFrame:
        """Return the rows that pass the quality rules, with all their columns."""
        rejected = LookupTable(
            self._judged().filter("NOT kept").select("identity").distinct(), "rejected"
        )
        docs = self._docs.select(struct("*").alias("doc"), self._identity())
        return rejected.join(docs, "identity", "left_anti").select("doc.*")

    @staticmethod
    def _identity() -> Column:
        """Build the document join key. Rows with equal keys get the same result, even with null or duplicate ids."""
        return expr(
            "(doc_id, xxhash64(text, lang, isnull(lang), source) AS content)"
        ).alias("identity")

    def _fences_per_group(self, iqr_factor: float, min_documents: int) -> DataFrame:
        """Compute each group's ``fences`` from the narrowest enclosing scope that has enough documents."""
        scopes = expr(
            "explode(array((0 AS width, lang, source), (1 AS width, lang, NULL AS source),"
            " (2 AS width, NULL AS lang, NULL AS source))) AS scope"
        )
        merged = sketches.merge(
            self.sketches.select(scopes, "signal", "bucket", "count"),
            ["scope", "signal"],
        )
        quartiles = sketches.estimate_quantiles(
            merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
        )

        def build_fence(signal: QualitySignal) -> Column:
            margin = iqr_factor * greatest(
                col("upper") - col("lower"), lit(signal.least_spread)
            )
            low = when(lit(signal.rejects_low), col("lower") - margin).alias("low")
            high = when(lit(signal.rejects_high), col("upper") + margin).alias("high")
            return when(col("signal") == signal.name, struct(low, high))

        eligible = quartiles.filter(
            (col("count") >= min_documents) | (col("scope.width") == 2)
        )
        entries = collect_list(
            struct("signal", coalesce(*map(build_fence, self._signals)))
        )
        fences = eligible.groupBy("scope").agg(
            map_from_entries(entries).alias("fences")
        )
        groups = (
            self.sketches.select("lang", "source")
            .distinct()
            .select(struct("*").alias("group"), scopes)
        )
        narrowest_scope_fences = expr("min_by(fences, scope.width) AS fences")
        return (
            join_lookup(groups, fences, "scope")
            .groupBy("group")
            .agg(narrowest_scope_fences)
        )

    def _judged(self) -> DataFrame:
        def flag_outlier(signal: QualitySignal) -> Column:
            value = when(col("n_words") > 0, expr(signal.ratio))
            fence = col("fences")[signal.name]
            return when((value < fence["low"]) | (value > fence["high"]), signal.name)

        base_failed = expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        )
        outlier_signals = array_compact(F.array(*map(flag_outlier, self._signals)))
        evaluated = self._fences.join(self._counts, "group", "left")
        evaluated = evaluated.withColumns(
            {"base_failed": base_failed, "outlying": outlier_signals}
        )
        return evaluated.withColumn(
            "kept", expr("NOT base_failed AND size(outlying) = 0")
        )
