"""Word tokenisation and deterministic sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    xxhash64,
)

from firmlake.functions.basics import ColumnOrName, as_column

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_RANDOM_BITS = 52


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return size(split_words(text)).cast("bigint")


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom value in the open interval (0, 1) that depends only on the seed and the keys.

    A task retried after an executor failure therefore produces the same values.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _RANDOM_BITS)
    return (bits + 0.5) / float(2**_RANDOM_BITS)


def sampling_threshold(
    sample_size: int, population_size: int | Column
) -> float | Column:
    """Return a high-probability upper bound on the lowest ``sample_size`` of ``population_size`` uniform values."""
    return (2 * sample_size + 100) / population_size


def sample_fixed_size(df: DataFrame, sort_key: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``sort_key``, a ``deterministic_uniform`` value.

    Rows are prefiltered at the scan, so the number sorted depends on the sample size rather than the input size.
    """
    return (
        df.filter(sort_key < sampling_threshold(sample_size, max(df.count(), 1)))
        .orderBy(sort_key)
        .limit(sample_size)
    )
