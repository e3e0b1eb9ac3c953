"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily parsed into the longest
phrases that occur in a reference. The correct language gives the longest matches and therefore the fewest
phrases. Longer references match more by chance, so each phrase is weighted by the bits needed to encode it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    struct,
    when,
)

from firmlake.functions.basics import ColumnOrName
from firmlake.llm.automata import (
    MAX_TEXT_BYTES,
    count_phrases,
    pack_transitions,
    build_suffix_automaton,
)
from firmlake.llm.batches import limit_arrow_batch_size
from firmlake.llm.text import sampling_threshold, deterministic_uniform
from firmlake.operators.joins import LookupTable
from firmlake.operators.ranking import keep_first, top_n_per_group
from firmlake.sources.scratch import stage

UNDETERMINED = "und"

# Training data limits. References shrink when there are many languages, keeping the model under 500 MB.
REFERENCE_BYTES = 2**17
TOTAL_REFERENCE_BYTES = 2**24
REFERENCE_DOCUMENTS = 1000

# Documents longer than this fraction of a reference are used last, so no single document dominates.
_LONG_TEXT_FRACTION = 1 / 16
_BITS_PER_BYTE = 8
_SPACE_BYTE = ord(" ")
# ASCII digits, punctuation and whitespace carry no language signal, so map them to spaces.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters else _SPACE_BYTE
    for byte in range(256)
)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and put one space around each word. Null texts and texts without letters become empty."""
    lowered = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None
    ).cast(pa.large_binary())
    return [
        (
            b" %s " % b" ".join(text.translate(_NON_LETTER_TO_SPACE).split())
            if text
            else b""
        )
        for text in lowered.to_pylist()
    ]


def _select_reference_documents(
    docs: DataFrame, reference_bytes: int
) -> tuple[DataFrame, int]:
    """Sample distinct texts in hash order to fill each language's reference; return them and its byte limit."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.selectExpr(
        "string(lang) AS lang", "text", "xxhash64(lang, text) AS content"
    )
    texts = stage(
        labelled.selectExpr(
            "lang", "content", "octet_length(text) AS bytes"
        ).distinct(),
        "labelled-texts",
    )
    num_languages = texts.select("lang").distinct().count()
    max_bytes = max(
        min(reference_bytes, TOTAL_REFERENCE_BYTES // max(num_languages, 1)), 1
    )

    texts = texts.withColumn("is_long", col("bytes") > max_bytes * _LONG_TEXT_FRACTION)
    counted = LookupTable(
        texts.groupBy("lang", "is_long").count(), "language-sizes"
    ).join(texts, ["lang", "is_long"])
    sample_key = deterministic_uniform(0, "content")
    candidates = counted.filter(
        sample_key < sampling_threshold(REFERENCE_DOCUMENTS, col("count"))
    )
    ranked = top_n_per_group(
        candidates, ["lang"], ["is_long", sample_key], REFERENCE_DOCUMENTS, "place"
    )
    offset = F.sum("bytes").over(Window.partitionBy("lang").orderBy("place")) - col(
        "bytes"
    )
    # Oversample slightly because normalization shortens the texts.
    sampled = (
        ranked.withColumn("before", offset)
        .filter(col("before") < 1.25 * max_bytes)
        .select("content", "place")
    )
    return (
        keep_first(
            LookupTable(sampled, "references").join(labelled, "content"),
            ["lang", "place"],
            ["text"],
        ),
        max_bytes,
    )


def _build_automaton(texts: pa.Table, max_bytes: int) -> pa.Table:
    reference = b"".join(
        _normalize_texts(texts.sort_by("place")["text"].combine_chunks())
    )[:max_bytes]
    slots = pack_transitions(build_suffix_automaton(reference))
    return pa.table(
        {
            "lang": texts["lang"][:1],
            "length": [len(reference)],
            "slots": [slots.tobytes()],
        }
    )


def _predict_language(
    texts: pa.Array, languages: list[str], automata: tuple[np.ndarray, ...]
) -> pa.StructArray:
    """Return the lowest-entropy language and its relative margin over the runner-up (raw bytes if there is none)."""
    normalized = _normalize_texts(texts)
    sizes = np.fromiter(map(len, normalized), np.int64, len(normalized))
    best = np.full(len(normalized), len(languages))
    score = np.zeros(len(normalized))
    if languages:
        slots, base_offsets, phrase_bits = automata
        bits = count_phrases(slots, base_offsets, normalized) * phrase_bits
        baseline_bits = (
            np.partition(bits, 1, axis=1)[:, 1]
            if len(languages) > 1
            else sizes * _BITS_PER_BYTE
        )
        has_text = sizes > 0
        best[has_text] = bits[has_text].argmin(axis=1)
        score[has_text] = np.maximum(
            1 - bits[has_text].min(axis=1) / baseline_bits[has_text], 0
        )
    return pa.StructArray.from_arrays(
        [pa.array([*languages, UNDETERMINED]).take(best), score], ["lang_pred", "score"]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Identifies the language of documents of any length from their full text alone. Prediction needs no shuffle.

    Extra input columns may have any name, and empty input returns no rows.
    """

    languages: list[str]
    automata: Broadcast

    @classmethod
    def fit(
        cls, docs: DataFrame, reference_bytes: int = REFERENCE_BYTES
    ) -> "LanguageIdentifier":
        """Train on at most ``reference_bytes`` of ``text`` per ``lang``, sampled across all of ``docs``.

        Rows with a null language or no letters are skipped, and duplicate texts count once.
        """
        if reference_bytes > MAX_TEXT_BYTES:
            raise ValueError(f"A reference holds at most {MAX_TEXT_BYTES} bytes")
        limit_arrow_batch_size(docs.sparkSession)
        texts, max_bytes = _select_reference_documents(docs, reference_bytes)
        models_df = (
            texts.select("lang", "place", make_valid_utf8("text").alias("text"))
            .groupBy("lang")
            .applyInArrow(
                lambda group: _build_automaton(group, max_bytes),
                "lang string, length bigint, slots binary",
            )
        )
        models = sorted(models_df.collect(), key=lambda model: model.lang)
        slots = [np.frombuffer(model.slots, np.uint32) for model in models]
        automata = (
            np.concatenate([np.empty(0, np.uint32), *slots]),
            np.cumsum([0, *map(len, slots)])[:-1],
            # A phrase is encoded as its offset in the reference plus the byte that ends the match.
            np.log2([max(model.length, 1) for model in models]) + _BITS_PER_BYTE,
        )
        return cls(
            [model.lang for model in models],
            docs.sparkSession.sparkContext.broadcast(automata),
        )

    def verdict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred`` and a confidence ``score``, from 0 for a tie towards 1 for a clear match.

        Ties resolve to the first language in code point order. Null texts and texts without letters get ``und``
        with score 0, as does every text if the model has no languages.
        """
        languages = self.languages
        automata = self.automata

        @arrow_udf("lang_pred string, score double")
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield _predict_language(texts, languages, automata.value)

        return cross_parse(make_valid_utf8(text))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates."""
        return docs.select("doc_id", self.verdict("text").alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.02) -> DataFrame:
        """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns.

        A model with no languages cannot score texts, so it only drops those without letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        scored = docs.select(
            struct("*").alias("doc"), self.verdict("text").alias("verdict")
        )
        is_confident = (col("verdict.lang_pred") != UNDETERMINED) & (
            col("verdict.score") >= min_score
        )
        return scored.select(inline(when(is_confident, array("doc"))))
