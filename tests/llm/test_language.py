"""Test cross-parsing against a substring-search reference, and check held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from firmlake.llm import automata
from firmlake.llm.jobs import identify_languages
from firmlake.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    get_final_plan,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    for start in range(0, len(text), automata.CHUNK_BYTES):
        chunk = text[start : start + automata.CHUNK_BYTES]
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in reference:
                length += 1
            chunk = chunk[length:]
            phrase_count = phrase_count + 1
    return phrase_count


def test_packed_automata_find_longest_matches():
    rng = random.Random(1)
    references = [
        b"",
        b"a",
        b"ab" * 300,
        bytes(rng.choices(b"abc", k=900)),
        rng.randbytes(3000),
    ]
    references.append(generate_text(1, 900, "cc").encode())
    texts = [
        b"",
        b"z",
        *references,
        *(bytes(rng.choices(b"abc\x00\xff", k=n)) for n in (5, 1024, 1025, 4000)),
    ]
    transition_tables = [
        automata.pack_transitions(automata.build_suffix_automaton(reference))
        for reference in references
    ]
    phrase_counts = automata.count_phrases(
        np.concatenate(transition_tables),
        np.cumsum([0, *map(len, transition_tables)])[:-1],
        texts,
    )
    assert phrase_counts.tolist() == [
        [reference_phrase_count(text, reference) for reference in references]
        for text in texts
    ]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(data_root / "sf0.01", "documents")
    }
    predictions = collect_records(identify_languages(spark, str(data_root / "sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit on an imbalanced corpus: one language has 1,000 times the text of another, mostly duplicates."""
    rows = [(n, generate_text(min(n, 200), 100, "aa"), "aa", None) for n in range(1000)]
    rows += [
        (0, generate_text(0, 100, "bb"), "bb", None),
        (0, generate_text(0, 5000, "cc"), "cc", None),
        (0, "1 2 3", "dd", None),
    ]
    return LanguageIdentifier.fit(documents(spark, rows))


def test_predict_handles_class_imbalance_and_avoids_shuffle(spark, identifier):
    rows = [
        (n, generate_text(5000 + n, 12, lang).upper(), "wrong", lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    predictions_df = identifier.predict(documents(spark, rows))
    assert identifier.languages == ["aa", "bb", "cc"]
    assert [lang for _, lang, _ in collect_sorted_tuples(predictions_df)] == [
        row[3] for row in rows
    ]
    assert "Exchange" not in get_final_plan(predictions_df)


def test_predict_uses_full_text(spark, identifier):
    text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 60_000, 'cc')}"
    assert (
        collect_sorted_tuples(
            identifier.predict(documents(spark, [(1, text, None, None)]))
        )[0][1]
        == "cc"
    )


def test_handles_edge_case_documents(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    identifier = LanguageIdentifier.fit(docs)
    predictions = collect_sorted_tuples(identifier.predict(docs))
    assert len(predictions) == len(make_edge_case_documents())
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0.0) for n in (1, 2, 3, 2**63 - 1)
    ]
    identified_df = identifier.keep_identified(docs, min_score=0.3)
    assert identified_df.dtypes == docs.dtypes and [
        row[0] for row in collect_sorted_tuples(identified_df)
    ] == [None, -10, 4, 5, 6, 7, 7, 8]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = documents(
        spark, [(1, "same words", "y", None), (2, "same words", "x", None)]
    )
    identifier = LanguageIdentifier.fit(docs)
    assert collect_sorted_tuples(identifier.predict(docs)) == [
        (1, "x", 0.0),
        (2, "x", 0.0),
    ]
    assert identifier.keep_identified(docs).isEmpty()


def test_handles_empty_training_set(spark):
    identifier = LanguageIdentifier.fit(documents(spark, []))
    docs = documents(spark, [(1, "words", None, None), (2, "42", None, None)])
    assert collect_sorted_tuples(identifier.predict(documents(spark, []))) == []
    assert collect_sorted_tuples(identifier.predict(docs)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [
        row[0] for row in collect_sorted_tuples(identifier.keep_identified(docs))
    ] == [1]
