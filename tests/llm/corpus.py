"""Small test corpora of synthetic text generated from syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi sa".split(),
    "bb": "schl ach ung ber keit öch ein zwe pf ig".split(),
    "cc": "ло ми ра ту ве ска про ны жи до".split(),
}

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "doc row size count rank place draw pool group identity verdict score fingerprint bucket content tokens copy"
    " length start findings kept n_words weight target copies partition ends offset host template main"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, rare characters, ties and duplicates."""
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \t\r\n\x0b\x0c", None, None),
        (4, generate_text(4, 60_000), "aa", "web"),
        (5, generate_text(5, 40), None, "web"),
        (6, generate_text(6, 40, "bb"), "bb", None),
        (7, generate_text(7, 30), "aa", "web"),
        (7, generate_text(7, 30), "aa", "web"),
        (8, generate_text(7, 30), "aa", "books"),
        (None, generate_text(9, 25), "aa", "web"),
        (-10, "Éa\u00a0b \U0001f600 \x00 İ \u2028 x\x1fy", "aa", "Ü"),
        (2**63 - 1, "12 34 ### 56", "aa", ""),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CLASHING_NAMES})
