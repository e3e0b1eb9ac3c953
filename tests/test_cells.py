"""Test the cell and postcode functions with known examples and fuzz them against Python reference parsers."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import lit

from firmlake.functions import cells, codes
from firmlake.functions.basics import percent_of
from tests import hostile
from tests.brute_force import cells as brute
from tests.support import (
    evaluate_expression,
    create_dataframe,
    settings,
    collect_sorted_tuples,
)

EXAMPLES = {
    cells.filled: {"–": None, "": None, None: None, "-": "-", " ": " ", "– ": "– "},
    cells.parse_money: {
        "£1,234": 1234,
        "£8.2m": 8199999,
        "£1.005k": 1004,
        "-£5.5k": -5500,
        "£3bn": 3,
        "£2M": 2,
        "£9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [
                "£12.5",
                "£",
                "£1-2k",
                "£9223372036854775808",
                "£9223372036854775808x",
                "",
                None,
            ]
        ),
    },
    cells.parse_money_exactly: {
        "£8.2m": 8200000,
        "£1.005k": 1005,
        "-£.0009k": 0,
        f"£1.{'9' * 60}k": 1999,
        "£k": None,
    },
    cells.has_unknown_unit: {"£3bn": True, "£2K": True, "£2k": False, "£2": False},
    cells.parse_percent: {
        "12.5%": 0.125,
        "-3%": -0.03,
        "1,250%": 12.5,
        "n/a": None,
        "1.2.3%": None,
        "9" * 400: None,
    },
    cells.parse_number: {
        "5.": 5.0,
        "-.5": -0.5,
        "1,000": None,
        "1e3": None,
        "3\n": None,
        "9" * 400: None,
    },
    cells.parse_date: {
        **dict.fromkeys(
            ["1 Jan 2020", "01 JAN 2020", " 01  jan\t2020 "], date(2020, 1, 1)
        ),
        **dict.fromkeys(
            ["31 Feb 2020", "1 January 2020", "1 Sep 20", "2020-01-01", None]
        ),
    },
    cells.date_text: {
        "7 Mar 2019": "2019-03-07 00:00:00",
        "31 Feb 2020": "31 Feb 2020",
        "": "",
        None: None,
    },
    cells.parse_count: {
        "1,234 Companies": 1234,
        "12Companies 5": 12,
        " 12 Companies": None,
        "Companies": None,
    },
    cells.name_part: {
        "Acme Ltd  1 High St": "Acme Ltd",
        "Acme Ltd": "Acme Ltd",
        "A   B": "A",
        "  B": "",
    },
    cells.address_part: {
        "Acme  1 High St": "1 High St",
        "Acme Ltd": None,
        "A  B  C": "B  C",
        "A   B": " B",
        "A  ": "",
    },
    cells.has_extra_parts: {
        "A  B  C": True,
        "A    B": True,
        "A   B": False,
        None: False,
    },
    cells.director_names: {
        "Ann Bo, ann bo ,,Cy\t": ["ANN BO", "CY\t"],
        " , ": [],
        None: [],
    },
    codes.postcode_of_address: {
        "1 High St, Ely, al2 3bj": "AL2-3BJ",
        "AL2  3BJ": "-3BJ",
        "AL2": None,
        "–": None,
    },
    codes.outward_of: {"al2-3bj": "AL2", "al2": "AL2", "-3bj": ""},
    codes.area_of: {"se14-0zz": "SE", "9z": ""},
    codes.code_in_url: {
        "h/postcode/a-b/more": "a-b",
        "h/postcode/a-b?x=1": "a-b?x=1",
        "h/postcode/": "",
        "h/postcodes/": None,
    },
    codes.listing_url: {
        "AL2-3BJ": "https://directory.example/explorer/postcode/al2-3bj"
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_known_examples(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(
            zip(
                examples,
                evaluate_expression(spark, function("text"), examples),
                strict=True,
            )
        )
        == examples
    )


def _generate_mutations(texts: list[str]) -> list[str]:
    """Return the input texts plus random variants with one character inserted or replaced."""
    rng = Random(3)
    mutations = []
    for text in rng.choices(texts, k=3000):
        position = rng.randint(0, len(text))
        mutations.append(
            text[:position]
            + rng.choice("0129.,-+ \tkmeEdfK£%–")
            + text[position + rng.randint(0, 1) :]
        )
    return texts + mutations


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "plain", "texts"),
    [
        (cells.parse_money, brute.money, hostile.MONEY),
        (cells.parse_money_exactly, brute.exact_money, hostile.MONEY),
        (cells.parse_percent, brute.percent, hostile.PERCENTS),
        (cells.parse_number, brute.number, hostile.NUMBERS),
        (cells.parse_date, brute.day, hostile.DATES),
        (cells.parse_count, brute.count, hostile.HEADINGS),
    ],
)
def test_parsers_match_python_reference_on_malformed_cells(
    spark, function, plain, texts, ansi
):
    texts = _generate_mutations(texts)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_expression(spark, function("text"), texts)
    assert {
        text: value
        for text, value in zip(texts, actual, strict=True)
        if value != plain(text)
    } == {}


def test_compose_code_omits_hyphen_without_inward_code(spark):
    assert evaluate_expression(
        spark, codes.compose_code(lit("al2"), "text"), ["3bj", None]
    ) == ["al2-3bj", "al2"]


def test_percent_of_rounds_half_to_even(spark):
    cases = [
        (1, 0, None),
        (1, 800, 0.12),
        (1, 4000, 0.02),
        (3, 800, 0.38),
        (34, 55, 61.82),
    ]
    df = create_dataframe(spark, "part bigint, whole bigint, expected double", cases)
    assert (
        collect_sorted_tuples(df.select("part", "whole", percent_of("part", "whole")))
        == cases
    )
