import pytest
from pyspark.sql import functions as F

from tabflow.functions import text
from tests.support import evaluate_expression

CASES = {
    "text_between": (
        lambda col: text.text_between(col, ", ", "."),
        {
            "Vale, the Countess. of Ash": "the Countess",
            "St. Vale, . X": "",
            "Vale, Mr Jo": None,
            "Vale,Mr. Jo": None,
        },
    ),
    "dotted_word": (
        text.dotted_word,
        {
            "Vale, the Countess. of Ash": "Countess",
            "St. Vale, Mré. J. Jo": "J",
            "No Title": None,
        },
    ),
    "leading_field": (
        text.leading_field,
        {" ŽIŽKA , Mr. A, B": " žižka ", "No Comma": "no comma", ",x": ""},
    ),
    "token_prefix": (
        lambda col: text.token_prefix(col, "U0"),
        {
            "PC 100": "PC",
            " \t200 x": "U0",
            "LINE": "LINE",
            "200D": "200D",
            "١٢": "١٢",
            " ": None,
        },
    ),
    "number_or_default": (
        text.number_or_default,
        {
            "PC 100": 0,
            " 0200\t": 200,
            "-1.5": -1.5,
            "1e3": 0,
            "200D": 0,
            "NaN": 0,
            "1 2": 0,
            "1" + "0" * 30: 1e30,
        },
    ),
    "first_character": (
        lambda col: text.first_character(col, "0"),
        {"c24": "c", "𠀋1": "𠀋", "": "0", None: "0"},
    ),
    "number_parity": (
        text.number_parity,
        {"C24 C25": 2, "F G73": 1, "9" * 50 + "0": 2, "T": 0, "٣": 0, None: 0},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    func, expected = CASES[name]
    assert evaluate_expression(
        spark, func(F.col("text")), list(expected), "text string"
    ) == list(expected.values())
