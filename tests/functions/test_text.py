from pyspark.sql import functions as F

from cardledger.functions.text import integer_items, integer_value, prefix_before
from tests.support import make_dataframe, rows


def check(spark, column_fn, expected):
    texts_df = make_dataframe(spark, "text string", zip(expected))
    assert dict(rows(texts_df.select("text", column_fn(F.col("text"))))) == expected


def test_integer_value_parses_valid_integers_only(spark):
    valid = {
        "7": 7,
        " 007 ": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "1": 1,
    }
    invalid = [
        None,
        "",
        "TEST7",
        "7.0",
        "7e0",
        "7L",
        "\t7",
        "7\n",
        "- 7",
        "٧",
        "9223372036854775808",
    ]
    check(spark, integer_value, {**valid, **dict.fromkeys(invalid)})


def test_integer_items_deduplicates_and_skips_non_integers(spark):
    check(spark, integer_items, {"1, 01,x,,2,": [1, 2], "": [], None: None})


def test_prefix_before_returns_text_before_first_delimiter(spark):
    expected = {
        "AB_C_D": "AB",
        "AB": "AB",
        "_C": "",
        "AB  ": "AB",
        "AB _C": "AB ",
        " AB": " AB",
        None: None,
    }
    check(spark, lambda text: prefix_before(text, "_"), expected)
