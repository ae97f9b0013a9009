import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions.money import (
    money_average,
    percent,
    truncated_percent,
    round_to_int,
)
from cardledger.session import session_settings
from tests.support import make_dataframe, rows

SCHEMA = "part decimal(19,4), whole decimal(19,4), cards bigint"


def compute_ratios(spark, records):
    part, whole = F.col("part"), F.col("whole")
    columns = [
        percent(part, whole),
        percent(part, whole, places=0),
        truncated_percent(part, whole),
    ]
    return rows(
        make_dataframe(spark, SCHEMA, records).select(
            *columns, money_average(part, F.col("cards"))
        )
    )


def test_ratios_match_exact_decimal_arithmetic(spark):
    rng = random.Random(2)
    divisors = [
        Decimal(whole) for whole in ("2", "8", "300", "-16", "999999999999999.9999")
    ]
    records = [
        (
            Decimal(rng.randrange(-(10**7), 10**7)) / 10_000,
            rng.choice(divisors),
            rng.choice([2, 3, -8]),
        )
        for _ in range(500)
    ]
    assert compute_ratios(spark, records) == [
        (
            (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP),
            (100 * part / whole).quantize(Decimal("1"), ROUND_HALF_UP),
            (100 * part / whole).quantize(Decimal("0.01"), ROUND_DOWN),
            (part / cards).quantize(Decimal("0.0001"), ROUND_HALF_UP),
        )
        for part, whole, cards in records
    ]


def test_zero_divisors_and_null_operands_return_null(spark):
    records = [
        (Decimal(1), Decimal(0), 0),
        (None, Decimal(1), 1),
        (Decimal(1), None, None),
    ]
    assert compute_ratios(spark, records) == [(None,) * 4] * 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="overflows"
    ):
        compute_ratios(spark, [(Decimal(10_000), Decimal(1), 1)])


def test_round_to_int_rounds_half_away_from_zero(spark):
    expected = {
        "2.7": 3,
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "2147483647.4999": 2**31 - 1,
        "2147483647.5": None,
    }
    amounts_df = make_dataframe(
        spark, "amount decimal(19,4)", zip(map(Decimal, expected))
    )
    assert rows(amounts_df.select(round_to_int(F.col("amount")))) == list(
        zip(expected.values())
    )
