import math
from decimal import Decimal

from cardledger.analytics.queries import approx_breakage_quantiles
from cardledger.definitions import load_sql_definition
from cardledger.quality.outliers import find_breakage_outliers
from tests.support import rows, run_sql, table


def test_approx_quantiles_are_actual_balances_within_one_percent_rank_error(
    spark, any_warehouse
):
    query = f"""
        SELECT month_year, currency, list(breakage ORDER BY breakage) AS balances
        FROM ({load_sql_definition("cards_with_currency")}) WHERE breakage IS NOT NULL GROUP BY ALL
    """
    groups = run_sql(query, any_warehouse).to_pylist()
    balances_by_group = {
        (group["month_year"], group["currency"]): group["balances"] for group in groups
    }
    estimates = rows(approx_breakage_quantiles(spark, any_warehouse))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(balances) for key, balances in balances_by_group.items()
    }
    for month_year, currency, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = math.ceil((probability + 0.01) * count)
            assert (
                value
                in balances_by_group[month_year, currency][min_rank - 1 : max_rank]
            )


def test_only_months_beyond_five_median_absolute_deviations_are_outliers(spark):
    breakage_by_client = {
        1: ["10", "10.01", "11", "12", "13", "19"],
        2: ["10", "10", "11", "12", "13", "19"],
        3: ["10", "10", "10", "10", "10", "90"],
        4: ["10", "11", "12", "13", "90"],
    }
    records = [
        (client_id, 1, month * 10000 + 2019, 100, breakage)
        for client_id, monthly_breakage in breakage_by_client.items()
        for month, breakage in enumerate(monthly_breakage, 1)
    ]
    facts = table(
        spark,
        "program_month",
        "client_id subprogram_id month_year total_load breakage",
        *records,
    )
    assert rows(find_breakage_outliers(facts)) == [
        (1, 1, 62019, 19, Decimal("11.5"), Decimal("1.495"))
    ]
