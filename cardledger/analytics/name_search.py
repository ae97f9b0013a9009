"""Parameterized SQL query whose table, column and filter values are bound at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.periods import Period

# Identifiers and values are bound as parameters, never interpolated, to prevent SQL injection.
# The second UNION ALL branch ensures that a fragment with no matches still gets a row of zeros.
TOTALS_BY_NAME_FRAGMENT_SQL = """
    SELECT fragment, sum(matched) AS matched_rows, CAST(sum(amount) AS DECIMAL(19, 4)) AS total_load
    FROM (
        SELECT fragment, 1 AS matched, IDENTIFIER(:amount_column) AS amount
        FROM IDENTIFIER(:table_name) LATERAL VIEW explode(array_distinct(:fragments)) AS fragment
        WHERE month_year = :month_year AND contains(client_name, fragment)
        UNION ALL
        SELECT explode(:fragments), 0, 0
    )
    GROUP BY fragment
"""


def aggregate_by_name_fragment(
    spark: SparkSession,
    table_name: str,
    amount_column: str,
    period: Period,
    fragments: Sequence[str],
) -> DataFrame:
    """For each fragment, count and sum the period's rows whose `client_name` contains it as a literal substring.

    The table is scanned once for all fragments.
    """
    query_params = {
        "table_name": table_name,
        "amount_column": amount_column,
        "month_year": period.month_year,
        "fragments": F.lit(list(fragments)),
    }
    return spark.sql(TOTALS_BY_NAME_FRAGMENT_SQL, args=query_params)
