from decimal import Decimal

import pytest

from cardledger.functions.periods import Period
from cardledger.monthly.facts import make_card_fact_source, build_missing_facts
from cardledger.monthly.programs import (
    PROGRAM_HEADINGS,
    ToDateMode,
    build_program_report,
    build_program_sheet_rows,
    write_program_sheet,
)
from tests.support import rows, read_csv_rows, table

PERIOD = Period(2020, 2)
MONTHLY_COLUMNS = "total_cards total_load avg_load net_breakage breakage_pct"
TO_DATE_COLUMNS = (
    "cards_to_date load_to_date avg_load_to_date breakage_to_date breakage_pct_to_date"
)


@pytest.fixture
def dimension(spark):
    return table(
        spark,
        "client_dim",
        "client_id subprogram_id currency",
        ("1", "10", "USD"),
        ("1", "11", "USD"),
    )


def facts(spark, *records):
    columns = "client_id subprogram_id month_year total_cards total_load breakage"
    return table(
        spark, "program_month", columns, *((1, 10, *record) for record in records)
    )


@pytest.fixture
def filled(spark, dimension):
    jan_feb_records = [(22020, 3, 300, 200), (12020, 5, 500, 30), (22019, 2, 200, 25)]
    existing_facts = facts(
        spark, *jan_feb_records, (112019, 10, 1000, 500), (32020, 1, 50, 5)
    )
    name_columns = "client_id subprogram_id client_name subprogram_name"
    names = table(spark, "program_names", name_columns, (1, 11, "Acme", "Promo"))
    new_facts = build_missing_facts(
        dimension,
        existing_facts,
        names,
        PERIOD,
        make_card_fact_source(table(spark, "cards")),
    )
    return existing_facts.unionByName(new_facts.drop("origin"))


def test_sheet_includes_monthly_and_to_date_metrics_with_zero_filled_program(
    filled, dimension, tmp_path
):
    sheet = build_program_sheet_rows(
        build_program_report(filled, dimension, PERIOD)
    ).orderBy("row_no")
    assert rows(
        sheet, "row_no client_id client_name subprogram_id subprogram_name currency"
    ) == [
        (1, "1", None, "10", None, "USD"),
        (2, "1", "ACME", "11", "PROMO", "USD"),
        (3, None, None, None, None, None),
        (4, "Total", None, None, None, "USD"),
    ]
    zeros, blank = (0, 0, None, 0, None), (None,) * 5
    assert rows(sheet, MONTHLY_COLUMNS) == [
        (3, 300, 100, 200, Decimal("66.67")),
        zeros,
        blank,
        (3, 300, 100, 200, None),
    ]
    assert rows(sheet, TO_DATE_COLUMNS) == [
        (10, 1000, 100, 255, 26),
        zeros,
        blank,
        (10, 1000, 100, 255, None),
    ]

    write_program_sheet(sheet, str(tmp_path / "sheet"))
    header, *lines = read_csv_rows(tmp_path / "sheet")
    assert header == list(PROGRAM_HEADINGS.values())
    assert [line[0] for line in lines] == ["1", "1", "", "Total"]


def test_chronological_totals_include_later_months_of_prior_years(filled, dimension):
    report = build_program_report(filled, dimension, PERIOD, ToDateMode.CHRONOLOGICAL)
    assert rows(report.filter("subprogram_id = 10"), TO_DATE_COLUMNS) == [
        (20, 2000, 100, 755, 38)
    ]


def test_percentage_overflow_raises(spark, dimension):
    with pytest.raises(Exception, match="overflows"):
        build_program_sheet_rows(
            build_program_report(
                facts(spark, (22020, 1, "0.01", 100)), dimension, PERIOD
            )
        )
