from decimal import Decimal

import pytest

from cardledger.functions.periods import Period
from cardledger.monthly.statements import (
    STATEMENT_HEADINGS,
    build_statement_sheet_rows,
    statements,
    write_statement_sheet,
)
from cardledger.plans.reports import join_summaries_to_owners
from tests.support import rows, read_csv_rows, table


@pytest.fixture
def statement_rows(spark):
    reports = table(
        spark,
        "report_defs",
        "report_id company_id client_share is_active is_deleted",
        ("A", "C1", 25, True, False),
        ("B", "C1", 50, True, False),
        ("inactive", "C1", 1, False, False),
        ("deleted", "C1", 1, True, True),
        ("unsure", "C1", 1, True, None),
        ("ownerless", "C9", 1, True, False),
    )
    summaries = table(
        spark,
        "report_month",
        "report_id month_year client_names currency total_cards total_load total_breakage shared_reissue_total",
        ("A", 22020, "ß" * 200, "CAD", 3, 300, 200, 40),
        *(
            (report_id, 22020, "b", "USD", 0, 0, 0, 0)
            for report_id in ("B", "inactive", "deleted", "unsure", "ownerless")
        ),
    )
    ledger = table(
        spark,
        "ledger",
        "transaction_id report_id transaction_date trans_by outstanding_balance",
        (9, "A", "2020-01-15", "Auto", -10),
        (2, "A", "2020-02-01", "Auto", 20),
        (3, "A", "2020-02-01", "Auto", 30),
        (4, "A", "2020-02-01", "Manual", 99),
        (5, "A", "2020-02-01 09:00", "Auto", 77),
    )
    companies = table(spark, "companies", "company_id", ("C1",))
    return statements(
        join_summaries_to_owners(summaries, reports, companies), ledger, Period(2020, 2)
    )


def test_computes_ratios_tax_net_and_carried_balance_for_active_reports(statement_rows):
    columns = "report_id avg_load breakage_pct vat_tax net_breakage share_label previous_month_negative"
    assert sorted(rows(statement_rows, columns)) == [
        ("A", 100, Decimal("66.66"), 24, 120, "25.00 %", -30),
        ("B", 0, 0, 0, 0, "50.00 %", None),
    ]


def test_sheet_truncates_names_after_uppercasing_and_totals_by_currency(
    statement_rows, tmp_path
):
    write_statement_sheet(
        build_statement_sheet_rows(statement_rows), str(tmp_path / "sheet")
    )
    header, *data_rows = read_csv_rows(tmp_path / "sheet")
    assert header == list(STATEMENT_HEADINGS.values())
    columns = dict(zip(STATEMENT_HEADINGS, zip(*data_rows)))
    assert columns["company_id"] == ("C1", "C1", "", "Total", "Total")
    assert columns["client_names"] == ("S" * 254, "B", "", "", "")
    assert columns["avg_load"] == ("100.0000", "0.0000", "", "", "")
    assert columns["previous_month_negative"] == ("-30.0000", "", "", "-30.0000", "")
