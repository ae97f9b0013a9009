from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cardledger.functions.periods import Period
from cardledger.monthly.job import ReportOptions, backfill_tables
from cardledger.outcome import JobFailed
from cardledger.settlement.balances import compute_rollover_payouts
from cardledger.settlement.calculation import (
    DefaultFees,
    make_settlement_summary_source,
)
from cardledger.settlement.packages import get_current_packages, export_report_packages
from cardledger.settlement.queries import client_settlement_calculation
from cardledger.sources.warehouse import Warehouse
from tests.support import records, rows, read_csv_rows, table, write_warehouse

RUN_DATE = date(2020, 4, 15)
PERIOD = Period(2020, 2)
EXPECTED_SETTLEMENT = {
    "currency": "GBP",
    "total_cards": 3,
    "total_breakage": 126,
    "shared_reissue_count": 1,
    "shared_reissue_total": 30,
    "client_reissue_total": 4,
    "card_fee_deduction": 2 * Decimal("1.5"),
    "unfunded_card_fee_deduction": 2,
    "additional_adjustments": 8 - 3,
    "current_month_breakage": (126 - 30) // 2 - 3 - 2 - 4 - 5,
    "breakage_owed": 34 - 20,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse with two reports.

    Report 'R' has cards but no fact or summary rows. Report 'a/b' has a summary but no fee schedule.
    """
    folder = write_warehouse(
        tmp_path / "tables",
        cards=records(
            "row_id client_id client_name month_year value_load breakage",
            (1, 1, "b", 22020, 100, 66),
            (2, 1, "a", 22020, 100, 60),
            (3, 1, None, 22020, 0, None),
            (4, 1, "a", 12020, 9, 9),
            (5, 2, "c", 22020, 10, 10),
        ),
        client_dim=records("client_id currency", ("1", "GBP")),
        companies=records("company_id", ("C",)),
        report_defs=records(
            "report_id company_id client_ids client_share is_active is_deleted",
            ("R", "C", "1,01", 50, True, False),
            ("a/b", "C", "2", 50, True, False),
        ),
        report_month=records("report_id month_year total_breakage", ("a/b", 22020, 11)),
        card_accounts=records("card_id client_id", (70, 1)),
        card_reissues=records(
            "reissue_id card_id reissue_date cost_bearer amount",
            (1, 70, "2020-02-01", "shared", 30),
            (2, 70, "2020-02-29 23:59:59", "client", 4),
            (3, 70, "2020-02-10", "issuer", 99),
            (4, 70, "2020-03-01", "shared", 99),
            (5, 71, "2020-02-10", "shared", 99),
        ),
        report_fees=records(
            "fee_id report_id valid_from card_fee unfunded_card_fee",
            (1, "R", "2020-02-01", 9, 9),
            (2, "R", "2020-02-01", "1.5", 2),
            (3, "R", "2019-01-01", 9, 9),
            (4, "R", "2020-02-15", 9, 9),
        ),
        report_adjustments=records(
            "report_id month_year amount",
            ("R", 22020, 8),
            ("R", 22020, -3),
            ("R", 12020, 99),
        ),
        ledger=records(
            "report_id trans_by transaction_date outstanding_balance",
            ("R", "Auto", "2020-02-01", 20),
        ),
    )
    return Warehouse(spark, folder, str(tmp_path / "store"))


def test_settles_report_with_cards_but_no_fact_rows(spark, warehouse):
    settlements = client_settlement_calculation(
        spark, warehouse.folder, fees=DefaultFees(funded_card=Decimal("0.25"))
    )
    assert rows(
        settlements.filter("report_id = 'R'"), " ".join(EXPECTED_SETTLEMENT)
    ) == [tuple(EXPECTED_SETTLEMENT.values())]
    assert rows(
        settlements.filter("report_id <> 'R'"), "card_fee_deduction breakage_owed"
    ) == [(0.25, 4.75)]


def test_sample_reports_without_cards_are_not_charged_card_fees(spark, data_root):
    settlements = client_settlement_calculation(spark, str(data_root / "sf0.01"))
    assert settlements.filter(
        "total_cards = 0 AND card_fee_deduction + unfunded_card_fee_deduction <> 0"
    ).isEmpty()


def test_monthly_backfill_can_settle_due_reports(warehouse):
    backfill_tables(
        warehouse,
        PERIOD,
        ReportOptions(summary_source=make_settlement_summary_source(warehouse)),
    )
    inserted_df = warehouse.table("report_month").filter("report_id = 'R'")
    assert rows(inserted_df, " ".join(EXPECTED_SETTLEMENT)) == [
        tuple(EXPECTED_SETTLEMENT.values())
    ]


def test_reexporting_one_report_reproduces_its_package_and_leaves_others_unchanged(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "out")
    first_export = sorted(rows(export_report_packages(warehouse, output_dir, RUN_DATE)))
    assert [row[:-1] for row in first_export] == [
        ("R", "C", "settled", 1, 3, 126, 126, 14),
        ("a/b", "C", "stored", 1, 1, 11, 10, 0),
    ]
    card_lines = read_csv_rows(Path(first_export[0][-1], "part=card_lines"))
    assert [line[:3] for line in card_lines[1:]] == [
        ["R", "1", "3"],
        ["R", "2", "2"],
        ["R", "3", "1"],
    ]

    ((*_, reexport_dir),) = rows(
        export_report_packages(warehouse, output_dir, RUN_DATE, "R")
    )
    for part in ("part=statement", "part=card_lines"):
        assert read_csv_rows(Path(reexport_dir, part)) == read_csv_rows(
            Path(first_export[0][-1], part)
        )
    assert dict(
        rows(get_current_packages(spark, output_dir, PERIOD), "report_id folder")
    ) == {"R": reexport_dir, "a/b": first_export[1][-1]}
    assert warehouse.table("report_month").count() == 2
    with pytest.raises(JobFailed, match="no live report"):
        export_report_packages(warehouse, output_dir, RUN_DATE, "r")


def test_package_export_avoids_per_folder_commits_and_file_listing(
    warehouse, executed_plans, tmp_path
):
    packages = export_report_packages(warehouse, str(tmp_path / "out"), RUN_DATE)
    assert sorted(rows(packages, "report_id statement_rows card_rows")) == [
        ("R", 1, 3),
        ("a/b", 1, 1),
    ]
    assert len(list(tmp_path.glob("out/**/package=*/part=*/*.csv"))) == 4
    plans = "".join(executed_plans())
    assert ", CSV, " not in plans and "Scan csv" not in plans


def test_loss_carries_forward_across_year_ends_and_gaps_until_offset(spark):
    monthly_breakage = [
        (112019, 10),
        (122019, -30),
        (12020, 5),
        (32020, None),
        (42020, 40),
    ]
    columns = "report_id month_year current_month_breakage"
    summaries = table(
        spark, "report_month", columns, *(("R", *record) for record in monthly_breakage)
    )
    assert set(
        rows(
            compute_rollover_payouts(summaries),
            "month_year carried_in payout carried_out",
        )
    ) == {
        (112019, 0, 10, 0),
        (122019, 0, 0, -30),
        (12020, -30, 0, -25),
        (32020, -25, 0, -25),
        (42020, -25, 15, 0),
    }
