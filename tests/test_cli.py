from datetime import date
from importlib import resources
from pathlib import Path

import pytest

from cardledger.cli import main
from cardledger.quality.closing import close_month
from cardledger.sources.warehouse import Warehouse
from tests.support import records, rows, read_csv_rows, write_warehouse


@pytest.fixture
def tables(spark, tmp_path):
    program_key = {"client_id": 1, "subprogram_id": 10}
    return write_warehouse(
        tmp_path / "tables",
        feed_header=[{"header_id": 1, "work_of_date": "2020-04-15"}],
        feed_detail=[
            {"detail_id": 1, "header_id": 1, "currency": "EUR", **program_key}
        ],
        cards=[
            {
                "row_id": 1,
                "month_year": 22020,
                "value_load": 5,
                "breakage": 2,
                **program_key,
            }
        ],
    )


def test_monthly_report_reads_daily_sync_output(tables, tmp_path, capsys):
    common_args = [
        "--tables",
        tables,
        "--store",
        str(tmp_path / "store"),
        "--run-date",
        "2020-04-15",
    ]
    assert main(["daily-sync", *common_args]) == 0
    assert (
        main(
            [
                "merge-profiles",
                "--tables",
                tables,
                "--output",
                str(tmp_path / "profiles"),
            ]
        )
        == 0
    )
    report_args = [
        "--leave-out",
        "client_key",
        "--profile-snapshot",
        str(tmp_path / "profiles"),
    ]
    assert (
        main(
            [
                "monthly-report",
                *common_args,
                "--output",
                str(tmp_path / "out"),
                *report_args,
            ]
        )
        == 0
    )
    report_path, payables_path = map(Path, capsys.readouterr().out.splitlines())
    assert read_csv_rows(report_path / "Contents")[1] == [
        "1",
        "CARD_DETAIL_EUR",
        "1",
        "2.0000",
    ]
    assert payables_path.is_dir() and [
        path.name for path in (tmp_path / "store").iterdir()
    ] == ["test"]


def test_closed_month_can_be_queried_from_stored_tables(spark, tmp_path, capsys):
    folder = write_warehouse(
        tmp_path / "tables",
        feed_header=records(
            "header_id work_of_date", (1, "2020-03-15"), (2, "2020-03-16")
        ),
        feed_detail=records(
            "header_id client_id subprogram_id currency",
            (1, 1, 10, "EUR"),
            (2, 1, 11, "USD"),
        ),
        cards=records(
            "client_id subprogram_id month_year breakage",
            (1, 10, 12020, 7),
            (1, 10, 22020, 9),
            (2, 1, 12020, 4),
        ),
        companies=records("company_id", ("C",)),
        report_defs=records(
            "report_id company_id client_ids is_active is_deleted",
            ("R", "C", "1", True, False),
        ),
        ledger=records(
            "report_id trans_by transaction_date outstanding_balance",
            ("R", "Auto", "2020-01-01", 3),
            ("R", "Auto", "2020-01-02", 99),
        ),
    )
    common_args = [
        "--tables",
        folder,
        "--store",
        str(tmp_path / "store"),
        "--run-date",
        "2020-03-15",
    ]
    assert main(["close-month", *common_args, "--output", str(tmp_path / "out")]) == 0
    assert (
        main(
            [
                "query",
                "client_statement",
                *common_args,
                "--output",
                str(tmp_path / "january"),
            ]
        )
        == 0
    )
    statement = spark.read.parquet(str(tmp_path / "january"))
    assert rows(
        statement, "report_id currency total_breakage previous_month_negative"
    ) == [("R", "EUR", 7, -3)]
    assert rows(
        spark.read.parquet(
            capsys.readouterr().out.splitlines()[0] + "/client_statement"
        )
    ) == rows(statement)

    warehouse = Warehouse(spark, folder, str(tmp_path / "store/test"))
    rerun_result = close_month(warehouse, str(tmp_path / "out"), date(2020, 3, 15))
    assert sorted(rows(rerun_result.summary)) == [
        ("card_currency_mismatches", 0, 0),
        ("client_statement", 1, -3),
        ("dimension_conflicts", 0, 0),
        ("facts_to_cards_reconciliation", 1, 4),
        ("summaries_to_facts_reconciliation", 1, 0),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "catch-up --tables {tables} --store {out} --first-date 2020-04-01",
        "client-reports --tables {tables} --store {out}/store --output {out} --card-fee 0.10",
        "restate-facts --tables {tables} --store {out}",
        "payables-history --tables {tables} --output {out} --months 2019-11 --environment production",
        "land-feed --tables {tables} --output {out}",
        "merge-profiles --tables {tables} --output {out}",
        "validate-cards --tables {tables} --output {out}",
        "export-cards --tables {tables} --output {out}",
        "migrate --source {tables}/legacy_orders.parquet --declaration {declaration} --output {out}",
        "stream latest-profiles --tables {tables} --output {out}",
        "query order_breakage --tables {tables} --output {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_succeeds_and_writes_output(tables, tmp_path, command):
    declaration = resources.files("cardledger.migration") / "legacy_orders.json"
    substitutions = {
        "tables": tables,
        "out": tmp_path / "out",
        "declaration": declaration,
    }
    assert main([arg.format(**substitutions) for arg in command.split()]) == 0
    assert list((tmp_path / "out").rglob("_SUCCESS"))


def test_failure_returns_exit_code_1_and_logs_cause(tables, caplog):
    assert main(["daily-sync", "--tables", tables]) == 1
    assert "needs a warehouse with a store folder" in caplog.text
