from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardledger.monthly.environment import Environment
from cardledger.monthly.job import ReportOptions, run_monthly_report
from cardledger.outcome import JobFailed
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.warehouse import Warehouse
from tests.support import bag, rows, read_csv_rows, write_warehouse

RUN_DATE = date(2020, 4, 15)
NAME = "All Client Breakage Summary_2020 February_20200403"
EXPECTED_SUMMARIES = [
    ("All_Client_IDs", 3, 22),
    ("Client_Breakage", 3, 22),
    ("Payments", 1, 0),
    ("Payables", 0, 0),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    card = {
        "client_id": 1,
        "subprogram_id": 10,
        "month_year": 22020,
        "value_load": 5,
        "breakage": 2,
    }
    report = {
        "report_id": "R",
        "company_id": "C",
        "client_ids": "1",
        "is_active": True,
        "is_deleted": False,
    }
    folder = write_warehouse(
        tmp_path / "tables",
        cards=[{**card, "row_id": row_id} for row_id in range(11)],
        client_dim=[{"client_id": "1", "subprogram_id": "10", "currency": "USD"}],
        report_defs=[report],
        companies=[{"company_id": "C"}],
    )
    return Warehouse(spark, folder, str(tmp_path / "store"))


def collect_output_summaries(report):
    return rows(report.contents.orderBy("output_no"), "output_name row_count amount")


def test_rerun_replaces_stale_sheets_without_inserting_facts(
    spark, warehouse, tmp_path
):
    first = run_monthly_report(
        warehouse,
        str(tmp_path),
        RUN_DATE,
        Environment.PRODUCTION,
        ReportOptions(page_size=1),
    )
    pages = ["USD", "USD_10", "USD_11", *(f"USD_{page}" for page in range(2, 10))]
    assert collect_output_summaries(first) == [
        *((f"CARD_DETAIL_{page}", 1, 2) for page in pages),
        *EXPECTED_SUMMARIES,
    ]
    snapshot = list(map(bag, warehouse.tables("program_month", "report_month")))

    second = run_monthly_report(
        warehouse, str(tmp_path), RUN_DATE, Environment.PRODUCTION
    )
    assert collect_output_summaries(second) == [
        ("CARD_DETAIL_USD", 11, 22),
        *EXPECTED_SUMMARIES,
    ]
    assert list(map(bag, warehouse.tables("program_month", "report_month"))) == snapshot
    assert (
        second.folder
        == VersionedFolder(spark, f"{tmp_path}/production/{NAME}").current()
    )
    assert (first.superseded, second.superseded) == ([], [first.folder])
    assert read_csv_rows(f"{second.folder}/Contents")[1] == [
        "1",
        "CARD_DETAIL_USD",
        "11",
        "22.0000",
    ]


def test_empty_warehouse_writes_all_summary_outputs_to_test_environment(
    spark, tmp_path
):
    warehouse = Warehouse.with_scratch_store(
        spark, write_warehouse(tmp_path / "tables")
    )
    report = run_monthly_report(warehouse, str(tmp_path / "out"), RUN_DATE)
    blank_row_only = [("All_Client_IDs", 1, 0), ("Client_Breakage", 1, 0)]
    assert collect_output_summaries(report) == [
        *blank_row_only,
        ("Payments", 0, 0),
        ("Payables", 0, 0),
    ]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["test"]
    assert Path(report.payables_path).name == "GP_Breakage_Test.csv"


def test_failed_run_publishes_neither_report_nor_payables(spark, warehouse, tmp_path):
    def failing_source(clients, period):
        raise ConnectionError("source is down")

    with pytest.raises(JobFailed, match="source is down"):
        run_monthly_report(
            warehouse,
            str(tmp_path),
            RUN_DATE,
            options=ReportOptions(fact_source=failing_source),
        )
    assert [
        VersionedFolder(spark, f"{tmp_path}/test/{name}").live()
        for name in (NAME, "payables")
    ] == [[], []]


def test_payables_are_not_published_if_report_publish_fails(
    spark, warehouse, tmp_path, stop_before_publishing
):
    with stop_before_publishing(NAME):
        run_monthly_report(warehouse, str(tmp_path), RUN_DATE)
    assert VersionedFolder(spark, f"{tmp_path}/test/payables").live() == []


@pytest.mark.parametrize("options", [{"page_size": 0}, {"leave_out": ["clientkey"]}])
def test_invalid_options_are_rejected_on_construction(options):
    with pytest.raises(ValueError, match="page size|clientkey"):
        ReportOptions(**options)


def test_input_schemas_are_validated_before_any_write(warehouse, tmp_path):
    pq.write_table(
        pa.table({"outstanding_balance": [1.5]}), f"{warehouse.folder}/ledger.parquet"
    )
    with pytest.raises(
        JobFailed, match=r"outstanding_balance should be decimal\(19,4\) but is double"
    ):
        run_monthly_report(warehouse, str(tmp_path), RUN_DATE)
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]
