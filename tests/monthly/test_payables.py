from collections import Counter
from pathlib import Path

import pytest

from cardledger.functions.periods import Period, filter_by_period
from cardledger.monthly.environment import Environment
from cardledger.monthly.payables import (
    export_payables,
    export_payables_history,
    build_payable_documents,
    get_payments_due,
)
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.warehouse import Warehouse
from tests.support import bag, read_csv_rows, write_warehouse

AMOUNTS = [
    (22020, "USD", 100, 100),
    (22020, "USD", 50, 0),
    (22020, "USD", -30, -30),
    (22020, "USD", 0, 5),
    (22020, "USD", None, None),
    (22020, "MXN", 7, 7),
    (22020, None, 1, -1),
    (112019, "CAD", 9, 9),
]


def make_warehouse(spark, folder, amounts):
    report = {
        "report_id": "R",
        "company_id": "C1",
        "vendor_id": "v1 ",
        "is_active": True,
        "is_deleted": False,
    }
    columns = [
        "report_id",
        "month_year",
        "currency",
        "current_month_breakage",
        "breakage_owed",
    ]
    summaries = [dict(zip(columns, ("R", *row))) for row in amounts]
    tables = {
        "report_month": summaries,
        "report_defs": [report],
        "companies": [{"company_id": "C1"}],
    }
    return Warehouse(spark, write_warehouse(folder, **tables))


@pytest.fixture
def summaries(spark, tmp_path):
    tables = make_warehouse(spark, tmp_path / "tables", AMOUNTS).tables(
        "report_month", "report_defs", "companies"
    )
    return filter_by_period(join_summaries_to_owners(*tables), Period(2020, 2))


def test_export_does_not_net_credits_and_preserves_whitespace_and_null_vs_empty(
    summaries, tmp_path
):
    path = Path(
        export_payables(
            build_payable_documents(summaries), str(tmp_path), Environment.PRODUCTION
        )
    )
    assert path.name == "GP_Breakage.csv"
    (part_file,) = path.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "TYPE,DOCNUMBER,DOC. DATE,DESCRIPTION,VENDOR ID,SHIPPING METHOD,PURCHASES,CURRENCY",
        'INVOICE,,02292020,,V1 ,BEST WAY,1.0000,""',
        'INVOICE,02292020 C1 MXN,02292020,02292020 C1 MXN,V1 ,BEST WAY,7.0000,""',
        "CREDIT MEMO,02292020 C1 USD,02292020,02292020 C1 USD,V1 ,BEST WAY,30.0000,Z-US$",
        "INVOICE,02292020 C1 USD,02292020,02292020 C1 USD,V1 ,BEST WAY,150.0000,Z-US$",
    ]


def test_export_replaces_previous_file_only_in_same_environment(
    spark, summaries, tmp_path
):
    documents = build_payable_documents(summaries)
    production_path = export_payables(documents, str(tmp_path), Environment.PRODUCTION)
    export_payables(documents, str(tmp_path), Environment.TEST)
    export_payables(documents.limit(0), str(tmp_path), Environment.TEST)
    production_dir, test_dir = (
        VersionedFolder(spark, f"{tmp_path}/{env}/payables").current()
        for env in Environment
    )
    assert production_path == f"{production_dir}/GP_Breakage.csv"
    assert len(read_csv_rows(f"{test_dir}/GP_Breakage_Test.csv")) == 1


def test_payments_due_include_positive_and_null_amounts(summaries):
    assert bag(get_payments_due(summaries), "breakage_owed") == Counter(
        zip([100, 5, None, 7])
    )


def test_history_rerun_replaces_only_requested_month_even_when_empty(spark, tmp_path):
    def read_purchases(month):
        folder = VersionedFolder(
            spark, f"{tmp_path}/production/payables_history/{month}"
        ).current()
        return [line[6] for line in read_csv_rows(f"{folder}/GP_Breakage.csv")[1:]]

    export_payables_history(
        make_warehouse(spark, tmp_path / "first", AMOUNTS),
        str(tmp_path),
        Environment.PRODUCTION,
    )
    assert (read_purchases("November2019"), len(read_purchases("February2020"))) == (
        ["9.0000"],
        4,
    )

    updated_warehouse = make_warehouse(
        spark, tmp_path / "second", [(112019, "CAD", 1, 1)]
    )
    export_payables_history(
        updated_warehouse, str(tmp_path), Environment.PRODUCTION, [Period(2020, 2)]
    )
    assert (read_purchases("November2019"), read_purchases("February2020")) == (
        ["9.0000"],
        [],
    )
