from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardledger.functions.periods import Period
from cardledger.monthly.control_totals import compute_control_totals
from cardledger.monthly.facts import fill_facts, restate_facts
from cardledger.monthly.job import ReportOptions, backfill_tables
from cardledger.monthly.summaries import fill_summaries
from cardledger.sources.warehouse import Warehouse
from tests.support import bag, rows, write_warehouse

PERIOD = Period(2020, 2)
OPTIONS = ReportOptions(clock=datetime(2020, 4, 15))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse where only client 1 is missing facts for subprograms in client_dim (11 and 12)."""

    def make_row(client_id, subprogram_id, **columns):
        return {
            "client_id": client_id,
            "subprogram_id": subprogram_id,
            "month_year": 22020,
            **columns,
        }

    active_flags = {"is_active": True, "is_deleted": False}
    card_program_keys = [(1, 10), (1, 11), (1, 11), (1, 13), (2, 21)]
    folder = write_warehouse(
        tmp_path / "tables",
        client_dim=[
            {"client_id": client_id, "subprogram_id": subprogram_id, "currency": "USD"}
            for client_id, subprogram_id in [
                ("1", "10"),
                ("1", "11"),
                ("01", "12"),
                ("2", "20"),
                ("TEST", "1"),
            ]
        ],
        program_month=[
            make_row(1, 10, total_cards=9, client_name="Named"),
            make_row(2, 20),
            make_row(2, 20),
        ],
        cards=[
            make_row(*key, row_id=row_id, value_load=10, breakage=4)
            for row_id, key in enumerate(card_program_keys)
        ],
        report_defs=[
            {"report_id": "due", "client_ids": "1,1,x", **active_flags},
            {"report_id": "idle", "client_ids": "3", **active_flags},
            {"report_id": "done", "client_ids": "2", **active_flags},
        ],
        report_month=[
            {"report_id": "done", "month_year": 22020},
            {"report_id": "due", "month_year": 12020},
        ],
    )
    return Warehouse(spark, folder, str(tmp_path / "store"))


def test_fill_facts_fetches_incomplete_clients_and_zero_fills_gaps_idempotently(
    warehouse,
):
    assert sorted(
        rows(
            fill_facts(warehouse, PERIOD),
            "client_id subprogram_id total_cards breakage origin",
        )
    ) == [
        (1, 11, 2, 8, "fetched"),
        (1, 12, 0, 0, "zero"),
        (1, 13, 1, 4, "fetched"),
    ]
    assert rows(fill_facts(warehouse, PERIOD)) == []


def test_fill_summaries_inserts_one_summary_per_due_report_with_cards(warehouse):
    inserted_df = fill_summaries(warehouse, PERIOD)
    assert rows(
        inserted_df, "report_id client_ids currency total_cards breakage_owed"
    ) == [("due", "1,1,x", "USD", 4, None)]
    assert rows(fill_summaries(warehouse, PERIOD)) == []


def test_supports_custom_fact_and_summary_sources(warehouse):
    def fact_source(clients, period):
        return clients.selectExpr(
            "*", "11L subprogram_id", "5 total_cards", "50 total_load", "1.5 breakage"
        )

    def summary_source(reports, period):
        return reports.select("report_id", F.lit(period.month).alias("breakage_owed"))

    assert sorted(
        rows(fill_facts(warehouse, PERIOD, fact_source), "subprogram_id total_cards")
    ) == [(11, 5), (12, 0)]
    inserted_df = fill_summaries(warehouse, PERIOD, summary_source)
    assert sorted(rows(inserted_df, "report_id breakage_owed")) == [
        ("due", 2),
        ("idle", 2),
    ]


def test_fetch_failure_raises_without_inserting_zero_filled_rows(warehouse):
    def failing_source(clients, period):
        metric_exprs = [
            "1 total_cards",
            "1 total_load",
            "CAST(raise_error('source is down') AS INT) breakage",
        ]
        return clients.selectExpr("*", "11L subprogram_id", *metric_exprs)

    with pytest.raises(Exception, match="source is down"):
        fill_facts(warehouse, PERIOD, failing_source)
    assert warehouse.table("program_month").count() == 3


@pytest.mark.parametrize("table", ["program_month", "report_month"])
@pytest.mark.parametrize(
    "write", ["version=000001", "version=000002"], ids=["copying", "adding"]
)
def test_restarted_backfill_matches_uninterrupted_run(
    spark, warehouse, stop_before_publishing, table, write
):
    with stop_before_publishing(f"{table}/{write}"):
        backfill_tables(warehouse, PERIOD, OPTIONS)
    backfill_tables(warehouse, PERIOD, OPTIONS)
    assert sorted(
        rows(compute_control_totals(*warehouse.tables("program_month", "report_month")))
    ) == [
        ("program_month", 22020, 6, 12, 30, 12),
        ("report_month", 12020, 1, 0, 0, 0),
        ("report_month", 22020, 2, 4, 40, 16),
    ]


def test_restate_facts_upserts_atomically_preserves_names_and_is_idempotent(
    warehouse, stop_before_publishing
):
    original = bag(warehouse.table("program_month"))
    with stop_before_publishing("program_month/version=000002"):
        restate_facts(warehouse)
    assert bag(warehouse.table("program_month")) == original

    assert bag(
        restate_facts(warehouse), "subprogram_id client_name total_cards merge_action"
    ) == Counter(
        [
            (10, "Named", 1, "replaced"),
            (20, None, None, "kept"),
            (20, None, None, "kept"),
        ]
        + [
            (11, None, 2, "inserted"),
            (13, None, 1, "inserted"),
            (21, None, 1, "inserted"),
        ]
    )
    restated = bag(warehouse.table("program_month"))
    assert bag(restate_facts(warehouse), "merge_action") == {("kept",): 6}
    assert bag(warehouse.table("program_month")) == restated
