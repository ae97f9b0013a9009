import logging
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardledger.dimension.job import run_catch_up, run_daily_sync
from cardledger.dimension.sync import imported_programs, sync_dimension
from cardledger.outcome import JobFailed
from cardledger.sources.warehouse import Warehouse
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import bag, table, write_warehouse

RUN_DATE = date(2020, 4, 15)
INITIAL_RECORDS = [
    ("1", "10", "USD", "Old"),
    ("1", "11", "USD", "Old"),
    ("2", "20", "CAD", "Keep"),
]
RENAMED_RECORDS = [
    ("1", "10", "USD", "New"),
    ("1", "11", "USD", "New"),
    INITIAL_RECORDS[2],
]


def run_dimension_sync(
    spark, feed_records, initial_records=INITIAL_RECORDS, run_date=RUN_DATE
):
    feed_header = table(
        spark,
        "feed_header",
        "header_id work_of_date",
        (5, "2020-04-15 09:00"),
        (6, "2020-04-15"),
    )
    feed_detail = table(
        spark,
        "feed_detail",
        "header_id client_id subprogram_id currency client_name",
        *feed_records,
    )
    client_dim = table(
        spark,
        "client_dim",
        "client_id subprogram_id currency client_name",
        *initial_records,
    )
    return bag(
        sync_dimension(
            client_dim, imported_programs(feed_header, feed_detail, run_date, run_date)
        )
    )


def test_new_programs_are_inserted_once_and_existing_programs_keep_currency(spark):
    records = [
        (6, 1, 10, "EUR", "New"),
        (6, 3, 30, "GBP", "Third"),
        (6, 3, 30, "GBP", "Third"),
    ]
    assert run_dimension_sync(spark, records) == Counter(
        [*RENAMED_RECORDS, ("3", "30", "GBP", "Third")]
    )


def test_null_id_in_dimension_blocks_inserts_but_not_name_updates(spark):
    null_id_record = ("9", None, "USD", "Unknown")
    records = [(6, 1, 10, "EUR", "New"), (6, 3, 30, "GBP", "Third")]
    assert run_dimension_sync(
        spark, records, [*INITIAL_RECORDS, null_id_record]
    ) == Counter([*RENAMED_RECORDS, null_id_record])


def test_new_program_with_two_names_is_inserted_twice_with_max_name(spark):
    records = [(6, 4, 40, "USD", "A"), (6, 4, 40, "USD", "B")]
    assert run_dimension_sync(spark, records) == Counter(
        [*INITIAL_RECORDS, *[("4", "40", "USD", "B")] * 2]
    )


def test_null_name_overwrites_existing_name_even_without_subprogram_id(spark):
    assert run_dimension_sync(spark, [(6, 2, None, "CAD", None)]) == Counter(
        [*INITIAL_RECORDS[:2], ("2", "20", "CAD", None)]
    )


def test_ids_match_as_strings_on_insert_and_as_numbers_on_update(spark):
    actual = run_dimension_sync(
        spark, [(6, 7, 1, "USD", "New")], [("07", "1", "CAD", "Old")]
    )
    assert actual == Counter([("07", "1", "CAD", "New"), ("7", "1", "USD", "New")])


def test_reads_only_latest_import_of_run_date(spark):
    assert run_dimension_sync(
        spark, [(5, 3, 30, "GBP", "Skipped"), (6, 1, 10, "USD", "New")]
    ) == Counter(RENAMED_RECORDS)
    assert run_dimension_sync(
        spark, [(6, 1, 10, "USD", "New")], run_date=date(2020, 4, 16)
    ) == Counter(INITIAL_RECORDS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        write_warehouse(tmp_path / "tables", **generate_edge_case_tables(seed=3)),
        str(tmp_path / "store"),
    )


def test_daily_sync_is_idempotent_and_logs_success(warehouse, caplog):
    initial_rows = bag(warehouse.table("client_dim"))
    with caplog.at_level(logging.INFO, "cardledger"):
        first_run_rows = bag(run_daily_sync(warehouse, RUN_DATE))
    assert "succeeded" in caplog.text
    assert (
        initial_rows
        != first_run_rows
        == bag(run_daily_sync(warehouse, RUN_DATE))
        == bag(warehouse.table("client_dim"))
    )


def test_catch_up_matches_daily_runs_when_interrupted_and_resumed(
    spark, warehouse, stop_before_publishing
):
    work_dates = sorted(
        {
            row["work_of_date"][:10]
            for row in generate_edge_case_tables(seed=3)["feed_header"]
            if row["work_of_date"]
        }
    )
    daily_warehouse = Warehouse.with_scratch_store(spark, warehouse.folder)
    for work_date in work_dates:
        run_daily_sync(daily_warehouse, date.fromisoformat(work_date))

    split_date = date.fromisoformat(work_dates[len(work_dates) // 2])
    first_half_rows = bag(run_catch_up(warehouse, last_date=split_date))
    with stop_before_publishing("client_dim"):
        run_catch_up(warehouse, first_date=split_date)
    assert bag(warehouse.table("client_dim")) == first_half_rows
    assert bag(run_catch_up(warehouse, first_date=split_date)) == bag(
        daily_warehouse.table("client_dim")
    )


def test_schema_mismatch_fails_with_cause_before_any_write(warehouse, tmp_path):
    pq.write_table(
        pa.table({"header_id": ["5"]}), f"{warehouse.folder}/feed_header.parquet"
    )
    with pytest.raises(
        JobFailed,
        match="header_id should be bigint but is string; work_of_date .* missing",
    ):
        run_daily_sync(warehouse, RUN_DATE)
    assert not (tmp_path / "store").exists()
