"""Verify that each stream matches its batch result regardless of arrival order, micro-batching and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from cardledger.definitions import load_sql_definition
from cardledger.sinks import changelog
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming.cards import CardEnrichmentStream, ProgramTotalsStream
from cardledger.streaming.feed import (
    ClientDimensionStream,
    DailyCountsStream,
    LatestProfilesStream,
)
from cardledger.streaming.ledger import LedgerBalancesStream
from tests.odd_warehouse import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    bag,
    records,
    rows,
    table,
)

STREAMS = {
    "stream_client_dimension": (ClientDimensionStream, "sightings"),
    "stream_latest_profiles": (LatestProfilesStream, "profiles"),
    "stream_feed_daily_counts": (DailyCountsStream, "counts"),
    "stream_program_month_totals": (ProgramTotalsStream, "totals"),
    "stream_card_enrichment": (CardEnrichmentStream, "cards"),
    "stream_ledger_balances": (LedgerBalancesStream, "balances"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_result_with_out_of_order_input_restarts_and_compaction(
    spark, tmp_path, monkeypatch, stop_before_publishing, name
):
    monkeypatch.setattr(changelog, "FOLD_VERSIONS", 2)
    stream_cls, last_table = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    warehouse_dir = tmp_path / "tables"
    source_records = tables.pop(stream_cls.SOURCE)
    random.Random(0).shuffle(source_records)
    source_dir = warehouse_dir / f"{stream_cls.SOURCE}.parquet"
    source_dir.mkdir(parents=True)
    for table_name, static_records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, static_records),
            warehouse_dir / f"{table_name}.parquet",
        )

    def write_file_and_run(part, job_cls=stream_cls):
        """Write a source file with a modification time a month before the previous file's, then run the stream."""
        pq.write_table(
            make_arrow_table(stream_cls.SOURCE, source_records[part::4]),
            source_dir / f"{part}.parquet",
        )
        mtime = 1_600_000_000 - part * 30 * 86_400
        os.utime(source_dir / f"{part}.parquet", (mtime, mtime))
        return job_cls(
            Warehouse(spark, str(warehouse_dir)), str(tmp_path / "stream")
        ).catch_up(files_per_batch=1, partitions=2)

    class FailAfterWriteStream(stream_cls):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("stopped before the checkpoint")

    write_file_and_run(0)
    with stop_before_publishing(f"/stream/{last_table}/"):
        write_file_and_run(1)
    with pytest.raises(Exception, match="stopped before the checkpoint"):
        write_file_and_run(2, FailAfterWriteStream)
    assert_matches_sql(write_file_and_run(3), load_sql_definition(name), warehouse_dir)


def test_micro_batch_writes_only_programs_in_its_input(spark, tmp_path):
    dim_records = records(
        "client_id subprogram_id client_name",
        *((str(client_id), "1", "old") for client_id in range(50)),
    )
    pq.write_table(
        make_arrow_table("client_dim", dim_records), tmp_path / "client_dim.parquet"
    )
    (tmp_path / "feed_detail.parquet").mkdir()
    for part, record in enumerate([(1, 7, 2, "first"), (2, 8, 1, "second")]):
        feed_table = make_arrow_table(
            "feed_detail",
            records("detail_id client_id subprogram_id client_name", record),
        )
        pq.write_table(feed_table, tmp_path / "feed_detail.parquet" / f"{part}.parquet")
        dimension_df = ClientDimensionStream(
            Warehouse(spark, str(tmp_path)), str(tmp_path / "out")
        ).catch_up(partitions=1)
    assert bag(dimension_df, "client_name") == {
        ("old",): 48,
        ("first",): 2,
        ("second",): 1,
    }
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").rglob("part-*.parquet")
        )
        == 50 + 2
    )


def test_prefilters_large_static_tables_with_broadcast_semi_join(
    spark, as_if_large, odd_folder, tmp_path, executed_plans
):
    CardEnrichmentStream(Warehouse(spark, odd_folder), str(tmp_path)).catch_up(
        partitions=1
    )
    assert "BroadcastHashJoin LeftSemi" in executed_plans()[-1]


def test_starting_stream_preserves_session_config(spark, odd_folder, tmp_path):
    original_conf = spark.conf.getAll
    LedgerBalancesStream(Warehouse(spark, odd_folder), str(tmp_path)).catch_up(
        partitions=1
    )
    assert spark.conf.getAll == original_conf


def test_partitioned_source_preserves_partition_column(spark, tmp_path):
    cards_df = table(
        spark, "cards", "row_id month_year", (1, 12020), (2, 22020), (3, 22020)
    )
    cards_df.write.partitionBy("month_year").parquet(str(tmp_path / "cards.parquet"))
    totals_df = ProgramTotalsStream(
        Warehouse(spark, str(tmp_path)), str(tmp_path / "stream")
    ).catch_up(partitions=1)
    assert sorted(rows(totals_df, "month_year total_cards")) == [(12020, 1), (22020, 2)]


def test_start_raises_when_output_tables_exist_without_checkpoint(
    spark, odd_folder, tmp_path
):
    (tmp_path / "balances").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        LedgerBalancesStream(Warehouse(spark, odd_folder), str(tmp_path)).start()
