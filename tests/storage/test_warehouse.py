from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardledger.analytics.name_search import aggregate_by_name_fragment
from cardledger.functions.columns import SchemaMismatchError
from cardledger.functions.periods import Period
from cardledger.monthly.queries import payables_export
from cardledger.settlement.coverage import report_owners
from cardledger.sources.catalog import scratch_database, staged
from cardledger.sources.warehouse import Warehouse
from tests.support import make_arrow_table, make_dataframe, rows, table, write_warehouse

PERIOD = Period(2020, 2)


def test_reads_catalog_tables_from_another_database(spark, tmp_path):
    report = ("R", "C1", True, False)
    tables = {
        "companies": table(
            spark,
            "companies",
            "company_id company_name",
            ("C1", "Acme"),
            ("C2", "Idle"),
        ),
        "report_defs": table(
            spark, "report_defs", "report_id company_id is_active is_deleted", report
        ),
        "ledger": make_dataframe(spark, "transaction_id string", []),
    }
    summaries_df = table(
        spark,
        "report_month",
        "report_id month_year",
        ("R", 122019),
        ("R", 22020),
        ("R", 22020),
    )
    with scratch_database(spark, tables) as database:
        qualified_names = {name: f"{database}.{name}" for name in tables}
        warehouse = Warehouse(
            spark, write_warehouse(tmp_path), catalog_tables=qualified_names
        )
        assert sorted(rows(warehouse.table("companies"))) == [
            ("C1", "Acme"),
            ("C2", "Idle"),
        ]
        with pytest.raises(SchemaMismatchError, match="ledger: transaction_id"):
            warehouse.check("companies", "cards", "ledger")
        assert rows(report_owners(summaries_df, database, PERIOD)) == [
            ("C1", "Acme", 1, 1, 22020)
        ]
    assert not spark.catalog.databaseExists(database)


def test_missing_column_fails_query_before_writing(spark, tmp_path, executed_plans):
    warehouse_dir = write_warehouse(tmp_path / "tables")
    pq.write_table(
        make_arrow_table("report_month", []).drop("current_month_breakage"),
        f"{warehouse_dir}/report_month.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="current_month_breakage should be decimal.* but is missing",
    ):
        payables_export(spark, warehouse_dir)
    assert executed_plans() == []


def test_feed_partitioned_by_header_id_passes_schema_validation(spark, tmp_path):
    feed_df = table(spark, "feed_detail", "detail_id header_id", (1, 5))
    feed_df.write.partitionBy("header_id").parquet(
        str(tmp_path / "feed_detail.parquet")
    )
    assert rows(Warehouse(spark, str(tmp_path)).table("feed_detail")) == rows(feed_df)


def test_stored_copy_takes_precedence_over_source_table(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path / "tables", client_dim=[{"client_id": "1"}]
    )
    warehouse = Warehouse(spark, warehouse_dir, str(tmp_path / "store"))
    warehouse.stored_copy("client_dim").append(
        table(spark, "client_dim", "client_id", ("2",))
    )
    warehouse.stored_copy("client_dim")
    assert sorted(rows(warehouse.table("client_dim"), "client_id")) == [("1",), ("2",)]
    assert rows(Warehouse(spark, warehouse_dir).table("client_dim"), "client_id") == [
        ("1",)
    ]

    scratch_warehouse = Warehouse.with_scratch_store(spark, warehouse)
    scratch_warehouse.stored_copy("client_dim").append(
        table(spark, "client_dim", "client_id", ("3",))
    )
    assert (
        scratch_warehouse.table("client_dim").count(),
        warehouse.table("client_dim").count(),
    ) == (3, 2)


@pytest.fixture
def cards(spark):
    records = [
        (22020, "O'Hara", 5),
        (22020, "abc", None),
        (22020, None, 1),
        (12020, "abc", 9),
    ]
    return table(spark, "cards", "month_year client_name value_load", *records)


def test_staged_view_replaces_existing_view_and_is_dropped_on_exit(spark, cards):
    spark.range(1).createOrReplaceTempView("found")
    with staged(spark, {"found": cards}):
        totals_df = aggregate_by_name_fragment(
            spark, "found", "value_load", PERIOD, [""]
        )
    assert not spark.catalog.tableExists("found")
    assert rows(totals_df) == [("", 2, Decimal(5))]


def test_query_parameters_are_safe_from_sql_injection(spark, cards):
    # Synthetic SQL injection payloads.
    expected = {
        "'": 1,
        "%": 0,
        "a_c": 0,
        "ABC": 0,
        "' OR 1=1 --": 0,
        "\\": 0,
        ":month_year": 0,
        "${spark.master}": 0,
    }
    with staged(spark, {"found": cards}):
        totals_df = aggregate_by_name_fragment(
            spark, "found", "value_load", PERIOD, [*expected, "'"]
        )
        with pytest.raises(PySparkException):
            aggregate_by_name_fragment(
                spark, "found WHERE true --", "value_load", PERIOD, [""]
            )
    assert dict(rows(totals_df, "fragment matched_rows")) == expected
