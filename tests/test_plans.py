"""Tests for the physical plans of queries over the largest tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardledger.defaults import PERIOD, RUN_DATE
from cardledger.dimension.sync import imported_programs, sync_dimension
from cardledger.feed import landing
from cardledger.feed.profiles import build_profile_history, get_profiles_at_expiry
from cardledger.monthly.card_sheets import (
    build_card_sheet_rows,
    report_lines,
    store_report_lines,
)
from cardledger.monthly.programs import build_program_report
from cardledger.monthly.statements import statements
from cardledger.plans.reports import join_summaries_to_owners
from cardledger.session import session_settings
from cardledger.sources.warehouse import Warehouse
from tests.support import bag, get_physical_plan


def get_daily_programs(tables):
    return imported_programs(*tables("feed_header", "feed_detail"), RUN_DATE, RUN_DATE)


PLAN_BUILDERS = {
    "daily sync": lambda tables: sync_dimension(
        *tables("client_dim"), get_daily_programs(tables)
    ),
    "program report": lambda tables: build_program_report(
        *tables("program_month", "client_dim"), PERIOD
    ),
    "statements": lambda tables: statements(
        join_summaries_to_owners(*tables("report_month", "report_defs", "companies")),
        *tables("ledger"),
        PERIOD
    ),
    "card sheets": lambda tables: build_card_sheet_rows(
        *tables("cards", "client_dim", "feed_detail"), PERIOD
    ),
    "report lines": lambda tables: report_lines(
        *tables("report_defs", "cards"), PERIOD
    ),
    "profile versions": lambda tables: build_profile_history(*tables("feed_detail")),
    "profiles at expiry": lambda tables: get_profiles_at_expiry(
        *tables("cards", "feed_detail", "feed_header")
    ),
}


@pytest.fixture
def tables(spark, data_root):
    return Warehouse(spark, str(data_root / "sf0.01")).tables


@pytest.mark.parametrize("name", PLAN_BUILDERS)
@pytest.mark.parametrize("large", [False, True])
def test_plan_has_no_forced_table_broadcast_cross_join_or_python_udf(
    spark, request, tables, name, large
):
    """Only Bloom filter cells and one row per slice may be broadcast, since both are bounded in size."""
    if large:
        request.getfixturevalue("as_if_large")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(PLAN_BUILDERS[name](tables))
    assert not re.search("NestedLoop|CartesianProduct|Python", plan)
    allowed_key_pattern = r"\[_cell#|\[_key#" if large else r"\[_cell#"
    assert all(
        re.search(allowed_key_pattern, join)
        for join in re.findall("BroadcastHashJoin .*", plan)
    )


def test_daily_sync_pushes_down_header_filter_and_prunes_feed_columns(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = (
            line
            for line in get_physical_plan(get_daily_programs(tables)).splitlines()
            if "feed_detail" in line
        )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(header_id.*LessThanOrEqual\(header_id",
        scan,
    )
    assert "first_name" not in scan


def test_period_filter_is_pushed_down_to_every_cards_scan(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = [
            line
            for line in get_physical_plan(
                PLAN_BUILDERS["card sheets"](tables)
            ).splitlines()
            if "cards.parquet" in line
        ]
    assert scans and all("EqualTo(month_year,22020)" in scan for scan in scans)
    assert sum("card_comment" in scan for scan in scans) == 1


def test_large_card_sheets_scan_cards_twice_and_prefilter_feed_with_semi_join(
    as_if_large, tables, executed_plans
):
    PLAN_BUILDERS["card sheets"](tables).write.format("noop").mode("overwrite").save()
    assert "".join(executed_plans()).count("/cards.parquet]") == 2
    assert "BroadcastHashJoin LeftSemi" in executed_plans()[-1]


def test_large_report_lines_are_joined_once(
    as_if_large, tables, executed_plans, tmp_path
):
    store_report_lines(PLAN_BUILDERS["report lines"](tables), str(tmp_path))
    assert (
        sum(
            "/cards.parquet]" in plan and "/report_defs.parquet]" in plan
            for plan in executed_plans()
        )
        == 1
    )


def test_landing_shuffles_once_without_sort_and_splits_skewed_month(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(landing, "MIN_FILE_RECORDS", 10)
    feed_detail, feed_header = tables("feed_detail", "feed_header")
    skewed_date = F.least("work_of_date", F.lit("2019-06-01").cast("timestamp_ntz"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        classified_df = landing.classify_records(
            feed_detail, feed_header.withColumn("work_of_date", skewed_date)
        )
        assert (
            "Sort" not in get_physical_plan(classified_df)
            and get_physical_plan(classified_df).count("Exchange hashpartitioning") == 1
        )
        partitions_per_month = Counter(
            month
            for month, _ in bag(
                classified_df.select("work_month", F.spark_partition_id())
            )
        )
    assert partitions_per_month.pop(date(2019, 6, 1)) > 1 and set(
        partitions_per_month.values()
    ) == {1}
