from datetime import date

import pytest
from pyspark.sql import functions as F

from cardledger.feed import estimates, queries
from cardledger.feed.landing import LandingZone
from cardledger.feed.profiles import (
    read_snapshot_with_delta,
    merge_into_snapshot,
    profile_snapshot,
)
from cardledger.plans.feed import latest_profiles
from tests.support import bag, rows, run_sql, table


def test_landing_deduplicates_records_and_appends_late_imports_to_their_month(
    spark, tmp_path
):
    headers = table(
        spark,
        "feed_header",
        "header_id work_of_date",
        (1, "2020-01-31"),
        (2, "2020-01-05"),
        (3, None),
    )
    columns = "detail_id header_id client_id subprogram_id proxy_number city"
    valid_record = (10, 1, 1, 1, "p", "Lyon")
    first_batch = [
        valid_record,
        valid_record,
        (11, 3, None, 1, "p", None),
        (12, 1, 1, None, None, None),
        (13, 1, 1, 1, None, None),
    ]
    zone = LandingZone(spark, str(tmp_path))

    assert (
        zone.land(table(spark, "feed_detail", columns, *first_batch), headers).count()
        == 4
    )
    assert (
        zone.land(table(spark, "feed_detail", columns, *first_batch), headers).count()
        == 0
    )
    assert (
        zone.land(
            table(
                spark, "feed_detail", columns, valid_record, (20, 2, 1, 1, "q", "Nice")
            ),
            headers,
        ).count()
        == 1
    )

    january = date(2020, 1, 1)
    assert sorted(rows(zone.loaded(), "detail_id city copies work_month")) == [
        (10, "Lyon", 2, january),
        (20, "Nice", 1, january),
    ]
    assert dict(rows(zone.quarantine(), "detail_id outcome")) == {
        11: "no_date",
        12: "no_program",
        13: "no_proxy",
    }


def test_merge_never_overwrites_newer_record_with_older(
    spark, tmp_path, stop_before_publishing
):
    def merge(*records):
        feed = table(spark, "feed_detail", "proxy_number detail_id city", *records)
        return sorted(
            rows(
                merge_into_snapshot(spark, str(tmp_path), feed),
                "proxy_number city merge_action",
            )
        )

    merge(("a", 5, "Lyon"), ("b", 6, "Nice"))
    with stop_before_publishing(str(tmp_path)):
        merge(("a", 99, "Lost"))
    next_batch = [
        ("a", 4, "Older"),
        ("b", 7, None),
        ("c", 1, "Metz"),
        (None, 9, "Nowhere"),
    ]
    assert merge(*next_batch) == [
        ("a", "Lyon", "kept"),
        ("b", None, "updated"),
        ("c", "Metz", "inserted"),
    ]
    assert merge(*next_batch) == [
        ("a", "Lyon", "kept"),
        ("b", None, "kept"),
        ("c", "Metz", "kept"),
    ]
    assert profile_snapshot(spark, str(tmp_path)).unmerged().count() == 4


def test_snapshot_with_delta_gives_same_latest_profiles_as_full_feed(
    spark, odd_folder, tmp_path
):
    feed = spark.read.parquet(f"{odd_folder}/feed_detail.parquet")
    merge_into_snapshot(
        spark, str(tmp_path), feed.filter(F.col("detail_id") < 0.9 * 2**40)
    )
    snapshot_with_delta = read_snapshot_with_delta(str(tmp_path), feed)
    assert (
        bag(latest_profiles(snapshot_with_delta)) == bag(latest_profiles(feed))
        and snapshot_with_delta.count() < feed.count() / 3
    )


def assert_estimates_match_sql(result, query, folder):
    """Assert that keys and row counts match the query exactly and estimates are within 5% or 2, whichever is larger."""
    exact_counts = {
        (row["key"], row["rows"]): row["cards"]
        for row in run_sql(query, folder).to_pylist()
    }
    approx_counts = {
        (key, row_count): card_count for key, row_count, card_count in rows(result)
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_cards_per_client_is_close_to_exact_counts(spark, any_warehouse):
    query = """
        SELECT client_id AS key, count(*) AS rows, count(DISTINCT proxy_number) AS cards
        FROM feed_detail WHERE client_id IS NOT NULL GROUP BY client_id
    """
    assert_estimates_match_sql(
        queries.approx_cards_per_client(spark, any_warehouse), query, any_warehouse
    )


def test_approx_rolling_active_cards_is_close_to_exact_counts(spark, any_warehouse):
    query = """
        SELECT key, count(detail_id) AS rows, count(DISTINCT proxy_number) AS cards
        FROM (SELECT DISTINCT work_of_date::DATE AS key FROM feed_header WHERE work_of_date IS NOT NULL)
        LEFT JOIN (SELECT * FROM feed_detail JOIN feed_header USING (header_id))
               ON work_of_date::DATE BETWEEN key - 29 AND key
        GROUP BY key
    """
    assert_estimates_match_sql(
        queries.approx_rolling_active_cards(spark, any_warehouse), query, any_warehouse
    )


def test_rolling_window_spans_thirty_days_and_may_be_empty(spark):
    work_dates = ["2020-01-01", "2020-01-30", "2020-01-31"]
    headers = table(
        spark, "feed_header", "header_id work_of_date", *enumerate(work_dates)
    )
    feed = table(
        spark, "feed_detail", "header_id proxy_number", (0, "p"), (0, "p"), (0, None)
    )
    windows = estimates.estimate_rolling_active_cards(feed, headers).orderBy(
        "work_date"
    )
    assert rows(windows, "window_rows approx_cards") == [(3, 1), (3, 1), (0, 0)]


def test_card_count_includes_empty_proxy_number_and_excludes_null(spark):
    feed = table(spark, "feed_detail", "client_id proxy_number", (1, ""), (2, None))
    assert sorted(rows(estimates.estimate_cards_per_client(feed))) == [
        (1, 1, 1),
        (2, 1, 0),
    ]


def test_hot_feed_keys_are_detected_within_error_bounds(spark, any_warehouse):
    feed = spark.read.parquet(f"{any_warehouse}/feed_detail.parquet")
    approx_counts = {
        (column, value): count
        for column, value, count in rows(
            queries.approx_hot_feed_keys(spark, any_warehouse)
        )
    }
    total_rows = feed.count()
    exact_counts = {
        (column, str(value)): count
        for column in ("client_id", "proxy_number")
        for (value,), count in bag(feed, column).items()
        if value is not None
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.004 * total_rows
    } <= set(approx_counts)
    assert all(
        exact_counts[key] >= 0.002 * total_rows
        and abs(exact_counts[key] - count) <= 0.002 * total_rows
        for key, count in approx_counts.items()
    )


def test_frequent_value_is_detected_when_cardinality_far_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 250 == 0, "hot")
        .when(id_col % 525 == 1, "warm")
        .otherwise(id_col.cast("string"))
    )
    keys_df = spark.range(400_000, numPartitions=3).select(key.alias("key"))
    ((_, value, count),) = rows(
        estimates.find_frequent_values(
            keys_df, ["key"], min_share=0.003, tolerance=0.001
        )
    )
    assert (value, count) == ("hot", pytest.approx(1_600, abs=400))
