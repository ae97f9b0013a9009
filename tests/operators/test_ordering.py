import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.operators.ordering import with_row_numbers, with_running_total
from cardledger.operators.slices import SLICE_COLUMN, RangeSlicer
from cardledger.sinks.scratch import materialize
from tests.support import bag, make_dataframe, get_physical_plan, rows

SCHEMA = "id bigint, currency string, name string, moment timestamp_ntz, amount decimal(19,4)"


@pytest.fixture
def sample(spark):
    """Return a DataFrame with sparse IDs, a skewed currency column and edge-case values in every column."""
    rng = random.Random(7)
    dst_gap_time = datetime(2019, 3, 10, 2, 30)
    df = make_dataframe(
        spark,
        SCHEMA,
        [
            (
                row_id,
                rng.choice(["USD"] * 6 + [None, None, "CAD", "", f"rare{row_id % 9}"]),
                rng.choice(
                    [None, "", " ", "a", "a ", "B", 'q"\\', "é", "￮", "\U0001f600"]
                ),
                rng.choice(
                    [None, dst_gap_time + timedelta(microseconds=rng.randrange(50))]
                ),
                Decimal(rng.randrange(-(10**6), 10**9)) / 10_000,
            )
            for row_id in rng.sample(range(-(2**61), 2**61), 600)
        ],
    )
    return materialize(df, "sample")


@pytest.mark.parametrize("slice_rows", [None, 1, 25])
@pytest.mark.parametrize(
    ("group", "order"),
    [
        ([], ["moment", "id"]),
        (["currency"], ["name", "id"]),
        (["currency", "name"], ["amount", "id"]),
    ],
)
def test_row_numbers_match_native_window(sample, group, order, slice_rows):
    expected_df = sample.withColumn(
        "n", F.row_number().over(Window.partitionBy(*group).orderBy(*order)) + 99
    )
    numbered_df = with_row_numbers(
        sample, "n", order, group, start=100, slice_rows=slice_rows
    )
    assert numbered_df.columns == expected_df.columns
    assert bag(numbered_df) == bag(expected_df)


@pytest.mark.parametrize("slice_rows", [None, 10])
def test_running_and_group_totals_match_native_window(sample, slice_rows):
    currency_window = Window.partitionBy("currency")
    expected_df = sample.select(
        "id",
        F.sum("amount").over(currency_window.orderBy("id")),
        F.sum("amount").over(currency_window),
    )
    totals_df = with_running_total(
        sample, F.col("amount"), "running", ["id"], ["currency"], "total", slice_rows
    )
    assert bag(totals_df, "id running total") == bag(expected_df)


def test_row_numbers_are_independent_of_input_partitioning(sample):
    single_partition_df, multi_partition_df = (
        with_row_numbers(sample.repartition(num_partitions), "n", ["id"], slice_rows=20)
        for num_partitions in (1, 7)
    )
    assert bag(single_partition_df) == bag(multi_partition_df)


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    duplicates_df = make_dataframe(spark, "name string", [("a",)] * 40 + [("b",)] * 3)
    numbered_df = with_row_numbers(duplicates_df, "n", ["name"], slice_rows=2)
    assert sorted(rows(numbered_df)) == [
        ("a" if n <= 40 else "b", n) for n in range(1, 44)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(with_row_numbers(make_dataframe(spark, SCHEMA, []), "n", ["id"])) == []


def test_skewed_group_is_sliced_evenly_and_small_groups_are_not_sliced(spark):
    cards_df = spark.range(60_000).withColumn(
        "currency", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 999)
    )
    slicer = RangeSlicer(cards_df, ["currency"], ["id"], slice_rows=1_000)
    assert (
        max(bag(slicer.with_slices(cards_df), f"currency {SLICE_COLUMN}").values())
        < 2_500
    )
    assert rows(slicer.in_cut_groups(cards_df).select("currency").distinct()) == [(-1,)]


def test_global_row_numbering_shuffles_only_slice_totals_to_single_partition(spark):
    numbered_df = with_row_numbers(
        spark.range(0, 500_000, 5), "n", ["id"], slice_rows=50
    )
    assert get_physical_plan(numbered_df).count("SinglePartition") <= 1
    assert numbered_df.filter("n <> id / 5 + 1").isEmpty()
