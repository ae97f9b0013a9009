import random
from collections import Counter

import pytest

from cardledger.operators.latest import (
    as_of_join,
    get_latest_records,
    get_latest_records_with_ties,
)
from cardledger.sinks.scratch import materialize
from tests.support import bag, make_dataframe, get_physical_plan


def test_latest_record_takes_all_columns_from_one_row_and_reduces_before_shuffle(spark):
    records = [
        ("a", 7, "Old"),
        ("a", 9, None),
        ("a", 9, None),
        (None, 1, "x"),
        ("b", None, "y"),
        ("b", 0, "z"),
    ]
    latest_df = get_latest_records(
        make_dataframe(spark, "key string, id int, city string", records),
        ["key"],
        ["id"],
    )
    assert bag(latest_df) == Counter([("a", 9, None), (None, 1, "x"), ("b", 0, "z")])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_retains_and_counts_all_tied_records(spark):
    input_df = make_dataframe(
        spark,
        "key string, day int, id int",
        [("a", 2, 1), ("a", 2, 2), ("a", 1, 9), ("b", 5, 3)],
    )
    latest_df = get_latest_records_with_ties(input_df, ["key"], "day", "id")
    assert bag(latest_df, "id ties last_id") == Counter(
        [(1, 2, 2), (2, 2, 2), (3, 1, 3)]
    )


@pytest.mark.parametrize(
    ("slice_rows", "copies"), [(None, 2), (1, 0), (7, 0), (25, 200)]
)
def test_as_of_join_matches_brute_force_search(spark, slice_rows, copies):
    rng = random.Random(3)
    keys = ["a", "a", "a", "b", "c", None]
    days = [None, *range(12)]
    history = [
        (rng.choice(keys), rng.choice(days), rng.choice([None, "x", "y"]), n)
        for n in range(40)
    ]
    history += [("a", 3, "copied", 20_000)] * copies
    probes = [
        (rng.choice([*keys, "unseen"]), rng.choice([-1, *days])) for _ in range(150)
    ]

    def find_as_of_match(key, day):
        candidates = [
            row
            for row in history
            if None not in (key, day, row[1]) and row[0] == key and row[1] <= day
        ]
        return (
            key,
            day,
            *max(candidates, key=lambda row: row[3], default=[None] * 4)[2:],
        )

    probes_df = materialize(
        make_dataframe(spark, "key string, day int", probes), "probes"
    )
    history_df = materialize(
        make_dataframe(spark, "key string, day int, city string, id int", history),
        "history",
    )
    assert bag(
        as_of_join(probes_df, history_df, ["key"], "day", ["id"], slice_rows)
    ) == Counter(find_as_of_match(*probe) for probe in probes)
