import random
from collections import Counter
from itertools import groupby

import pytest

from cardledger.operators.versioning import build_version_history
from cardledger.sinks.scratch import materialize
from tests.support import bag, make_dataframe, get_physical_plan

SCHEMA = "card string, id bigint, city string, street string"


def reference_versions(records):
    expected = []
    for card, card_records in groupby(
        sorted(set(records), key=lambda record: record[:2]),
        key=lambda record: record[0],
    ):
        runs = [
            (values, [record[1] for record in run])
            for values, run in groupby(card_records, key=lambda record: record[2:])
        ]
        end_ids = [ids[0] for _, ids in runs[1:]] + [None]
        for version, ((values, ids), end_id) in enumerate(zip(runs, end_ids), 1):
            expected.append((card, version, ids[0], end_id, len(ids), *values))
    return Counter(expected)


@pytest.mark.parametrize("slice_rows", [None, 1, 3, 8, 40])
def test_version_history_is_independent_of_slice_boundaries(spark, slice_rows):
    rng = random.Random(slice_rows or 0)
    records = []
    for card, record_count, change_probability in [
        ("still", 90, 0),
        ("calm", 200, 0.06),
        ("busy", 150, 0.7),
        ("new", 1, 0),
    ]:
        values = (None, None)
        for record_id in sorted(rng.sample(range(10**12), record_count)):
            if rng.random() < change_probability:
                values = (rng.choice([None, "", "a"]), rng.choice([None, "a"]))
            records += [(card, record_id, *values)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(records)

    input_df = materialize(make_dataframe(spark, SCHEMA, records), "records")
    history_df = build_version_history(
        input_df, ["card"], "id", ["city", "street"], slice_rows
    )
    assert bag(history_df) == reference_versions(records)


def test_deduplicates_heavily_repeated_rows_before_window(spark):
    records = [("card", 5, "a", None)] * 3_000 + [
        ("card", 1, "a", None),
        ("card", 9, "b", None),
    ]
    input_df = materialize(make_dataframe(spark, SCHEMA, records), "flood")
    history_df = build_version_history(
        input_df, ["card"], "id", ["city", "street"], slice_rows=100
    )
    assert "functions=[]" in get_physical_plan(history_df)
    assert bag(history_df) == reference_versions(records)
