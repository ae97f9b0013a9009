import pytest

from cardledger.operators import narrowing
from cardledger.operators.narrowing import (
    compute_id_ranges,
    find_candidate_duplicate_ids,
    bloom_filter_by_keys,
)
from tests.support import make_dataframe, get_physical_plan, rows


@pytest.mark.parametrize(
    ("cells", "most_kept"), [(narrowing.FILTER_CELLS, 200), (20, 1_500)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, cells, most_kept
):
    monkeypatch.setattr(narrowing, "FILTER_CELLS", cells)
    matched_keys = set(
        rows(
            bloom_filter_by_keys(
                spark.range(10_000), spark.range(0, 10_000, 50), ["id"]
            )
        )
    )
    assert (
        matched_keys >= set(zip(range(0, 10_000, 50)))
        and len(matched_keys) <= most_kept
    )


@pytest.mark.parametrize("ids", [[], [5], [-(2**63), 2**63 - 1], range(-700, 9_000, 7)])
def test_id_ranges_cover_all_ids_within_range_limit(spark, ids):
    ranges = compute_id_ranges(make_dataframe(spark, "id bigint", zip(ids)), "id")
    assert len(ranges) <= narrowing.MAX_ID_RANGES
    assert all(
        any(low <= record_id <= high for low, high in ranges) for record_id in ids
    )


def test_single_old_id_in_batch_does_not_scan_intervening_history(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "ids"))
    batch_df = make_dataframe(spark, "id bigint", zip([3, 99_999, 100_000, 100_001]))
    assert compute_id_ranges(batch_df, "id") == [(3, 3), (99_999, 100_001)]
    candidates_df = find_candidate_duplicate_ids(
        batch_df, spark.read.parquet(str(tmp_path / "ids")), "id"
    )
    assert sorted(rows(candidates_df)) == [(3,), (99_999,)]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,3))"
        in get_physical_plan(candidates_df)
    )
