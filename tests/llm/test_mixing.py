from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import deadlines, mixing
from cardledger.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    schedule_mixture,
    collect_tempered_weights,
    compute_integer_quotas,
)
from cardledger.llm.queries import source_mixture
from tests.llm.corpus import documents, make_edge_case_records
from tests.support import bag, rows


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "", "en", source) for doc_id, source in enumerate(sources)]
    )


def collect_placements(input_df, weights, **options):
    schedule_df = schedule_mixture(input_df, weights, **options)
    return bag(schedule_df.select("document.doc_id", *schedule_df.columns[1:]))


def build_temperature_schedule(spark, folder, sizes):
    corpus(spark, sizes).write.parquet(f"{folder}/documents.parquet")
    return source_mixture(spark, str(folder))


def assert_proportional_mix(sequence, weights):
    """Assert that in every prefix, each source deviates from its target share by less than one block."""
    counts = Counter()
    total_weight = sum(weights.values())
    for length, source in enumerate(sequence, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(length * weight, total_weight)) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_schedule_fills_period_with_deviation_below_one_block(quotas):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(earliest_deadline_first(quotas))
        for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(quotas))], dict(enumerate(quotas))
    )


def test_weights_reduce_to_smallest_exact_quotas():
    assert (
        compute_integer_quotas([0.5, 0.3, 0.2])
        == compute_integer_quotas([50, 30, 20])
        == [5, 3, 2]
    )
    assert compute_integer_quotas([1, 1e-9]) == [10**9, 1]
    assert compute_integer_quotas([1, 1e-13]) == [10**13, 1]
    assert compute_integer_quotas([1 / 2, 1 / 3, 1 / 6]) == [3, 2, 1]


def test_skewed_source_is_sliced_and_mix_is_proportional_until_a_source_is_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MIN_SLICE_ROWS", 20)
    weights = {"hot": 7, "b": 2, "c": 1, None: 1}
    input_df = corpus(
        spark, {"hot": 900, "b": 100, "c": 200, None: 40, "unlisted": 40, "banned": 5}
    )
    schedule_df = schedule_mixture(
        input_df, {**weights, "banned": 0, "absent": 3}, block_size=2
    )
    placements = rows(
        schedule_df.filter("slot IS NOT NULL"),
        "slot place document.source release deadline selected",
    )
    assert len(placements) == 1280 and all(
        release <= slot < deadline for slot, _, _, release, deadline, _ in placements
    )

    selected_rows = sorted(
        (slot, place, source if source in weights else None)
        for slot, place, source, *_, selected in placements
        if selected
    )
    assert [(slot, place) for slot, place, _ in selected_rows] == [
        divmod(i, 2) for i in range(len(selected_rows))
    ]
    assert_proportional_mix(
        [source for _, place, source in selected_rows if place == 0], weights
    )
    assert sum(source == "b" for _, _, source in selected_rows) == 100


def test_mix_preserves_rows_and_order_is_independent_of_partitioning(spark):
    input_df = corpus(spark, {"a": 30, "b": 4})
    weights = {"a": 2, "b": 1}
    mixed = rows(mix_sources(input_df, weights, epochs=3))
    assert mixed == rows(mix_sources(input_df.repartition(5), weights, epochs=3))
    assert mixed != rows(mix_sources(input_df, weights, epochs=3, seed=1))
    assert set(mixed) <= set(rows(input_df))
    assert {(row[3], count) for row, count in Counter(mixed).items()} == {
        ("a", 1),
        ("b", 3),
    }
    assert_proportional_mix([row[3] for row in mixed], weights)


def test_tempered_weights_downsample_only_large_sources(spark):
    input_df = corpus(spark, {"hot": 400, "b": 25, "c": 4, None: 1})
    assert collect_tempered_weights(input_df) == {
        "hot": round(430 * 20 / 28),
        "b": 25,
        "c": 4,
        None: 1,
    }


def test_rare_and_null_sources_are_fully_retained_alongside_large_source(
    spark, tmp_path
):
    small_sizes = {"odd": 41, "rare": 1, None: 1}
    schedule_df = build_temperature_schedule(
        spark, tmp_path, {"hot": 110_000, **small_sizes}
    )
    selected_counts = dict(
        rows(schedule_df.filter("selected").groupBy("source").count())
    )
    assert selected_counts.pop("hot") < 110_000 and selected_counts == small_sizes


@pytest.mark.parametrize(
    "quotas", [[301, 97, 97, 13, 5, 2, 1], [*range(1, 25), *[1] * 60, 150]]
)
def test_parallel_schedule_matches_sequential_schedule(spark, monkeypatch, quotas):
    weights = dict(zip([None, "", "é", *map(str, range(len(quotas)))], quotas))
    input_df = corpus(spark, {source: 3 * quota for source, quota in weights.items()})
    sequential = collect_placements(input_df, weights, block_size=2, epochs=2)
    monkeypatch.setattr(mixing, "SHORT_PERIOD", 0)
    monkeypatch.setattr(deadlines, "MIN_BAND_BLOCKS", 1)
    assert collect_placements(input_df, weights, block_size=2, epochs=2) == sequential


def test_assigns_per_source_weights_and_slots_at_high_cardinality(
    spark, tmp_path, as_if_large
):
    sizes = {
        **{f"large{n:04}": 9 for n in range(1_100)},
        **{f"small{n:04}": 1 for n in range(3_300)},
    }
    targets = {source: min(size, 6) for source, size in sizes.items()}
    placements = rows(
        build_temperature_schedule(spark, tmp_path, sizes).filter("selected"),
        "slot source weight",
    )
    source_slots = zip(targets, earliest_deadline_first(list(targets.values())))
    expected = sorted(
        (slot, source, targets[source] / 9_900)
        for source, slots in source_slots
        for slot in slots
    )
    assert sorted(placements)[:9_900] == expected


def test_dataframe_weights_match_dict_weights(spark):
    input_df = corpus(spark, {"a": 30, "unlisted": 4, None: 3, "banned": 2})
    weights = {"a": 4, None: 2, "banned": 0, "absent": 5}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight bigint"
    )
    assert collect_placements(input_df, weights_df) == collect_placements(
        input_df, weights
    )
    with pytest.raises(ValueError, match="weights"):
        schedule_mixture(
            input_df, weights_df.selectExpr("source", "weight / 3 AS weight")
        )


def test_tiny_weight_does_not_truncate_mixture(spark):
    assert (
        mix_sources(corpus(spark, {"a": 125_000, "b": 1}), {"a": 1, "b": 8e-6}).count()
        == 125_001
    )


def test_period_exceeding_64_bits_schedules_every_block_within_its_window(spark):
    input_df = corpus(spark, {"a": 300, "b": 300, "c": 300})
    weights = {"a": 2**0.5, "b": 3**0.5, "c": 5**0.5 / 1e9}
    placements = sorted(
        rows(
            schedule_mixture(input_df, weights),
            "slot release deadline document.source selected",
        )
    )
    assert (
        len(
            {
                slot
                for slot, release, deadline, *_ in placements
                if release <= slot < deadline
            }
        )
        == 900
    )
    source_by_slot = {
        slot: source for slot, _, _, source, selected in placements if selected
    }
    assert (
        list(source_by_slot) == list(range(len(source_by_slot)))
        and Counter(source_by_slot.values())["b"] == 300
    )
    assert_proportional_mix(
        source_by_slot.values(),
        dict(zip(weights, compute_integer_quotas(list(weights.values())))),
    )
    with pytest.raises(ValueError, match="64 bits"):
        schedule_mixture(input_df, {"a": 1, "b": 1e-30})


def test_edge_case_and_duplicate_rows_are_all_scheduled(spark):
    input_df = documents(spark, make_edge_case_records())
    assert bag(
        mix_sources(
            input_df, Counter(source for *_, source in make_edge_case_records())
        )
    ) == bag(input_df)


def test_empty_input_or_weights_returns_empty_mixture(spark):
    empty_df = documents(spark, [])
    assert (
        rows(mix_sources(empty_df, collect_tempered_weights(empty_df)))
        == rows(mix_sources(corpus(spark, {"a": 2}), {}))
        == []
    )
    with pytest.raises(ValueError, match="weights"):
        mix_sources(empty_df, {"a": -1})
