import random
import re
import string
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm import decontamination
from cardledger.llm.decontamination import drop_contaminated, find_contamination
from cardledger.llm.winnowing import hash_words, winnow
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import bag, make_dataframe, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
small_vocabulary_words = st.sampled_from([b"a", b"b", b"c"])


def brute_force(records, items, window=10):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := tokenize(text)) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    expected = Counter()
    for doc_id, text, *_ in records:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(item_ids_by_ngram[words[start : start + size]])
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return expected


def summary(result_df):
    return Counter(
        (*counts, tuple(ids))
        for *counts, ids in rows(result_df, "doc_id n_words n_hit item_ids")
    )


@given(
    st.lists(small_vocabulary_words),
    st.lists(small_vocabulary_words, min_size=10, max_size=10),
    st.lists(small_vocabulary_words),
)
def test_shared_window_yields_same_fingerprint_at_same_offset(prefix, shared, suffix):
    (offset,), (fingerprint,) = winnow(hash_words(shared), 6, 10)
    assert (len(prefix) + offset, fingerprint) in zip(
        *winnow(hash_words(prefix + shared + suffix), 6, 10)
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 1), (5, 5)])
def test_small_vocabulary_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, window, gram
):
    monkeypatch.setattr(
        decontamination, "MAX_FILTER_CELLS", 1 if gram == 1 else 1 << 16
    )
    rng = random.Random(window)
    records = [
        (doc_id, " ".join(rng.choices("aaAb", k=rng.randint(0, 80))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, ", ".join(rng.choices("aab", k=rng.randint(6, 25))))
        for item_id in range(5, 25)
    ]
    result_df = find_contamination(
        documents(spark, records),
        make_dataframe(spark, BENCHMARK_SCHEMA, items),
        window,
        gram,
    )
    assert summary(result_df) == brute_force(records, items, window)


def test_edge_cases_match_brute_force_with_large_table_plans(spark, as_if_large):
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (10, "two-words"),
        (10, "two words"),
        (None, "漢字 😀"),
        (4, "É"),
        (5, "ha " * 40),
        (6, generate_prose(0, 25_000)[-300:]),
        (7, generate_prose(1)),
        (9, generate_prose(3)[:200]),
    ]
    result_df = find_contamination(
        documents(spark, make_edge_case_records()),
        make_dataframe(spark, BENCHMARK_SCHEMA, items),
    )
    assert summary(result_df) == brute_force(make_edge_case_records(), items)


def test_drops_ten_word_overlap_and_keeps_nine_word_overlap(spark):
    item_words = [f"w{i}" for i in range(30)]
    leaked, near_miss = (
        f"x y {' '.join(item_words[7:end]).upper()} z" for end in (17, 16)
    )
    input_df = documents(
        spark,
        [(1, leaked), (1, near_miss), (None, leaked), (None, near_miss), (2, None)],
    )
    benchmark_df = make_dataframe(spark, BENCHMARK_SCHEMA, [(0, " ".join(item_words))])
    expected_df = documents(spark, [(1, near_miss), (None, near_miss), (2, None)])
    assert bag(drop_contaminated(input_df, benchmark_df)) == bag(expected_df)
    assert ([{"start": 2, "end": 12}],) in rows(
        find_contamination(input_df, benchmark_df), "spans"
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(
            find_contamination(
                documents(spark, []),
                make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")]),
            )
        )
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_dataframe(spark, BENCHMARK_SCHEMA, [])
    )
    assert summary(result_df) == {(1, 2, 0, ()): 1}
