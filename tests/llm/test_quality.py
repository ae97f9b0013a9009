"""The low-quality texts are synthetic, made by deliberately corrupting generated prose."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
)
from cardledger.llm.queries import quality_verdicts
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import bag, get_physical_plan, rows

CLEAN_DOCUMENTS = [
    (100 * lang_index + seed, generate_prose(seed, 60 + 20 * seed, lang), lang)
    for lang_index, lang in enumerate(["en", "de", "ru"])
    for seed in range(20)
]
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in generate_prose(1, 200).split()),
    " | ".join(generate_prose(2, 200).split()),
    generate_prose(3, 200).upper(),
    " ".join(word for word in generate_prose(4, 400).split() if len(word) > 4),
    " ".join(str(number**3) for number in range(200)),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(
            spark,
            [*CLEAN_DOCUMENTS, *((None, text, "xx") for text in LOW_QUALITY_TEXTS)],
        )
    )


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.2, 0.8], [0.2, 0.8]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    (distances,) = rows(
        spark.range(1).select(
            *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
        )
    )
    assert distances == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))), abs=1e-7
    )


def test_quality_counts_match_brute_force_on_edge_cases_and_repetitive_texts(
    spark, references
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAb#<é  \n\t\r", k=rng.randint(0, 500))) for _ in range(80)
    ]
    distinct = [f"w{number}" for number in range(50)]
    boundary_texts = [
        " ".join(words)
        for words in (
            distinct[:49],
            distinct,
            distinct + ["a"] * 50,
            distinct + ["a"] * 51,
        )
    ]
    records = [
        *make_edge_case_records(),
        *enumerate([*random_texts, *boundary_texts, *LOW_QUALITY_TEXTS], start=1000),
    ]
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert bag(
        assess_quality(documents(spark, records), references), columns
    ) == Counter(
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text, *_ in records
    )


def test_drops_low_quality_and_keeps_clean_rows_regardless_of_language_label(
    spark, references
):
    assert [reference.language for reference in references] == ["de", "en", "ru"]
    unseen = [
        (None, generate_prose(50, 55, "ru"), None),
        (7, generate_prose(51, 5_000, "de"), "en"),
    ]
    input_df = documents(
        spark,
        [
            *CLEAN_DOCUMENTS,
            *unseen,
            *unseen,
            *enumerate([*LOW_QUALITY_TEXTS, None, ""]),
        ],
    )
    assert bag(drop_low_quality(input_df, references)) == bag(
        documents(spark, [*CLEAN_DOCUMENTS, *unseen, *unseen])
    )
    assert rows(assess_quality(documents(spark, unseen), references), "reference") == [
        ("ru",),
        ("de",),
    ]


@pytest.mark.parametrize(
    "flood",
    [LOW_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[3], "spam " * 500],
    ids=["symbols", "keywords", "one word"],
)
def test_reference_is_robust_to_a_majority_of_low_quality_near_duplicates(spark, flood):
    english_records = CLEAN_DOCUMENTS[:20]
    corpus = documents(
        spark,
        [
            *english_records,
            *((doc_id, f"{flood} {doc_id}") for doc_id in range(950, 1050)),
        ],
    )
    assert bag(drop_low_quality(corpus, fit_references(corpus))) == bag(
        documents(spark, english_records)
    )


def test_verdicts_match_sample_labels_without_python_udfs_or_shuffles(spark, data_root):
    folder = str(data_root / "sf0.01")
    verdicts = quality_verdicts(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(verdicts))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    confusion = bag(
        verdicts.where("n_words >= 50").join(labels, "doc_id"), "quality kept"
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.02 * confusion[0, False]
    )


@pytest.mark.parametrize(
    "records", [[], [(1, None)], [(1, "### " * 60)], make_edge_case_records()]
)
def test_fit_references_handles_empty_and_degenerate_input(spark, records):
    corpus = documents(spark, records)
    verdicts = rows(assess_quality(corpus, fit_references(corpus)), "kept base_failed")
    assert len(verdicts) == len(records) and set(verdicts) <= {
        (True, False),
        (False, False),
        (False, True),
    }


def test_only_base_rules_apply_without_references(spark):
    assert rows(
        assess_quality(documents(spark, [(1, LOW_QUALITY_TEXTS[0]), (2, "short")]), []),
        "kept reference",
    ) == [
        (True, None),
        (False, None),
    ]
