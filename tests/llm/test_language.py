import math
from collections import Counter

import pytest

from cardledger.llm import language
from cardledger.llm.language import identify_language, train_language_model
from cardledger.llm.queries import language_predictions
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import rows

LANGUAGES = ["de", "en", "ru"]


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, generate_prose(seed, 100, lang), lang)
        for seed in range(10)
        for lang in LANGUAGES
    ]
    return train_language_model(documents(spark, examples))


def predict_languages(spark, model, *texts):
    return [
        row[1:]
        for row in sorted(
            rows(identify_language(documents(spark, enumerate(texts)), model))
        )
    ]


def ngrams(text):
    return [
        f" {text} "[start : start + size]
        for size in range(1, 5)
        for start in range(len(text) + 3 - size)
    ]


def test_scores_match_unhashed_naive_bayes_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_CHARACTERS", 5)
    training = [(1, "abab ba", "x"), (2, "bab", "x"), (3, "abba éa", "y")]
    counts = {
        lang: Counter(
            gram
            for _, text, label in training
            if label == lang
            for gram in ngrams(text)
        )
        for lang in "xy"
    }
    vocab = set(counts["x"]) | set(counts["y"])

    def log_joint(text, lang, prior):
        lang_counts = counts[lang]
        likelihoods = (
            (lang_counts[gram] + 1) / (lang_counts.total() + len(vocab))
            for gram in ngrams(text)
            if gram in vocab
        )
        return math.log(prior) + sum(map(math.log, likelihoods))

    texts = ["ab", "bba", "zz éa b"]
    margins = [
        log_joint(text, "x", 2 / 3) - log_joint(text, "y", 1 / 3) for text in texts
    ]
    assert predict_languages(
        spark,
        train_language_model(documents(spark, training), smoothing=1),
        "AB!",
        *texts[1:],
    ) == [
        (
            "x" if margin > 0 else "y",
            pytest.approx(1 / (1 + math.exp(-abs(margin))), abs=1e-4),
        )
        for margin in margins
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    assert predict_languages(
        spark, model, generate_prose(1, 12_000, "en") + generate_prose(1, 30_000, "de")
    ) == [("de", 1.0)]


def test_edge_cases_are_scored_and_texts_without_letters_are_undetermined(spark):
    edge_case_df = documents(spark, make_edge_case_records())
    actual = rows(identify_language(edge_case_df, train_language_model(edge_case_df)))
    assert len(actual) == len(make_edge_case_records()) and all(
        0 <= score <= 1 for _, _, score in actual
    )
    assert {doc_id for doc_id, predicted, _ in actual if predicted == "und"} == {
        0,
        1,
        2,
        5,
        7,
        None,
    }


def test_ties_pick_first_language_and_empty_training_set_predicts_undetermined(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a"), (3, "other", None)])
    )
    assert predict_languages(spark, tied_model, "same") == [("a", 0.5)]
    assert predict_languages(spark, tied_model) == []
    assert predict_languages(
        spark, train_language_model(documents(spark, [])), "text"
    ) == [("und", 0.0)]


def test_held_out_accuracy_meets_threshold(spark, data_root):
    folder = str(data_root / "sf0.01")
    held_out_df = language_predictions(spark, folder).filter("held_out")
    pairs = rows(
        held_out_df.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"),
        "lang lang_pred",
    )
    assert len(pairs) > 150 and sum(
        lang == predicted for lang, predicted in pairs
    ) >= 0.98 * len(pairs)
