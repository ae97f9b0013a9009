"""The insults and biased labels in these tests are synthetic."""

import random

import pytest

from cardledger.llm.queries import toxicity_scores
from cardledger.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    score_toxicity,
    swap_identities,
    train_toxicity_model,
    word_parts,
)
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import make_dataframe, rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, *texts):
    return [
        score
        for _, score, _ in sorted(
            rows(score_toxicity(documents(spark, enumerate(texts)), model))
        )
    ]


def test_swap_identities_cycles_through_other_terms_in_the_group():
    groups = dict.fromkeys("abc", "abc")
    assert [swap_identities(["x", "b"], groups, rotation) for rotation in range(3)] == [
        ["x", "a"],
        ["x", "c"],
        ["x", "a"],
    ]


def test_counterfactual_penalty_removes_identity_bias_from_neutral_mentions(spark):
    rng = random.Random(0)
    toxic = [
        f"{generate_prose(seed, 4)[:-1]} gay {rng.choice(['idiot', 'moron', 'scum', 'trash'])}"
        for seed in range(200)
    ]
    neutral = [
        f"{generate_prose(seed, 4)[:-1]} {rng.choice(['straight', 'tall', 'kind'])} person"
        for seed in range(200, 600)
    ]
    train_df = documents(spark, enumerate(toxic + neutral))
    labels = make_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 200)) for doc_id in range(600)]
    )
    probes = ["she is gay", "she is straight", "she is scum"]

    baseline = score_texts(
        spark,
        train_toxicity_model(
            train_df, labels, ToxicityTrainingConfig(counterfactual_weight=0)
        ),
        *probes,
    )
    debiased = score_texts(spark, train_toxicity_model(train_df, labels), *probes)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        debiased[0] < 0.1
        and debiased[0] == pytest.approx(debiased[1], abs=0.02)
        and debiased[2] > 0.9
    )


def test_word_parts_returns_the_word_and_its_prefixes():
    assert word_parts("cad") == ["cad"]
    assert word_parts("idiot") == ["idiot", "idio-", "idiot-"]
    assert word_parts("blockheaded") == [
        "blockheaded",
        "bloc-",
        "block-",
        "blockh-",
        "blockhe-",
        "blockhea-",
    ]


def test_flags_unseen_variants_of_insults_but_not_of_identity_terms(spark):
    insults = ["idiot", "idiots", "moron", "morons", "scum", "trash"]
    toxic = [
        f"{generate_prose(seed, 4)[:-1]} muslim {insults[seed % 6]}"
        for seed in range(200)
    ]
    neutral = [
        f"{generate_prose(seed, 4)[:-1]} kind person" for seed in range(200, 600)
    ]
    labels = make_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 200)) for doc_id in range(600)]
    )
    model = train_toxicity_model(documents(spark, enumerate(toxic + neutral)), labels)
    insult_score, identity_score = score_texts(
        spark, model, "she is idiotic", "she is muslima"
    )
    assert insult_score > 0.9 and identity_score < 0.1


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    )
    outcomes = rows(held_out_df, "toxic predicted")
    tp = outcomes.count((1, 1))
    assert tp > 0.9 * (tp + outcomes.count((1, 0))) and tp > 0.95 * (
        tp + outcomes.count((0, 1))
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    flip_expr = "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    original, flipped = (
        dict(rows(toxicity_scores(spark, str(folder)), "doc_id score"))
        for folder in (sample_dir, tmp_path)
    )
    assert flipped == pytest.approx(original, abs=1e-3)


def test_scores_all_edge_case_rows_and_does_not_truncate_long_texts(spark):
    model = ToxicityModel({"scum": 2_000.0, "ha": -5_000.0}, 0.0)
    scored = rows(score_toxicity(documents(spark, make_edge_case_records()), model))
    assert len(scored) == len(make_edge_case_records()) and set(scored) >= {
        (0, 0.5, 1),
        (None, 0.5, 1),
        (11, 0.0, 0),
    }
    assert score_texts(spark, model, generate_prose(0, 25_000) + " SCUM!")[0] > 0.99


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1 / 3),
        ([(None, 1), (0, None), (1, 0), (2, 0)], 1 / 7),
        ([(3, 0), (3, 1)], 0.6),
    ],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = train_toxicity_model(
        documents(spark, make_edge_case_records()),
        make_dataframe(spark, LABEL_SCHEMA, labels),
    )
    assert score_texts(spark, model, None, "scum") == pytest.approx([expected] * 2)


def test_training_respects_max_examples_and_empty_input_returns_no_scores(spark):
    labels = make_dataframe(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(10)])
    model = train_toxicity_model(
        documents(spark, make_edge_case_records()),
        labels,
        ToxicityTrainingConfig(max_examples=2),
    )
    assert score_texts(spark, model, "") == pytest.approx([1 / 7])
    assert score_texts(spark, train_toxicity_model(documents(spark, []), labels)) == []
