import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.functions.periods import Period
from cardledger.models.card_models import predict_share_left, predict_unused
from cardledger.models.features import with_features
from cardledger.models.program_models import (
    SEGMENT_FEATURES,
    forecast_breakage,
    cluster_programs,
    spending_habits,
)
from cardledger.sources.warehouse import read_table
from tests.support import make_dataframe, rows, table

CUTOFF = Period(2020, 1)
parametrize_models = pytest.mark.parametrize(
    "predict", [predict_share_left, predict_unused]
)


@pytest.fixture
def cards(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "cards")


def filter_scored_cards(cards):
    return cards.filter(
        "value_load > 0 AND breakage IS NOT NULL AND month_year % 10000 >= 2020"
    )


def test_share_predictions_beat_mean_baseline_on_holdout(cards):
    train_df = cards.filter(
        "value_load > 0 AND breakage IS NOT NULL AND month_year % 10000 < 2020"
    )
    baseline = np.clip(
        np.array(rows(train_df.selectExpr("double(breakage / value_load)"))), 0, 1
    ).mean()
    _, actual, predicted = np.array(rows(predict_share_left(cards, CUTOFF))).T
    assert np.mean((predicted - actual) ** 2) <= 0.95 * np.mean(
        (baseline - actual) ** 2
    )


def test_unused_probabilities_meet_auc_threshold_and_are_calibrated_on_holdout(cards):
    _, unused, probability = np.array(rows(predict_unused(cards, CUTOFF))).T
    margins = probability[unused == 1, None] - probability[unused == 0]
    assert np.mean(margins > 0) + np.mean(margins == 0) / 2 >= 0.65
    assert probability.mean() == pytest.approx(unused.mean(), abs=0.05)


def test_holdout_skew_toward_one_program_does_not_bias_mean_prediction(spark):
    """Only programs 0 and 1 have unused cards in training; the holdout moves a third of the other cards to program 0."""
    train_rows = [
        (program, 122019, 10 * (program < 2 and card > 4))
        for program in range(20)
        for card in range(50)
    ]
    holdout_rows = [
        (0 if index % 3 == 0 else program, 12020, breakage)
        for index, (program, _, breakage) in enumerate(train_rows)
    ]
    records = (
        (row_id, 1, 10, *card) for row_id, card in enumerate(train_rows + holdout_rows)
    )
    cards = table(
        spark,
        "cards",
        "row_id subprogram_id value_load client_id month_year breakage",
        *records,
    )
    _, unused, probability = np.array(rows(predict_unused(cards, CUTOFF))).T
    assert probability.mean() == pytest.approx(unused.mean(), abs=0.05)


def test_very_long_card_term_is_preserved_in_features(spark):
    cards = table(
        spark,
        "cards",
        "row_id value_load create_date expiration_date",
        (1, 10, "2007-07-01", "2020-01-01"),
    )
    features_df = with_features(
        cards.withColumn("label", F.lit(1.0)), "label", 0.5, 1.0
    )
    assert rows(features_df, "log_term no_term") == [(pytest.approx(np.log1p(150)), 0)]


@parametrize_models
def test_holdout_labels_do_not_leak_into_predictions(cards, predict):
    masked_breakage = F.when(
        F.col("month_year") % 10000 >= 2020, F.col("breakage") * 0
    ).otherwise(F.col("breakage"))
    original_predictions, masked_predictions = (
        {
            row_id: prediction
            for row_id, _, prediction in rows(predict(input_df, CUTOFF))
        }
        for input_df in (cards, cards.withColumn("breakage", masked_breakage))
    )
    assert masked_predictions == pytest.approx(original_predictions, abs=1e-9)


@parametrize_models
def test_edge_case_cards_all_get_predictions_in_range(spark, odd_folder, predict):
    cards = read_table(spark, odd_folder, "cards")
    predictions = predict(cards, CUTOFF)
    assert sorted(rows(predictions, "row_id")) == sorted(
        rows(filter_scored_cards(cards), "row_id")
    )
    assert all(0 <= prediction <= 1 for _, _, prediction in rows(predictions))


@parametrize_models
@pytest.mark.parametrize(
    ("past_balances", "expected"), [([], 0.5), ([10, 10], 1.0), ([0, 10], 0.5)]
)
def test_uninformative_training_data_predicts_label_mean(
    spark, predict, past_balances, expected
):
    train_rows = [
        (row_id, 122019, 10, balance) for row_id, balance in enumerate(past_balances)
    ]
    cards = table(
        spark,
        "cards",
        "row_id month_year value_load breakage",
        *train_rows,
        (9, 12020, 10, 3),
    )
    ((_, _, prediction),) = rows(predict(cards, CUTOFF))
    assert prediction == pytest.approx(expected, abs=1e-3)


def test_four_segments_explain_most_of_the_variance(cards):
    programs = np.array(
        rows(
            cluster_programs(spending_habits(cards)).select(
                *SEGMENT_FEATURES, "segment_no"
            )
        )
    )
    points, labels = programs[:, :3], programs[:, 3]
    clusters = [points[labels == segment_no] for segment_no in (1, 2, 3, 4)]
    assert set(labels) == {1, 2, 3, 4}
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.3 * len(points) * points.var(axis=0).sum()
    )
    assert np.all(np.diff([cluster[:, 0].mean() for cluster in clusters]) > 0)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_programs_share_one_segment(spark, count):
    features_df = make_dataframe(
        spark,
        ", ".join(f"{feature} double" for feature in SEGMENT_FEATURES),
        [(0.5, 0.1, 0.2)] * count,
    )
    assert rows(cluster_programs(features_df), "segment_no") == [(1,)] * count


def test_forecast_extrapolates_linear_trend_from_months_with_facts(spark):
    facts = table(
        spark,
        "program_month",
        "client_id subprogram_id month_year breakage",
        (1, 1, 102019, 10),
        (1, 1, 12020, 15),
        (1, 1, 12020, 1),
        (1, 1, 22020, 18),
        (1, 1, 32020, 999),
        (2, 1, 12019, "0.1"),
        (2, 1, 62019, "0.1"),
        (2, 1, 22020, "0.1"),
        (3, 1, 12020, 5),
        (3, 1, 22020, 5),
    )
    forecasts = sorted(rows(forecast_breakage(facts, Period(2020, 2))))
    assert forecasts == [(1, 1, 3, 2.0, 20.0), (2, 1, 3, 0.0, pytest.approx(0.1))]
