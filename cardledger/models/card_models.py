"""Predict a card's outcome from its load, its term and target encodings of its client and program.

Both models train on cards from the months before a cutoff and score cards from the cutoff onward.
Predictions are blended with a baseline fitted on load and term only, which gets more weight as
confidence in the target encodings (`trust`) falls.
"""

from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.periods import Period, month_index
from cardledger.models.features import (
    CARD_FEATURES,
    FEATURES,
    filter_measurable_cards,
    breakage_share,
    with_features,
    within_unit_range,
)
from cardledger.plans.cards import is_unused
from cardledger.session import run_concurrently
from cardledger.sinks.scratch import materialize

# Light regularization keeps the fit well-defined when features are collinear, e.g. one program per client.
REGULARIZATION = 1e-4
# Fallback prediction when there is no training data.
DEFAULT_PREDICTION = 0.5


def predict_share_left(cards: DataFrame, cutoff: Period) -> DataFrame:
    """Return each scored card's unspent share of load: `actual_share` and the least-squares `predicted_share`."""
    scored = _train_and_score(
        cards, breakage_share(), cutoff, "gaussian", within_unit_range
    )
    return scored.toDF("row_id", "actual_share", "predicted_share")


def predict_unused(cards: DataFrame, cutoff: Period) -> DataFrame:
    """Return each scored card's actual `is_unused` flag and its `unused_probability` from logistic regression."""
    scored = _train_and_score(
        cards, is_unused(), cutoff, "binomial", lambda logit: 1 / (1 + F.exp(-logit))
    )
    return scored.toDF("row_id", "is_unused", "unused_probability")


def _train_and_score(
    cards: DataFrame,
    outcome: Column,
    cutoff: Period,
    family: str,
    inverse_link: Callable[[Column], Column],
) -> DataFrame:
    is_training = month_index(F.col("month_year")) < cutoff.index
    label = F.col("label")
    training_label = F.when(is_training, outcome.cast("double"))
    labelled = filter_measurable_cards(cards).withColumns(
        {"outcome": outcome, "label": training_label}
    )
    ratio = F.try_divide(F.count_if(label.isNull()), F.count(label))
    mean, has_variance, score_train_ratio = labelled.agg(
        F.avg(label), F.min(label) < F.max(label), ratio
    ).first()
    if not has_variance:
        return labelled.filter(label.isNull()).select(
            "row_id", "outcome", F.lit(DEFAULT_PREDICTION if mean is None else mean)
        )

    features_df = with_features(labelled, "label", mean, score_train_ratio)
    features_df = materialize(
        features_df.select("row_id", "outcome", label, "trust", *FEATURES),
        "card-features",
    )

    def fit_predict(feature_cols: list[str]) -> Column:
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(features_df.filter(label.isNotNull()))
        model = GeneralizedLinearRegression(
            family=family, regParam=REGULARIZATION, tol=1e-3
        ).fit(train_df)
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        return inverse_link(sum(terms) + model.intercept)

    full_pred, baseline_pred = run_concurrently(
        cards.sparkSession,
        lambda: fit_predict(FEATURES),
        lambda: fit_predict(CARD_FEATURES),
    )
    blended_pred = within_unit_range(
        F.col("trust") * full_pred + (1 - F.col("trust")) * baseline_pred
    )
    return features_df.filter(label.isNull()).select("row_id", "outcome", blended_pred)
