"""Numeric model features derived from the data available when a card is issued."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import count_month_boundaries
from cardledger.functions.money import coalesce_zero
from cardledger.operators.joins import skew_lookup_join
from cardledger.sources.schemas import PROGRAM_KEY

CARD_FEATURES = [
    "log_load",
    "log_load_squared",
    "log_term",
    "log_term_squared",
    "no_term",
]
FEATURES = ["client_effect", "program_effect", *CARD_FEATURES]

NUM_FOLDS = 5
# Target encodings are smoothed toward the global mean with a prior weight of this many cards.
SMOOTHING_PRIOR_CARDS = 10
# An encoding keeps full weight up to this multiple of the scoring volume expected from its key's training volume.
MAX_TRUSTED_GROWTH = 2


def filter_measurable_cards(cards: DataFrame) -> DataFrame:
    """Keep cards whose breakage share is defined: those with a positive load and non-null breakage."""
    return cards.filter((F.col("value_load") > 0) & F.col("breakage").isNotNull())


def within_unit_range(value: Column) -> Column:
    """Clamp a value to [0, 1]."""
    return F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0))


def breakage_share() -> Column:
    """Return breakage as a share of a measurable card's load, clamped to [0, 1]."""
    return within_unit_range(
        F.col("breakage").cast("double") / F.col("value_load").cast("double")
    )


def with_features(
    cards: DataFrame, label_col: str, global_mean: float, score_train_ratio: float
) -> DataFrame:
    """Add the `FEATURES` and `trust` columns, all non-null.

    `label_col` is the training target. It must be null on the cards to be scored, which prevents their
    outcomes from leaking into the features. `score_train_ratio` is the ratio of scoring to training cards.

    When a client or program grows much faster than the rest, its business mix is assumed to have changed.
    `trust`, the confidence in its target encoding, then decays from 1 with the square of the excess growth.
    """
    folds_df = cards.withColumn("fold", F.pmod(F.hash("row_id"), F.lit(NUM_FOLDS)))
    residual = F.col(label_col) - global_mean
    features_df = folds_df.withColumn("trust", F.lit(1.0))
    for name, keys in (
        ("client_effect", ["client_id"]),
        ("program_effect", PROGRAM_KEY),
    ):
        fold_index = F.when(F.col(label_col).isNotNull(), F.col("fold")).otherwise(
            NUM_FOLDS
        )
        features_df = skew_lookup_join(
            features_df,
            _compute_target_encodings(folds_df, keys, residual, score_train_ratio),
            keys,
            row_id="row_id",
        )
        encoding_cols = {
            name: coalesce_zero(F.get("effects", fold_index)),
            "trust": F.least("trust", "own_trust"),
        }
        features_df = features_df.withColumns(encoding_cols).drop(
            "effects", "own_trust"
        )

    log_load = F.log(F.col("value_load").cast("double"))
    term = count_month_boundaries(F.col("create_date"), F.col("expiration_date"))
    log_term = F.when(term >= 0, F.log1p(term))
    return features_df.withColumns(
        {
            "log_load": log_load,
            "log_load_squared": log_load * log_load,
            "log_term": coalesce_zero(log_term),
            "log_term_squared": coalesce_zero(log_term * log_term),
            "no_term": log_term.isNull().cast("double"),
        }
    )


def _compute_target_encodings(
    cards: DataFrame, keys: Sequence[str], residual: Column, score_train_ratio: float
) -> DataFrame:
    """Compute smoothed mean residuals per key: one out-of-fold value per fold, then one over all folds.

    Training cards use the out-of-fold encoding. Otherwise a card's label would leak into its own
    features, and the model would overfit to the encodings of small programs.
    """

    def out_of_fold_mean(fold: int) -> Column:
        oof_residual = F.when(F.col("fold") != fold, residual)
        return F.sum(oof_residual) / (F.count(oof_residual) + SMOOTHING_PRIOR_CARDS)

    max_trusted_count = (
        MAX_TRUSTED_GROWTH * score_train_ratio * F.count(residual)
        + SMOOTHING_PRIOR_CARDS
    )
    return cards.groupBy(*keys).agg(
        F.array(*map(out_of_fold_mean, range(NUM_FOLDS + 1))).alias("effects"),
        (F.try_divide(max_trusted_count, F.count_if(residual.isNull())) ** 2).alias(
            "own_trust"
        ),
    )
