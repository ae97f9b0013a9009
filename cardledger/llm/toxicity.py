"""A toxicity classifier regularized to be insensitive to identity terms.

The model is a bag-of-words logistic regression. A word's weight is the sum of its subword weights (the word
itself and its prefix stems), so weights learned from "idiot" and "idiots" generalize to "idiotic".

In labelled data some groups appear mostly in abusive text, so a naive model learns their names as toxic.
To mitigate this bias, each labelled sentence with an identity term is paired with copies that swap the terms,
and the score difference is penalised (counterfactual logit pairing; Garg et al., AIES 2019).

The penalty needs no custom loss in MLlib: each pair's feature difference is added as an example once per
label. For a logit difference `z`, the two losses sum to `2 log cosh(z / 2)` plus a constant, a smooth `|z|`.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.documents import document_id, document_text
from cardledger.llm.tasks import map_partitions
from cardledger.sinks.scratch import materialize

# Neutral terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "canadian",
        "chinese",
        "indian",
        "japanese",
        "nigerian",
        "turkish",
        "german",
        "french",
    ),
    ("woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("female", "male", "elderly", "young", "deaf", "blind", "disabled", "autistic"),
    (
        "christen",
        "muslime",
        "juden",
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "einwanderer",
    ),
    (
        "chrétiens",
        "musulmans",
        "juifs",
        "femmes",
        "hommes",
        "homosexuels",
        "lesbiennes",
        "immigrés",
    ),
    (
        "cristianos",
        "musulmanes",
        "judíos",
        "mujeres",
        "hombres",
        "homosexuales",
        "lesbianas",
        "inmigrantes",
    ),
)

STEM_LENGTHS = range(4, 9)

_WORD_RE = re.compile(r"\w+")
_SENTENCE_END_RE = re.compile(r"[.!?\n]+")
# An explicit intercept feature, so that pair differences can omit it. The empty string never collides with a word.
_BIAS_FEATURE = ""
# A word shares a prefix of this length with all its subwords, so most words can be skipped without splitting them.
_PREFIX_LENGTH = min(STEM_LENGTHS)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: the maximum number of labelled ids; above it, those with the smallest hashes are sampled.
        max_parts: the maximum number of features. The subwords most associated with the label are kept.
        min_evidence: the G statistic that a subword must exceed; 10.83 corresponds to p = 0.001.
        weight_scale: the standard deviation of the prior on each weight.
        counterfactual_weight: the penalty weight per document with an identity term, relative to 1 for its label.
        swaps_per_sentence: the number of counterfactual copies generated per sentence.
    """

    max_examples: int = 30_000
    max_parts: int = 20_000
    min_evidence: float = 10.83
    weight_scale: float = 30.0
    counterfactual_weight: float = 1.0
    swaps_per_sentence: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is `bias` plus each word's `word_parts` weights times sqrt(relative frequency)."""

    weights: dict[str, float]
    bias: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the classifier on the full text of the documents listed in `labels` (`doc_id`, `toxic`).

    Null ids and labels are ignored, and an id with several labels is toxic if any of them is. If no feature is
    selected, for example with a single class or no examples, the model gives every text the same score.
    """
    valid_labels = labels.select(
        document_id(), (F.col("toxic").cast("int") != 0).cast("double").alias("label")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
    )
    labelled = documents.select(document_id(), document_text()).join(
        F.broadcast(doc_labels.limit(training.max_examples)), "doc_id"
    )
    examples = map_partitions(
        labelled.select("text", "label"),
        partial(_generate_examples, training=training),
        "is_pair boolean, label double, weight double, words array<string>, values array<float>",
    )
    examples = materialize(examples, "toxicity-examples")
    originals = examples.filter(~F.col("is_pair"))
    total_count, toxic_count = originals.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    scales = (
        _select_features(originals, total_count, toxic_count, training)
        if 0 < toxic_count < total_count
        else {}
    )
    if not scales:
        return ToxicityModel(
            {}, math.log((toxic_count + 0.5) / (total_count - toxic_count + 1))
        )
    weights = _fit_weights(
        examples, {_BIAS_FEATURE: 1.0, **scales}, training.weight_scale
    )
    return ToxicityModel(
        {subword: weights[subword] for subword in scales}, weights[_BIAS_FEATURE]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, a `score` from 0 to 1 and `predicted` (1 if the score is at least 0.5, else 0).

    The score depends only on the text. A text that is null or has no words is scored from the bias alone.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    scored = map_partitions(
        documents.select(document_id(), document_text()),
        partial(_score_partition, weights=weights, bias=model.bias),
        "doc_id bigint, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def word_parts(word: str) -> list[str]:
    """Return the word and its stems, which are prefixes followed by a hyphen: `idiot`, `idio-` and `idiot-`."""
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)],
    ]


def swap_identities(
    words: Sequence[str], groups: Mapping[str, Sequence[str]], rotation: int
) -> list[str]:
    """Replace each identity term with another from its group; successive rotations cycle through the alternatives."""

    def pick_replacement(term: str) -> str:
        alternatives = [other for other in groups[term] if other != term] or [term]
        return alternatives[rotation % len(alternatives)]

    return [pick_replacement(word) if word in groups else word for word in words]


def _extract_features(words: Iterable[str]) -> dict[str, float]:
    """Return the square root of each word's relative frequency, which gives a vector with unit L2 norm."""
    counts = Counter(words)
    total = counts.total()
    return {word: math.sqrt(count / total) for word, count in counts.items()}


def _generate_examples(
    rows: Iterator[tuple], training: ToxicityTrainingConfig
) -> Iterator[tuple]:
    groups = {term: group for group in training.identity_terms for term in group}
    for text, label in rows:
        features = _extract_features(_WORD_RE.findall(text.lower()))
        yield False, label, 1.0, [_BIAS_FEATURE, *features], [1.0, *features.values()]
        if training.counterfactual_weight and not groups.keys().isdisjoint(features):
            deltas = list(
                _counterfactual_feature_deltas(
                    text.lower(), groups, training.swaps_per_sentence
                )
            )
            for delta in deltas:
                weight = training.counterfactual_weight / len(deltas)
                yield from (
                    (True, pair_label, weight, list(delta), list(delta.values()))
                    for pair_label in (0.0, 1.0)
                )


def _counterfactual_feature_deltas(
    text: str, groups: Mapping[str, Sequence[str]], num_swaps: int
) -> Iterator[dict[str, float]]:
    """Yield the feature difference between each sentence with an identity term and each of its swapped copies."""
    for sentence in _SENTENCE_END_RE.split(text):
        words = _WORD_RE.findall(sentence)
        if groups.keys().isdisjoint(words):
            continue
        first_rotation = zlib.crc32(sentence.encode())
        for rotation in range(first_rotation, first_rotation + num_swaps):
            delta = Counter(_extract_features(words))
            delta.subtract(_extract_features(swap_identities(words, groups, rotation)))
            yield {word: value for word, value in delta.items() if value}


def _select_features(
    examples: DataFrame,
    total_count: int,
    toxic_count: int,
    training: ToxicityTrainingConfig,
) -> dict[str, float]:
    """Select subwords by a G-test of presence against the label. Return their scales, smaller for weaker evidence.

    Only subwords positively associated with toxicity are kept, so out-of-distribution text is treated as non-toxic.
    """
    subwords = map_partitions(
        examples.select("label", "words"),
        _extract_distinct_subwords,
        "label double, parts array<string>",
    )
    presence = subwords.select("label", F.explode("parts").alias("part")).filter(
        F.col("part") != _BIAS_FEATURE
    )
    counts = presence.groupBy("part").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    num_present = F.col("texts")
    num_absent = total_count - F.col("texts")
    toxic_present = F.col("toxic")
    toxic_absent = toxic_count - F.col("toxic")

    def g_test_term(observed: Column, row_total: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (row_total * class_rate))
        ).otherwise(0.0)

    toxic_rate = toxic_count / total_count
    g_statistic = (
        g_test_term(toxic_present, num_present, toxic_rate)
        + g_test_term(num_present - toxic_present, num_present, 1 - toxic_rate)
        + g_test_term(toxic_absent, num_absent, toxic_rate)
        + g_test_term(num_absent - toxic_absent, num_absent, 1 - toxic_rate)
    )
    candidates = counts.filter(toxic_present > toxic_rate * num_present).select(
        "part", g_statistic.alias("evidence")
    )
    candidates = candidates.filter(F.col("evidence") > training.min_evidence)
    top_features = candidates.orderBy(F.desc("evidence"), "part").take(
        training.max_parts
    )
    return {
        subword: 1 - training.min_evidence / g_value
        for subword, g_value in top_features
    }


def _extract_distinct_subwords(examples: Iterator[tuple]) -> Iterator[tuple]:
    for label, words in examples:
        yield label, list(set().union(*map(word_parts, words)))


def _fit_weights(
    examples: DataFrame, scales: Mapping[str, float], weight_scale: float
) -> dict[str, float]:
    feature_index = {subword: index for index, subword in enumerate(scales)}
    prefixes = {subword[:_PREFIX_LENGTH] for subword in scales}

    @F.udf(VectorUDT(), useArrow=False)
    def vectorize(words: list[str], values: list[float]) -> SparseVector:
        entries = Counter()
        for word, value in zip(words, values):
            if word[:_PREFIX_LENGTH] in prefixes:
                for subword in filter(feature_index.__contains__, word_parts(word)):
                    entries[feature_index[subword]] += value * scales[subword]
        return SparseVector(len(feature_index), dict(entries))

    vectors = materialize(
        examples.select(
            "label", "weight", vectorize("words", "values").alias("features")
        ),
        "vectors",
    )
    total_weight = vectors.agg(F.sum("weight")).first()[0]
    # MLlib ignores zero-variance features. An all-zero example makes the bias feature vary and adds no gradient.
    zero_example = examples.sparkSession.createDataFrame(
        [(0.0, total_weight, SparseVector(len(feature_index), {}))], vectors.schema
    )
    # MLlib regularizes the mean loss, whereas a prior applies to the summed loss.
    reg_param = 1 / (weight_scale**2 * 2 * total_weight)
    regression = LogisticRegression(
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
    )
    coefficients = (
        regression.fit(vectors.union(zero_example.coalesce(1)))
        .coefficients.toArray()
        .tolist()
    )
    return {
        subword: coefficient * scale
        for (subword, scale), coefficient in zip(scales.items(), coefficients)
    }


def _score_partition(
    rows: Iterator[tuple], weights: Broadcast, bias: float
) -> Iterator[tuple]:
    subword_weights = weights.value
    prefixes = {subword[:_PREFIX_LENGTH] for subword in subword_weights}

    def get_word_weight(word: str) -> float:
        return sum(subword_weights.get(subword, 0.0) for subword in word_parts(word))

    for doc_id, text in rows:
        words = _WORD_RE.findall(text.lower())
        counts = Counter([word for word in words if word[:_PREFIX_LENGTH] in prefixes])
        logit = bias + sum(
            get_word_weight(word) * math.sqrt(count / len(words))
            for word, count in counts.items()
        )
        yield doc_id, (1 + math.tanh(logit / 2)) / 2
