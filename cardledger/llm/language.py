"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per partition and sums the counts in Spark. The resulting
log-probability matrix has a fixed width, so it can be broadcast. Prediction represents each batch of texts as
a sparse matrix of n-gram buckets and multiplies it by the log-probability matrix in NumPy.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.documents import document_id, document_text
from cardledger.llm.tasks import chunk_rows, map_partitions

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
# Caps the broadcast matrix at about 130 MB.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
# Extra zero-weight sentinel bucket for n-grams that would cross a text boundary.
_NO_BUCKET = _NUM_BUCKETS
_BLOCK_CHARACTERS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities per language, sorted by language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`. Duplicate rows are counted each time.

    Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), document_text()
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(doc_counts)

    partial_counts = map_partitions(
        labelled, _count_ngrams, "lang string, bucket array<int>, count array<bigint>"
    )
    bucket_counts = partial_counts.select(
        "lang", F.inline(F.arrays_zip("bucket", "count"))
    )
    totals = (
        bucket_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS + 1))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()

    # Ignore buckets unseen in every language; smoothing them would favour the language with the least training text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, most likely language (`lang_pred`) and its posterior probability (`score`).

    Ties are broken by language name. Text that is null or contains no letters gets `und` and a score of 0,
    as does all text if the model has no languages.
    """
    weights = documents.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    return map_partitions(
        documents.select(document_id(), document_text()),
        partial(_predict_partition, languages=model.languages, weights=weights),
        "doc_id bigint, lang_pred string, score double",
    )


def _count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for chunk in chunk_rows(rows):
        texts_by_language = defaultdict(list)
        for language, text in chunk:
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for _, _, buckets in _iter_ngram_blocks(texts):
                counts[language] += np.bincount(
                    buckets.ravel(), minlength=_NUM_BUCKETS + 1
                )
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield language, nonzero_buckets.astype(np.int32), bucket_counts[nonzero_buckets]


def _predict_partition(
    rows: Iterator[tuple], languages: Sequence[str], weights: Broadcast
) -> Iterator[tuple]:
    log_priors, log_probabilities = weights.value
    for chunk in chunk_rows(rows):
        scores = np.tile(log_priors, (len(chunk), 1))
        for text_idx, starts, buckets in _iter_ngram_blocks(
            [text for _, text in chunk]
        ):
            for lang_idx, log_probs in enumerate(log_probabilities):
                scores[text_idx, lang_idx] += np.add.reduceat(
                    log_probs.take(buckets).sum(axis=0), starts, dtype=np.float64
                )
        for (doc_id, text), doc_scores in zip(chunk, scores):
            if languages and any(map(str.isalpha, text)):
                yield doc_id, languages[doc_scores.argmax()], float(
                    1 / np.exp(doc_scores - doc_scores.max()).sum()
                )
            else:
                yield doc_id, UNDETERMINED_LANGUAGE, 0.0


def _iter_ngram_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the texts' hashed n-grams as sparse blocks of bounded size. A long text spans multiple blocks.

    Each block is a tuple of the indices of its texts, the start column of each text, and a matrix of bucket
    ids indexed by n-gram length and position.
    """
    cleaned = (
        b" ".join(text.encode().translate(_BLANK_ASCII_NON_LETTERS).split())
        for text in texts
    )
    normalized = [f" {text_bytes.decode().lower()} " for text_bytes in cleaned]
    offsets = np.cumsum([0, *(len(text) + 1 for text in normalized)])
    joined = "\0".join(normalized) + "\0" * MAX_NGRAM_LENGTH
    for start in range(0, offsets[-1], _BLOCK_CHARACTERS):
        width = min(_BLOCK_CHARACTERS, offsets[-1] - start)
        code_points = np.frombuffer(
            joined[start : start + width + MAX_NGRAM_LENGTH - 1].encode("utf-32-le"),
            "<u4",
        )
        hashes = np.ones(width, np.uint32)
        crosses_boundary = np.zeros(width, bool)
        buckets = np.empty((MAX_NGRAM_LENGTH, width), np.intp)
        for shift, row in enumerate(buckets):
            last_chars = code_points[shift : shift + width]
            hashes = (hashes ^ (hashes >> 15) ^ last_chars) * _HASH_MULTIPLIER
            crosses_boundary |= last_chars == 0
            row[:] = hashes >> (32 - BUCKET_BITS)
            row[crosses_boundary] = _NO_BUCKET
        text_idx = np.arange(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, start + width),
        )
        yield text_idx, np.maximum(offsets[text_idx] - start, 0), buckets
