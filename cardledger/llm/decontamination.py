"""Detect passages that training documents share with a benchmark.

Both sides are reduced to fingerprints by winnowing and joined in Spark. Each seed match is then extended word
by word in both directions, and is kept if it covers a full window. Winnowing guarantees a seed match inside
every shared window and the extension compares the actual words, so the result is exact.

A size-bounded Bloom filter drops nearly all fingerprints absent from the benchmark before the join. The
benchmark itself can be of any size, and document text is read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import array_sum, merge_overlapping_spans
from cardledger.llm.documents import KEY_TYPE, document_key
from cardledger.llm.tasks import map_partitions
from cardledger.llm.winnowing import SEED_TYPE, hash_words, seeds, split_words, winnow
from cardledger.operators.joins import skew_many_to_many_join
from cardledger.sinks.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6
# One 64-bit Bloom filter cell per fingerprint, within these bounds (32 MB max). Past the cap, false positives increase.
MIN_FILTER_CELLS = 1 << 16
MAX_FILTER_CELLS = 1 << 22
# Offsets of the 6-bit fingerprint fields that select which bits to set in a cell.
_BLOOM_SHIFTS = (40, 46, 52)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Find every occurrence in the documents of `window` consecutive words from a benchmark item.

    Text is tokenized with `split_words`. An item shorter than `window` is treated as a single window; one
    with no words or null text matches nothing. Benchmark rows that share an `item_id` are reported once.
    Rows with a null `item_id` still match words but are omitted from `item_ids`.

    Args:
        benchmark: rows with an `item_id` and a `text`.
        gram: words per fingerprint. Smaller values produce fewer fingerprints but more spurious seed matches;
            the result is the same.

    Returns:
        One row per document with `doc_id`, `key` (see `document_key`), `n_words`, `n_hit` (number of matched
        words), `spans` (those words, as merged ranges of word indices) and `item_ids` (sorted, as strings).
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    item_seeds = _build_item_seeds(benchmark, window, gram)
    shape_counts = item_seeds.groupBy(F.size("gram"), "span").count().collect()
    bloom_filter = _build_bloom_filter(
        item_seeds, sum(count for _, _, count in shape_counts)
    )
    extract_seeds = partial(
        _extract_document_seeds,
        shapes=[(gram_size, span) for gram_size, span, _ in shape_counts],
        bloom=documents.sparkSession.sparkContext.broadcast(bloom_filter),
    )
    texts = documents.select(document_key().alias("key"), F.col("text").cast("binary"))
    schema = f"key {KEY_TYPE}, n_words bigint, seeds array<{SEED_TYPE}>"
    doc_seeds = materialize(
        map_partitions(texts, extract_seeds, schema), "document-seeds"
    )

    matches = _match_and_extend_seeds(
        doc_seeds.select("key", F.inline("seeds")), item_seeds
    )
    doc_matches = matches.groupBy("key").agg(
        merge_overlapping_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    n_hit = array_sum(
        F.transform(spans, lambda span: span["end"] - span["start"])
    ).alias("n_hit")
    return doc_seeds.join(doc_matches, "key", "left").select(
        "key.doc_id", "key", "n_words", n_hit, spans, item_ids
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    contamination = find_contamination(
        documents, benchmark, window, min(GRAM_WORDS, window)
    )
    contaminated_keys = materialize(
        contamination.filter(F.col("n_hit") > 0).select("key"), "contaminated"
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _build_item_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def extract_item_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            if words := split_words(text):
                shape = (
                    (gram, window) if len(words) >= window else (len(words), len(words))
                )
                yield item_id, list(
                    seeds(words, *winnow(hash_words(words), *shape), *shape)
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    winnowed = map_partitions(
        items, extract_item_seeds, f"item_id string, seeds array<{SEED_TYPE}>"
    )
    return materialize(
        winnowed.select("item_id", F.inline("seeds")).drop("position").distinct(),
        "item-seeds",
    )


def _build_bloom_filter(item_seeds: DataFrame, num_seeds: int) -> np.ndarray:
    cells = np.zeros(min(max(num_seeds, MIN_FILTER_CELLS), MAX_FILTER_CELLS), np.int64)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _BLOOM_SHIFTS
        )
    )
    cell_masks = (
        item_seeds.groupBy(F.pmod("fingerprint", F.lit(len(cells))))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _may_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell_bits = cells[fingerprints % len(cells)]
    present = 1
    for shift in _BLOOM_SHIFTS:
        present = present & (cell_bits >> ((fingerprints >> shift) & 63))
    return present.astype(bool)


def _extract_document_seeds(
    rows: Iterator[tuple], shapes: Sequence[tuple[int, int]], bloom: Broadcast
) -> Iterator[tuple]:
    cells = bloom.value
    for key, text in rows:
        words = split_words(text)
        word_hashes = hash_words(words)
        candidate_seeds = []
        for shape in shapes:
            positions, fingerprints = winnow(word_hashes, *shape)
            is_candidate = _may_contain(cells, fingerprints)
            candidate_seeds += seeds(
                words, positions[is_candidate], fingerprints[is_candidate], *shape
            )
        yield key, len(words), candidate_seeds


def _match_and_extend_seeds(
    document_seeds: DataFrame, item_seeds: DataFrame
) -> DataFrame:
    """Join seeds on fingerprint, extend each match while the words are equal, and keep those covering a window."""

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"item_{side}",
            lambda left, right: F.coalesce(left == right, F.lit(False)),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    renamed_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    matches = skew_many_to_many_join(
        document_seeds, renamed_seeds, ["fingerprint", "span", "gram"], "key", "item_id"
    )
    start = F.col("position") - common_prefix_length("before")
    end = F.col("position") + F.size("gram") + common_prefix_length("after")
    extended = matches.select(
        "key", "item_id", "span", start.alias("start"), end.alias("end")
    )
    return extended.filter(F.col("end") - F.col("start") >= F.col("span"))
