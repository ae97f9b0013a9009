"""Near-duplicate detection with SimHash (Charikar, 2002).

Each fingerprint bit is the majority vote of that bit across the document's shingle hashes, so similar texts
have a small Hamming distance. Groups are the connected components of the graph linking near fingerprints.
Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cardledger.llm.documents import KEY_TYPE, document_key
from cardledger.llm.hamming import link_near_fingerprints
from cardledger.llm.tasks import map_partitions
from cardledger.operators.components import connected_components
from cardledger.operators.joins import skew_lookup_join
from cardledger.sinks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_BLOCK = 60_000


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including duplicates, is hashed
    with XXH64, and tied bits are set to 0. A text shorter than `shingle_words` forms a single shingle; a text
    with no words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are transitively linked by a Hamming distance of at most `max_distance`.

    Null, empty and blank texts all have fingerprint 0, which is treated like any other fingerprint.

    Returns:
        For each row, `doc_id`, `key` (see `document_key`), `fingerprint`, `component_id` (the group's smallest
        id; null if all its ids are null) and `is_first` (whether this document is the group's representative;
        true for every exact duplicate of that row).
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts_df = documents.select(
        document_key().alias("key"), F.col("text").cast("binary")
    )
    fingerprints_df = map_partitions(
        texts_df,
        lambda rows: ((key, simhash(text, shingle_words)) for key, text in rows),
        f"key {KEY_TYPE}, fingerprint bigint",
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "copies",
    )

    components_df = connected_components(
        link_near_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = distinct_df.join(components_df, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    representatives_df = materialize(
        labelled_df.groupBy("component").agg(F.min("first")["key"].alias("leader")),
        "firsts",
    )
    lookup_df = skew_lookup_join(
        labelled_df, representatives_df, ["component"], "inner", "fingerprint"
    ).select("fingerprint", "leader")
    return skew_lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], "inner"
    ).select(
        "key.doc_id",
        "key",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, the one with the smallest id, preserving all columns."""
    groups_df = find_near_duplicates(documents, shingle_words, max_distance)
    keyed_df = documents.select(F.struct("*").alias("row"), document_key().alias("key"))
    # Duplicate rows are dropped within each task first, so at most one row per key and task is shuffled.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = keyed_df.withColumn("repeat", row_number).filter(
        F.col("repeat") == 1
    )
    # An inner join reuses the window's shuffle. Spark would push a semi join below it and shuffle the texts twice.
    return deduplicated_df.join(
        groups_df.filter("is_first").select("key").distinct(), "key"
    ).select("row.*")
