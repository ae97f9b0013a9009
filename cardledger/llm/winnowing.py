"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

In each window of `span` words, the k-gram with the minimum hash is selected. The selection depends only on the
window's words, so two texts that share `span` consecutive words share a fingerprint at the same window offset.
"""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# A fingerprint with the context needed to extend a match: the words on each side of its k-gram, nearest first.
SEED_TYPE = "struct<fingerprint:bigint, span:int, gram:array<binary>, position:int, before:array<binary>, after:array<binary>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def split_words(text: bytes | None) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return (text or b"").translate(_WORD_TRANSLATION_TABLE).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def winnow(
    word_hashes: np.ndarray, gram_size: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the selected k-grams of `gram_size` words. Ties go to the leftmost."""
    if len(word_hashes) < span:
        return np.empty(0, np.intp), np.empty(0, np.int64)
    num_grams = len(word_hashes) - gram_size + 1
    hashes = word_hashes[:num_grams]
    for shift in range(1, gram_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + num_grams]
    hashes = hashes.view(np.int64)
    if span == gram_size:
        return np.arange(num_grams), hashes
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span - gram_size + 1)
    is_selected = np.zeros(num_grams, bool)
    is_selected[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return np.flatnonzero(is_selected), hashes[is_selected]


def seeds(
    words: list[bytes],
    positions: np.ndarray,
    hashes: np.ndarray,
    gram_size: int,
    span: int,
) -> Iterator[tuple]:
    """Yield a `SEED_TYPE` tuple per fingerprint, with enough context for any `span`-word window around its k-gram."""
    for pos, fingerprint in zip(positions.tolist(), hashes.tolist()):
        before = words[max(pos - span + gram_size, 0) : pos]
        yield fingerprint, span, words[pos : pos + gram_size], pos, before[::-1], words[
            pos + gram_size : pos + span
        ]
