"""Text tokenization with the `tokenizers` library, caching the token ids of repeated words."""

import re
import string
from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

# Per-task cache size limit, including each segment's text, its token ids and Python object overhead.
MEMORY_BYTES = 200_000_000
_ENTRY_OVERHEAD = 130
_SEGMENTS_PER_CALL = 200

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# A byte-level tokenizer starts a new token at any space that is not followed by whitespace or a special token.
# These UTF-8 lead bytes rule out both; non-ASCII whitespace starts with C2 or E1 to E3.
_WORD_START_BYTES = [*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_WORD_START_PREFIXES = frozenset(b" %c" % byte for byte in _WORD_START_BYTES)
# A new token also starts wherever one of these bytes follows a letter or digit.
_TERMINATOR_BYTES = frozenset(b".,;:!?\n")
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())


class TextEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    For a byte-level BPE, texts are split into segments at boundaries the tokenizer never merges across, and
    token ids are cached per segment. Other tokenizers encode each text whole.

    Attributes:
        id_type: the smallest little-endian unsigned dtype that fits the tokenizer's ids.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        self._can_be_cut = _can_be_cut(self._tokenizer, vocabulary)
        # In a byte-level vocabulary, each character of a token represents one byte of input.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids, packed as `id_type`."""
        if not self._can_be_cut:
            return [self._ids(text).tobytes() for text in texts]
        if self._known_bytes > MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        segments, text_starts = _split_into_segments(texts)
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, unique_segments), object, len(unique_segments)
        )
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        for batch_start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _SEGMENTS_PER_CALL]
            new_entries = self._learn(unique_segments[indices].tolist())
            packed_ids[indices] = np.fromiter(
                map(new_entries.get, unique_segments[indices]), object, len(indices)
            )
        segment_ids = pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(text_starts, segment_ids), _EMPTY_BINARY
        ).to_pylist()

    def _learn(self, segments: list[bytes]) -> dict[bytes, bytes]:
        """Tokenize and cache segments. Those starting at a token boundary share one call, split by byte offset."""
        batchable = [
            seg
            for seg in segments
            if seg[:2] in _WORD_START_PREFIXES or seg[0] in _TERMINATOR_BYTES
        ]
        # Prefix punctuation with a dummy word so that it cannot merge with the previous segment.
        padded = [
            b" a" + seg if seg[0] in _TERMINATOR_BYTES else seg for seg in batchable
        ]
        ids = self._ids(b"".join(padded).decode())
        ends = np.cumsum(list(map(len, padded)))
        bounds = np.searchsorted(
            self._token_bytes[ids].cumsum(),
            [ends - list(map(len, batchable)), ends],
            side="right",
        )
        packed_ids = ids.tobytes()
        entries = {
            seg: packed_ids[start:end]
            for seg, start, end in zip(batchable, *(bounds * ids.itemsize).tolist())
        }
        entries |= {
            seg: self._ids(seg.decode()).tobytes()
            for seg in segments
            if seg not in entries
        }
        self._known |= entries
        self._known_bytes += 2 * sum(map(len, segments)) + _ENTRY_OVERHEAD * len(
            segments
        )
        return entries

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


def _split_into_segments(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all segments and their list offsets: the index of each text's first segment, then the total count."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _byte_mask(data[1:], _WORD_START_BYTES)
    is_boundary[1:-1] |= _byte_mask(data[:-1], _ALPHANUMERIC) & _byte_mask(
        data[1:], _TERMINATOR_BYTES
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(offsets, text_offsets)


def _byte_mask(data: np.ndarray, byte_values: Container[int]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def _can_be_cut(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens cover each input byte exactly once."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            re.fullmatch("(?![0-9A-Za-z]|.*[.,;:!?])[!-~]+", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
