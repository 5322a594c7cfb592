"""Vectorised tokenization of UTF-8 texts, so that Python code only processes distinct words."""

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from corkboard.llm.batches import binary_array, lengths_to_offsets, buffers

WHITESPACE = b" \t\n\v\f\r"


def byte_set(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE = ~byte_set(WHITESPACE)
# Row n is a mask that keeps the first n of 16 bytes.
_PREFIX_MASKS = (255 * np.tri(16, k=-1, dtype=np.uint8)).view("<u8")


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Positions are byte offsets into the concatenated texts."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray


def tokenize(
    texts: pa.Array, word_bytes: np.ndarray, standalone_bytes: np.ndarray | None = None
) -> Tokens:
    """Split texts into maximal runs of ``word_bytes`` and individual ``standalone_bytes``."""
    data, offsets = buffers(texts)
    in_word = word_bytes.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    in_token = (
        in_word if standalone_bytes is None else in_word | standalone_bytes.take(data)
    )
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    values = binary_array(data[in_token], lengths_to_offsets(ends - starts))
    return Tokens(values, starts, ends, np.searchsorted(starts, offsets))


def ascii_lower(texts: pa.Array) -> pa.Array:
    data, offsets = buffers(texts)
    return binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def word_keys(words: pa.Array) -> np.ndarray:
    """Return a key of two uint64s per word: its bytes and length, or a hash if over 15 bytes."""
    data, offsets = buffers(words)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 1, "V16", padded, strides=(1,))
    lengths = np.diff(offsets)
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 2)
    keys &= _PREFIX_MASKS.take(lengths, axis=0, mode="clip")
    keys.view(np.uint8)[:, -1] = lengths
    long_word_idx = np.flatnonzero(lengths > 15)
    digests = map(
        xxhash.xxh3_128_digest, words.take(long_word_idx).to_numpy(zero_copy_only=False)
    )
    keys[long_word_idx] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return keys


def hash_words(words: pa.Array) -> np.ndarray:
    return _hash_keys(word_keys(words))


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix_hashes(mix_hashes(mix_hashes(mix_hashes(keys[:, 0])) + keys[:, 1]))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that makes chained hashes order-dependent."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class WordCache:
    """A bounded cache for an expensive function from words to bytes.

    The hash table is backed by NumPy arrays, so a cache hit needs no Python call. A word evicted
    by a collision is recomputed on its next lookup, and the cache is cleared when it is full.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[bytes]], capacity: int = 3 << 18
    ):
        self._compute = compute
        self._capacity = capacity
        self._clear()

    def _clear(self) -> None:
        # Entry 0 marks an empty slot.
        self._slots = np.zeros(1 << (4 * self._capacity).bit_length(), np.int32)
        self._keys, self._results, self._bounds = (
            bytearray(16),
            bytearray(),
            array("i", [0, 0]),
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        if max(len(self._bounds), len(self._results) // 32) > self._capacity:
            self._clear()
        keys = word_keys(words)
        slots = _hash_keys(keys).view(np.int64) & (len(self._slots) - 1)
        entries = self._slots.take(slots)
        key_diffs = (
            np.frombuffer(self._keys, "<u8").reshape(-1, 2).take(entries, axis=0) ^ keys
        )
        misses = np.flatnonzero(
            (entries == 0) | (key_diffs[:, 0] | key_diffs[:, 1] != 0)
        )

        encoded = words.take(misses).dictionary_encode()
        codes = encoded.indices.to_numpy()
        new_keys = np.empty((len(encoded.dictionary), 2), "<u8")
        new_keys[codes] = keys[misses]
        results = list(
            self._compute(encoded.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        self._slots[slots[misses]] = entries[misses] = len(self._bounds) - 1 + codes
        self._keys += new_keys.tobytes()
        self._bounds.extend(accumulate(map(len, results), initial=self._bounds.pop()))
        self._results += b"".join(results)
        arrow_buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._results)]
        return pa.Array.from_buffers(
            pa.binary(), len(self._bounds) - 1, arrow_buffers
        ).take(entries)


def encode_by_word(
    texts: pa.Array, split_table: np.ndarray, encode: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word, returning the 32-bit token ids and each text's offsets into them.

    Texts are split between adjacent bytes a and b wherever ``split_table[a, b]`` is set, and no
    bytes are dropped. The caller must ensure that no token spans a split point.
    """
    data, offsets = buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    ids, id_offsets = buffers(encode(binary_array(data, word_offsets)), np.int32)
    return ids, id_offsets[np.searchsorted(word_offsets, offsets)]
