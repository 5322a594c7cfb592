"""Feature extraction for the two co-training views: text content and page metadata."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from corkboard.llm.batches import (
    buffers,
    list_offsets,
    to_padded_matrix,
    parent_indices,
    run_offsets,
    run_start_mask,
)
from corkboard.llm.words import (
    NON_WHITESPACE,
    ascii_lower,
    byte_set,
    hash_words,
    mix_hashes,
    tokenize,
)

# Character classes and their approximate frequencies in prose.
_CHAR_CLASS_PRIORS = {
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)): 0.8,
    string.ascii_uppercase.encode(): 0.02,
    string.digits.encode(): 0,
    b" \t": 0.15,
    b".,;:": 0.02,
    b"!?": 0,
    b"\"'()-": 0,
    b"#$%&*+@^~": 0,
    b"|/\\_=": 0,
    b"<>[]{}`": 0,
}
_CHAR_CLASS_TABLE = np.column_stack(
    [byte_set(chars) for chars in _CHAR_CLASS_PRIORS]
).astype(np.float64)
# Word length bins, keyed by lower bound, and their approximate frequencies in prose.
_WORD_LENGTH_PRIORS = {1: 0.03, 2: 0.35, 4: 0.35, 7: 0.22, 11: 0.05, 21: 0}
_WORD_BUCKETS = 128
_PHRASE_WORDS, _STRETCH_WORDS = 6, 32
CATEGORY_BUCKETS = 64
# Pseudo-counts that smooth ratios towards the priors, avoiding extreme values for short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 8
_SIZE_BINS = np.arange(2.0, 13.0)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Featurize full texts by character class, word length, repetition and hashed word counts."""
    data, offsets = buffers(texts)
    tokens = tokenize(ascii_lower(texts), NON_WHITESPACE)
    word_hashes = hash_words(tokens.values)
    text_idx = parent_indices(tokens.text_bounds)
    per_byte = 1 / (np.diff(offsets)[:, None] + _PRIOR_BYTES)
    per_word = 1 / (np.diff(tokens.text_bounds)[:, None] + _PRIOR_WORDS)

    def compute_word_ratios(bucket: np.ndarray, priors: list[float]) -> np.ndarray:
        counts = np.bincount(
            text_idx * len(priors) + bucket, minlength=len(texts) * len(priors)
        )
        return (
            counts.reshape(len(texts), -1) + _PRIOR_WORDS * np.array(priors)
        ) * per_word

    byte_counts = [
        np.bincount(data[start:stop], minlength=256)
        for start, stop in pairwise(offsets)
    ]
    length_to_bin = (
        np.searchsorted(list(_WORD_LENGTH_PRIORS), np.arange(32), side="right") - 1
    )
    length_bins = length_to_bin.take(tokens.ends - tokens.starts, mode="clip")
    ratios = np.hstack(
        [
            (
                byte_counts @ _CHAR_CLASS_TABLE
                + _PRIOR_BYTES * np.array([*_CHAR_CLASS_PRIORS.values()])
            )
            * per_byte,
            compute_word_ratios(length_bins, [*_WORD_LENGTH_PRIORS.values()]),
            _count_repetitions(word_hashes, tokens.text_bounds) * per_word,
        ]
    )
    buckets = word_hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    frequencies = compute_word_ratios(buckets, [1 / _WORD_BUCKETS] * _WORD_BUCKETS)
    # The scale factor controls the effective regularization strength for these features.
    return 4 * np.hstack([np.sqrt(ratios), ratios**2, frequencies])


def _count_repetitions(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count repeats per text of the most frequent word, of words within a window, and of n-grams.

    Unlike the overall duplicate word rate, these rates do not grow with text length in prose.
    """
    text_idx = parent_indices(offsets)
    n_texts = len(offsets) - 1

    def sort_within_texts(hashes: np.ndarray) -> np.ndarray:
        """Return sorted (text, hash) keys, which stay aligned with ``text_idx``."""
        return np.sort(text_idx << 40 | hashes.view(np.int64) & (1 << 40) - 1)

    def count_duplicates(hashes: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_idx[~run_start_mask(sort_within_texts(hashes))], minlength=n_texts
        )

    runs = run_offsets(sort_within_texts(word_hashes))
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx[runs[:-1]], np.diff(runs) - 1)
    positions = np.arange(len(word_hashes)) - offsets[text_idx]
    ngram_hashes = word_hashes
    for lag in range(1, _PHRASE_WORDS):
        ngram_hashes = mix_hashes(ngram_hashes) + np.roll(word_hashes, lag) * (
            positions >= lag
        )
    windowed_hashes = word_hashes + (positions // _STRETCH_WORDS).view(np.uint64)
    return np.column_stack(
        [max_repeats, count_duplicates(windowed_hashes), count_duplicates(ngram_hashes)]
    )


def extract_metadata_features(
    texts: pa.Array, categories: pa.Array, numbers: pa.Array
) -> np.ndarray:
    """Encode hashed categories (e.g. source) and log-binned numeric and layout features."""
    data, offsets = buffers(texts)
    n_lines = np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)) + 1
    numeric_values = to_padded_matrix(numbers, len(numbers[0]), np.float64)
    log_sizes = np.log1p(
        np.column_stack([numeric_values, n_lines, np.diff(offsets) / n_lines])
    )
    # Soft binning: each value is split linearly between its two nearest bins.
    weights = np.maximum(
        1 - np.abs(log_sizes.clip(*_SIZE_BINS[[0, -1]])[:, :, None] - _SIZE_BINS), 0
    )
    multi_hot = np.zeros((len(texts), CATEGORY_BUCKETS))
    multi_hot[
        parent_indices(list_offsets(categories)), categories.flatten().to_numpy()
    ] = 1
    return np.hstack([weights.reshape(len(texts), -1), multi_hot])
