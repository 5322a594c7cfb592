"""Shingle sets as sorted arrays of 64-bit hashes, and their Jaccard comparison within a tile."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from corkboard.llm.batches import (
    lengths_to_offsets,
    list_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from corkboard.llm.words import (
    NON_WHITESPACE,
    ascii_lower,
    hash_words,
    mix_hashes,
    tokenize,
)

# Unrelated sets differ in half their signature bits, so this puts them far above the distance limit.
_BITS_PER_DIFFERENCE = 6


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes. A text under ``shingle_size`` is one shingle."""
    tokens = tokenize(ascii_lower(texts), NON_WHITESPACE)
    word_hashes = hash_words(tokens.values)
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at position i.
    ngram_hashes = [word_hashes]
    for n in range(1, shingle_size):
        ngram_hashes.append(mix_hashes(ngram_hashes[-1][:-1]) + word_hashes[n:])
    shingle_sets = []
    for start, stop in pairwise(tokens.text_bounds.tolist()):
        n = max(min(stop - start, shingle_size) - 1, 0)
        hashes = np.sort(ngram_hashes[n][start : stop - n].view(np.int64))
        shingle_sets.append(hashes[run_start_mask(hashes)])
    return shingle_sets


def find_similar_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the pairs with Jaccard similarity of at least ``threshold``.

    A pair is compared only if the right row has ``core`` set or sorts after the left by (size, id).
    """
    shingle_sets = pa.concat_arrays([left["shingles"], right["shingles"]])
    shingles = shingle_sets.flatten().to_numpy()
    offsets = list_offsets(shingle_sets)
    sizes = np.diff(offsets)
    right_start = left.num_rows
    right_sizes = sizes[right_start:]
    right_ids = right["id"].to_numpy()
    is_core = right["core"].to_numpy(zero_copy_only=False)
    max_distance = int(2 * int(sizes.max()) * (1 - threshold) / (1 + threshold))
    bitmaps = _build_bitmap_signatures(
        shingles, offsets, words=1 + max_distance * _BITS_PER_DIFFERENCE // 64
    )
    diffs, diff_offsets = _diff_from_majority_set(shingles, offsets)
    diff_sizes = np.diff(diff_offsets)

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            total_size - overlap
        )

    is_similar = np.zeros((left.num_rows, right.num_rows), bool)
    for row, (left_id, left_size) in enumerate(zip(left["id"].to_numpy(), sizes)):
        sorts_after = (right_sizes > left_size) | (
            (right_sizes == left_size) & (right_ids > left_id)
        )
        passes_size_filter = meets_threshold(
            np.minimum(left_size, right_sizes), left_size + right_sizes
        )
        candidates = right_start + np.flatnonzero(
            (sorts_after | is_core) & passes_size_filter
        )
        # The bitmaps' Hamming distance is a lower bound on the size of the symmetric difference.
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        total_sizes = left_size + sizes[candidates]
        candidates = candidates[
            meets_threshold((total_sizes - distances) // 2, total_sizes)
        ]
        if len(candidates):
            diff_overlaps = _intersection_sizes(diffs, diff_offsets, row, candidates)
            distances = diff_sizes[row] + diff_sizes[candidates] - 2 * diff_overlaps
            total_sizes = left_size + sizes[candidates]
            is_similar[row, candidates - right_start] = meets_threshold(
                (total_sizes - distances) // 2, total_sizes
            )
    return is_similar


def _build_bitmap_signatures(
    shingles: np.ndarray, offsets: np.ndarray, words: int
) -> np.ndarray:
    """Build a bitmap of ``words`` 64-bit words per set; each shingle flips the bit it hashes to."""
    num_bits, num_sets = 64 * words, len(offsets) - 1
    flip_counts = np.bincount(
        parent_indices(offsets) * num_bits + shingles % num_bits,
        minlength=num_sets * num_bits,
    )
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.uint64)
        .reshape(num_sets, words)
    )


def _diff_from_majority_set(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference with the shingles found in a majority of the sets.

    This preserves pairwise symmetric differences and reduces near-duplicates to their few edits.
    """
    sorted_shingles = np.sort(shingles)
    group_offsets = run_offsets(sorted_shingles)
    majority_set = sorted_shingles[
        group_offsets[:-1][2 * np.diff(group_offsets) >= len(offsets)]
    ]
    diffs = [
        np.setxor1d(shingles[a:b], majority_set, assume_unique=True)
        for a, b in pairwise(offsets)
    ]
    return np.concatenate(diffs), lengths_to_offsets([len(diff) for diff in diffs])


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, query_index: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted set at ``query_index`` with each candidate set."""
    query_values = values[offsets[query_index] : offsets[query_index + 1]]
    if not len(query_values):
        return np.zeros(len(candidates), np.int64)
    lengths = offsets[candidates + 1] - offsets[candidates]
    candidate_values = values[concat_ranges(offsets[candidates], lengths)]
    is_match = (
        query_values.take(np.searchsorted(query_values, candidate_values), mode="clip")
        == candidate_values
    )
    return np.diff(lengths_to_offsets(is_match)[lengths_to_offsets(lengths)])
