"""Similarity search within partition-local buckets, processed in bounded chunks."""

import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Factor by which the number of entries sampled from a bucket grows each round.
SAMPLE_GROWTH = 32
PARTNERS_SCHEMA = "id long, other_id long, similarity double, round long"
_CHUNK_ENTRIES = 50_000
_PAIR_BATCH_SIZE = 250_000

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def search_groups(
    batches: Iterable[pa.RecordBatch], share: Fraction, wanted: int, front: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches from each round. The index entries must be sorted by ``group``."""
    buffered = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        split_idx = np.searchsorted(groups, groups[-1])
        if (
            sum(map(len, buffered)) >= _CHUNK_ENTRIES
            and groups[-1] != buffered[-1]["group"][-1].as_py()
        ):
            yield from _search_buckets(
                pa.concat_batches([*buffered, batch[:split_idx]]), share, wanted, front
            )
            buffered, batch = [], batch[split_idx:]
        buffered.append(batch)
    if buffered:
        yield from _search_buckets(pa.concat_batches(buffered), share, wanted, front)


def _search_buckets(
    entries: pa.RecordBatch, share: Fraction, wanted: int, front: int
) -> Iterator[pa.RecordBatch]:
    names = ("key", "size", "reach", "id", "sketch", "draw")
    key, size, max_match_size, ids, *_ = columns = [
        entries[name].to_numpy() for name in names
    ]
    order = np.lexsort((ids, -max_match_size, size, key))
    key, size, max_match_size, ids, sketch, sample_key = (
        column[order] for column in columns
    )
    ids, first_idx, basket_idx = np.unique(ids, return_index=True, return_inverse=True)
    codes = entries["codes"].take(order[first_idx])
    code_offsets = codes.offsets.to_numpy()
    item_keys = np.unique(codes.flatten().to_numpy(), return_inverse=True)[1] * len(ids)
    membership_keys = np.sort(item_keys + codes.value_parent_indices().to_numpy())
    bucket_idx, bucket_offsets = _find_runs(key)
    stratum_idx, stratum_offsets = _find_runs(key, size, max_match_size)
    sample_slots = (
        stratum_offsets[stratum_idx]
        + sample_key % np.diff(stratum_offsets)[stratum_idx]
    )
    sample_order, sample_slots = np.argsort(sample_slots), np.sort(sample_slots)

    def iter_eligible_pairs(
        probes: np.ndarray, starts, stops, targets: np.ndarray
    ) -> _Pairs:
        for row, pos in _iter_range_pairs(
            starts[bucket_idx[probes]], stops[bucket_idx[probes]]
        ):
            a, b = probes[row], targets[pos]
            size_mask = (size[b] <= max_match_size[a]) & (size[a] <= max_match_size[b])
            yield a[size_mask], b[size_mask]

    def iter_sampled_pairs(probes: np.ndarray, *slot_range: int) -> _Pairs:
        bounds = np.searchsorted(stratum_offsets, bucket_offsets)
        for a, start in iter_eligible_pairs(
            probes, bounds[:-1], bounds[1:], stratum_offsets
        ):
            limits = (
                np.minimum(start + slot, stratum_offsets[stratum_idx[start] + 1])
                for slot in slot_range
            )
            for row, pos in _iter_range_pairs(
                *(np.searchsorted(sample_slots, limit) for limit in limits)
            ):
                yield a[row], sample_order[pos]

    def select_top_matches(
        a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total_size = size[a] + size[b]
        hamming_dist = np.bitwise_count((sketch[a] ^ sketch[b]).view("u8"))
        may_match = (
            total_size - hamming_dist
        ) * share.denominator >= total_size * 2 * share.numerator
        a, b = np.divmod(
            np.unique(basket_idx[a[may_match]] * len(ids) + basket_idx[b[may_match]]),
            len(ids),
        )
        a, b = a[a != b], b[a != b]
        total_size = size[first_idx[a]] + size[first_idx[b]]
        overlap = np.zeros(len(a))
        for row, pos in _iter_range_pairs(code_offsets[a], code_offsets[a + 1]):
            lookup = item_keys[pos] + b[row]
            is_shared = (
                membership_keys.take(
                    np.searchsorted(membership_keys, lookup), mode="clip"
                )
                == lookup
            )
            overlap += np.bincount(row, is_shared, len(a))
        similarity = overlap / (total_size - overlap)
        top_idx = np.flatnonzero(
            overlap * share.denominator >= total_size * share.numerator
        )
        top_idx = top_idx[np.lexsort((-similarity[top_idx], a[top_idx]))]
        top_idx = top_idx[
            np.arange(len(top_idx)) - np.searchsorted(a[top_idx], a[top_idx]) < wanted
        ]
        return a[top_idx], b[top_idx], similarity[top_idx]

    probes, bucket_sizes = np.argsort(basket_idx), np.diff(bucket_offsets)[bucket_idx]
    initial_stops = np.minimum(bucket_offsets[:-1] + front, bucket_offsets[1:])
    candidates = iter_eligible_pairs(
        probes, bucket_offsets[:-1], initial_stops, np.arange(len(key))
    )
    match_keys = [np.empty(0, np.int64)]
    round_num = 0
    sample_size = 0
    while len(probes):
        for a, b, similarity in (select_top_matches(*pairs) for pairs in candidates):
            match_keys.append(a * len(ids) + b)
            matches = {"id": ids[a], "other_id": ids[b], "similarity": similarity}
            yield pa.record_batch({**matches, "round": np.full(len(a), round_num)})
        match_counts = np.bincount(
            np.unique(np.concatenate(match_keys)) // len(ids), minlength=len(ids)
        )
        is_active = (match_counts[basket_idx] < wanted) & (
            bucket_sizes > max(sample_size, front)
        )
        probes, round_num = probes[is_active[probes]], round_num + 1
        candidates = iter_sampled_pairs(probes, sample_size, SAMPLE_GROWTH**round_num)
        sample_size = SAMPLE_GROWTH**round_num


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of consecutive equal rows, returning each row's run index and the run offsets."""
    is_run_start = np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    return np.cumsum(is_run_start) - 1, np.append(
        np.flatnonzero(is_run_start), len(is_run_start)
    )


def _iter_range_pairs(starts: np.ndarray, stops: np.ndarray) -> _Pairs:
    """Pair each row index with every value in its ``range(start, stop)``, in bounded batches."""
    lengths = stops - starts
    ends = np.cumsum(lengths)
    split_points = np.flatnonzero(np.diff(ends // _PAIR_BATCH_SIZE)) + 1
    for rows in np.split(np.arange(len(starts)), split_points):
        rows = np.repeat(rows, lengths[rows])
        if len(rows):
            positions = ends[rows[-1]] - len(rows) + np.arange(len(rows))
            yield rows, stops[rows] - ends[rows] + positions
