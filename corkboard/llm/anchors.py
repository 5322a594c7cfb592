"""Shard a corpus so that identical byte strings of a given length map to the same shard.

The *anchor* of a text window is its minimizer: the minimum hash of its shorter substrings.
Identical windows have the same anchor, and adjacent windows usually do, so a *run* of about a dozen
windows is shuffled as one record. Runs whose anchor appears in no other document cannot match and
are filtered out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corkboard.llm.batches import (
    binary_array,
    buffers,
    iter_chunk_slices,
    groups,
    run_offsets,
    run_start_mask,
)
from corkboard.llm.words import mix_hashes

_MAX_RUN_LENGTH = 255
# The mostly constant high bytes of the first three fields are adjacent, which compresses well.
_RUN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("shard", "<u4"),
        ("start", ">u4"),
        ("windows", "u1"),
        ("anchor", "<u4"),
    ]
)
_HASH_BATCH_SIZE = 1 << 15


def find_shared_runs(texts: DataFrame, window_size: int, num_shards: int) -> DataFrame:
    """Return (id, start, windows, shard) rows covering every window shared by multiple texts.

    ``texts`` has ``id`` and binary ``text`` columns. ``window_size`` is in bytes and must be at
    least 8.
    """
    # A run's target shard depends on its chunk, so task retries need a deterministic row order.
    return (
        texts.sortWithinPartitions("id")
        .mapInArrow(
            lambda batches: _partition_runs_by_anchor(batches, window_size, num_shards),
            "shard long, runs binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_filter_shared_runs, "id long, start int, windows int, shard int")
    )


def _partition_runs_by_anchor(
    batches: Iterator[pa.RecordBatch], window_size: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition runs by anchor, packed into one binary value per chunk and shard.

    An anchor shared within a chunk may be a hot key, present in a third of all documents. Its runs
    are salted per chunk, and a single zero-window marker is sent to its original shard to flag the
    anchor as shared.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            ids = batch["id"][chunk].to_numpy()
            runs = _extract_runs(batch["text"][chunk], ids, window_size, num_shards)
            is_shared, is_first = _flag_shared_anchors(runs)
            markers = runs[is_shared & is_first]
            markers["windows"] = 0
            salt = np.where(
                is_shared, int(mix_hashes(ids[:1].view(np.uint64))[0]) % num_shards, 0
            )
            targets = np.concatenate(
                [(runs["shard"] + salt) % num_shards, markers["shard"]]
            )
            order = np.argsort(targets * len(targets) + np.arange(len(targets)))
            bounds = run_offsets(targets[order])
            packed = binary_array(
                np.concatenate([runs, markers], dtype=_RUN_DTYPE).take(order), bounds
            )
            yield pa.record_batch(
                {"shard": targets[order[bounds[:-1]]], "runs": packed}
            )


def _filter_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in groups(batches, "shard"):
        runs, _ = buffers(shard["runs"], _RUN_DTYPE)
        shared_runs = runs[_flag_shared_anchors(runs)[0] & (runs["windows"] > 0)]
        int_columns = {
            name: shared_runs[name].astype(np.int32)
            for name in ("start", "windows", "shard")
        }
        yield pa.record_batch({"id": shared_runs["id"].copy(), **int_columns})


def _flag_shared_anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: runs whose anchor appears in another document, and one run per anchor."""
    keys = runs["shard"].astype(np.uint64) << np.uint64(32) | runs["anchor"]
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    anchor_idx = np.cumsum(is_first) - 1
    implies_shared = (run_start_mask(runs["id"][order]) & ~is_first) | (
        runs["windows"][order] == 0
    )
    is_shared = np.zeros(len(runs), bool)
    is_shared[anchor_idx[implies_shared]] = True
    shared_mask, first_mask = np.empty((2, len(runs)), bool)
    shared_mask[order], first_mask[order] = is_shared[anchor_idx], is_first
    return shared_mask, first_mask


def _extract_runs(
    texts: pa.Array, ids: np.ndarray, window_size: int, num_shards: int
) -> np.ndarray:
    data, bounds = buffers(texts)
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        stop = start + _HASH_BATCH_SIZE
        anchors[start:stop] = _compute_window_anchors(
            data[start : stop + window_size - 1], window_size
        )

    # Also end a run where windows start to cross a document boundary; those windows are dropped.
    limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[: len(anchors)] = run_start_mask(anchors)
    is_run_start[bounds] = is_run_start[limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    for long_run in np.flatnonzero(np.diff(run_bounds) > _MAX_RUN_LENGTH):
        is_run_start[
            run_bounds[long_run] : run_bounds[long_run + 1] : _MAX_RUN_LENGTH
        ] = True
    run_bounds = np.flatnonzero(is_run_start)
    doc_idx = np.repeat(
        np.arange(len(ids)), np.diff(np.searchsorted(run_bounds, bounds))
    )
    in_bounds = run_bounds[:-1] < limits[doc_idx]
    starts = run_bounds[:-1][in_bounds]
    doc_idx = doc_idx[in_bounds]

    # Minimum hashes are biased towards small values, so rehash them for a uniform distribution.
    hashes = mix_hashes(anchors[starts])
    runs = np.empty(len(starts), _RUN_DTYPE)
    runs["id"], runs["start"] = ids[doc_idx], starts - bounds[doc_idx]
    runs["windows"] = np.diff(run_bounds)[in_bounds]
    runs["shard"], runs["anchor"] = (
        hashes >> np.uint64(32)
    ) % num_shards, hashes.astype(np.uint32)
    return runs


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    # Longer n-grams give fewer chance matches, while shorter ones give longer runs.
    ngram_size = max(8, window_size * 9 // 16)
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes = mix_hashes(hashes + uint64_words[offset : offset + len(hashes)])
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
