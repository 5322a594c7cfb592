"""Exact substring deduplication across documents using suffix arrays.

A large corpus does not fit in one suffix array, so suffixes are sharded by content (``anchors``).
Each shard processes its suffixes in batches, in document order. It builds a suffix array for each
batch, merge-scans it against the existing levels for long matches, and then adds it to those levels
(``suffix_levels``). Hashes are only used for partitioning; matches are verified byte by byte.

Exact duplicates of earlier documents are detected by SHA-256 and are not indexed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.anchors import find_shared_runs
from corkboard.llm.batches import (
    binary_array,
    lengths_to_offsets,
    buffers,
    iter_chunk_slices,
    groups,
    list_array,
    list_offsets,
    parent_indices,
    configure_arrow_batch_size,
    concat_ranges,
    run_offsets,
)
from corkboard.llm.links import with_representatives
from corkboard.llm.suffix_levels import SuffixLevels
from corkboard.operators.joins import broadcast_if_small
from corkboard.workspace import materialize

_SNIPPET_BATCH_SIZE = 1 << 15
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 2 << 20,
    batch_suffixes: int = 1 << 16,
) -> DataFrame:
    """Remove duplicate passages and return one (doc_id, n_bytes, spans, kept) row per document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also
    occurs in a document with a smaller ``doc_id``. Matches are evaluated on the original input and
    never cross document boundaries; repeats within a document are ignored. ``spans`` holds the
    maximal removed (start, end) ranges and ``kept`` the remaining bytes, which may be split
    mid-character. One shard is created per ``shard_bytes`` of text to bound task memory.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows do not match each
    other and all get the same result. Rows with a null ``doc_id`` are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("passages must be at least 8 bytes long")
    configure_arrow_batch_size()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    ).filter(F.col("id").isNotNull())
    digests = texts.select("id", F.octet_length("text"), F.unhex(F.sha2("text", 256)))
    sizes = materialize(
        with_representatives(materialize(digests.toDF("id", "size", "digest")))
    )
    is_duplicate = F.col("id") != F.col("representative")
    n_shards = (
        1
        + (sizes.filter(~is_duplicate).agg(F.sum("size")).first()[0] or 0)
        // shard_bytes
    )
    duplicates = sizes.filter(is_duplicate & (F.col("size") >= min_bytes))
    originals = texts.join(
        broadcast_if_small(duplicates.select("id")), "id", "left_anti"
    )
    runs = (
        materialize(find_shared_runs(originals, min_bytes, n_shards))
        .repartition("id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "windows", "shard"))).alias(
                "runs"
            )
        )
    )
    matches = (
        texts.join(runs, "id")
        .sortWithinPartitions("id")
        .mapInArrow(
            lambda batches: _extract_snippets(batches, min_bytes, n_shards),
            "shard int, id long, start int, end int, snippet binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            lambda batches: _match_shards(batches, min_bytes, batch_suffixes),
            "id long, start int, end int",
        )
        .union(duplicates.select("id", F.lit(0), "size"))
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("matches"))
    )
    # Both joins reuse the same shuffle of the texts.
    return texts.join(matches, "id", "left").mapInArrow(_remove_matches, _RESULT_SCHEMA)


def _extract_snippets(
    batches: Iterator[pa.RecordBatch], min_bytes: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each run of windows.

    Snippets are deduplicated map-side so that a very common passage (say, in a third of all
    documents) does not skew a shard. Later duplicates are known matches and are emitted with a null
    snippet. The runs arrive sorted, which keeps deduplication deterministic across task retries.
    """
    for batch in batches:
        data, offsets = buffers(batch["text"])
        runs, text_idx = batch["runs"].flatten(), parent_indices(
            list_offsets(batch["runs"])
        )
        for first_row in range(0, len(runs), _SNIPPET_BATCH_SIZE):
            rows = slice(first_row, first_row + _SNIPPET_BATCH_SIZE)
            ids = batch["id"].to_numpy()[text_idx[rows]]
            starts, n_windows, shard = (
                field.to_numpy() for field in runs[rows].flatten()
            )
            sizes = n_windows + (min_bytes - 1)
            positions = concat_ranges(offsets[text_idx[rows]] + starts, sizes)
            snippets = binary_array(data[positions], lengths_to_offsets(sizes))
            _, codes, min_ids = _deduplicate_snippets(snippets, ids)
            is_duplicate = ids > min_ids[codes]
            yield pa.record_batch(
                {
                    "shard": np.where(is_duplicate, ids % n_shards, shard).astype(
                        np.int32
                    ),
                    "id": ids,
                    "start": starts,
                    "end": starts + sizes,
                    "snippet": snippets.take(
                        pa.array(np.arange(len(ids)), mask=is_duplicate)
                    ),
                }
            )


def _match_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, batch_suffixes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the (id, start, end) spans that also occur in an earlier document."""
    for shard in groups(batches, "shard"):
        yield shard.filter(shard["snippet"].is_null()).select(["id", "start", "end"])
        shard = shard.drop_null().sort_by("id")
        if not shard.num_rows:
            continue
        ids = shard["id"].to_numpy()
        snippets, codes, min_ids = _deduplicate_snippets(shard["snippet"], ids)
        is_duplicate = ids > min_ids[codes]
        yield shard.filter(is_duplicate).select(["id", "start", "end"])

        # A distinct snippet's matches apply to each of its occurrences in its earliest document.
        snippet_idx, starts, ends = _match_snippets(
            snippets, min_ids, min_bytes, batch_suffixes
        )
        counts = np.bincount(snippet_idx, minlength=len(snippets))
        rows = np.flatnonzero(~is_duplicate)
        match_idx = concat_ranges(
            lengths_to_offsets(counts)[codes[rows]], counts[codes[rows]]
        )
        rows = np.repeat(rows, counts[codes[rows]])
        offsets = shard["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "id": ids[rows],
                "start": (offsets + starts[match_idx]).astype(np.int32),
                "end": (offsets + ends[match_idx]).astype(np.int32),
            }
        )


def _match_snippets(
    snippets: pa.Array, ids: np.ndarray, min_bytes: int, batch_suffixes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (snippet index, start, end) arrays of spans also found in a snippet with a smaller id.

    ``ids`` must be sorted in ascending order.
    """
    data, offsets = buffers(snippets)
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    levels = SuffixLevels(data, min_bytes)
    batches = np.split(positions, range(batch_suffixes, len(positions), batch_suffixes))
    earliest = np.concatenate([levels.add(batch) for batch in batches])
    byte_to_snippet = parent_indices(offsets)
    duplicates = positions[
        ids[byte_to_snippet[earliest]] < ids[byte_to_snippet[positions]]
    ]
    span_offsets = run_offsets(duplicates - np.arange(len(duplicates)))
    first = duplicates[span_offsets[:-1]]
    last = duplicates[span_offsets[1:] - 1]
    snippet_idx = byte_to_snippet[first]
    return (
        snippet_idx,
        first - offsets[snippet_idx],
        last + min_bytes - offsets[snippet_idx],
    )


def _deduplicate_snippets(
    snippets: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct snippets in first-seen order, each row's code and each snippet's min id."""
    encoded = snippets.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, codes, min_ids


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            texts, matches = batch["text"][rows].to_pylist(), batch["matches"][rows]
            # Shift each text into a disjoint range so that one pass merges intervals for all texts.
            base = parent_indices(list_offsets(matches)) << 32
            starts, ends = (
                np.sort(base + f.to_numpy()) for f in matches.flatten().flatten()
            )
            is_span_start = np.ones(len(starts), bool)
            is_span_start[1:] = starts[1:] > ends[:-1]
            starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
            offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
            starts, ends = starts.astype(np.int32), ends.astype(np.int32)
            deduplicated_texts = [
                b"".join(
                    text[a:b]
                    for a, b in zip([0, *ends[i:j]], [*starts[i:j], len(text)])
                )
                for text, (i, j) in zip(texts, pairwise(offsets))
            ]
            spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][rows],
                    "n_bytes": [len(text) for text in texts],
                    "spans": list_array(spans, offsets),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )
