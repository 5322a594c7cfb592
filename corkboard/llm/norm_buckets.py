"""Exact top-k inner product search within one tile, based on LEMP (Teflioudi et al., 2015).

Vectors are bucketed by L2 norm in descending order. Each query's current score threshold implies a
minimum cosine similarity per bucket. If that exceeds 1, the bucket is skipped. Otherwise it is
pruned by norm or by a single coordinate, whichever leaves fewer candidates to verify.
"""

from collections.abc import Iterator

import numpy as np

from corkboard.llm.batches import concat_ranges, run_offsets

# Slack on the pruning bounds, so that floating-point error cannot discard a true match.
TOLERANCE = 1e-7
_QUERY_BATCH_SIZE = 128


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use float64 only when it is exact."""
    if l2_norms(queries).max() * l2_norms(vectors).max() >= 2.0**52:
        return queries @ vectors.T
    return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
        queries.dtype
    )


def iter_candidate_blocks(
    bucket: np.ndarray, queries: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query rows, bucket rows) blocks covering every pair that meets its query's threshold.

    The bucket must be sorted by descending norm. Each query appears in at most one block.
    """
    norms = l2_norms(bucket)
    query_norms = l2_norms(queries)
    with np.errstate(divide="ignore", invalid="ignore"):
        min_norms = np.where(
            thresholds > 0, thresholds / query_norms * (1 - TOLERANCE), 0
        )
    n_candidates = np.searchsorted(-norms, -min_norms, side="right")

    # By the triangle inequality, the angles that a vector and the query make with an axis differ
    # by at most the angle between the two.
    active = np.flatnonzero((min_norms > 0) & (n_candidates > 0))
    axes = np.abs(queries[active]).argmax(axis=1)
    axis_angles = np.arccos(np.clip(queries[active, axes] / query_norms[active], -1, 1))
    max_angles = np.arccos(min_norms[active] / norms[0])
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE
    # Most coordinates are near zero, so a range containing zero prunes too little to justify a sort.
    is_selective = lower * upper > 0
    for axis, is_positive in {*zip(axes[is_selective], lower[is_selective] > 0)}:
        coordinates = bucket[:, axis] / np.maximum(norms, np.finfo(float).tiny)
        order = np.argsort(coordinates)
        in_group = is_selective & (axes == axis) & ((lower > 0) == is_positive)
        starts, stops = np.searchsorted(
            coordinates[order], [lower[in_group], upper[in_group]]
        )
        prunes_more = stops - starts < n_candidates[active[in_group]]
        rows = active[in_group][prunes_more]
        n_candidates[rows] = 0
        if len(rows) and len(
            candidates := order[starts[prunes_more].min() : stops[prunes_more].max()]
        ):
            yield rows, candidates

    remaining = np.argsort(-n_candidates)[: np.count_nonzero(n_candidates)]
    for start in range(0, len(remaining), _QUERY_BATCH_SIZE):
        rows = remaining[start : start + _QUERY_BATCH_SIZE]
        yield rows, np.arange(n_candidates[rows[0]])


class TopKAccumulator:
    """Tracks the top ``k`` matches per query in parallel arrays ``row``, ``id`` and ``score``.

    ``min_scores`` are known lower bounds on each query's k-th best score. If ``query_ids`` are
    given, self-matches are excluded.
    """

    def __init__(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
    ):
        self._queries = queries
        self._bars = min_scores.copy()
        self._own_ids = query_ids
        self._k = k
        self.row, self.id = np.empty((2, 0), np.int64)
        self.score = np.empty(0, queries.dtype)

    def search(self, vectors: np.ndarray, ids: np.ndarray, bucket_size: int) -> None:
        norm_order = np.argsort(-l2_norms(vectors))
        for start in range(0, len(ids), bucket_size):
            bucket = norm_order[start : start + bucket_size]
            self._search_bucket(vectors[bucket], ids[bucket])

    def _search_bucket(self, bucket: np.ndarray, ids: np.ndarray) -> None:
        matches = [(self.row, self.id, self.score)]
        for rows, candidates in iter_candidate_blocks(
            bucket, self._queries, self._bars
        ):
            scores = inner_products(self._queries[rows], bucket[candidates])
            is_match = scores >= self._bars[rows, None]
            if self._own_ids is not None:
                is_match &= self._own_ids[rows, None] != ids[candidates]
            i, j = np.nonzero(is_match)
            matches.append((rows[i], ids[candidates[j]], scores[i, j]))
        rows, ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((ids, -scores, rows))
        offsets = run_offsets(rows[order])
        starts = offsets[:-1]
        counts = np.minimum(np.diff(offsets), self._k)
        kth_best = order[starts[counts == self._k] + self._k - 1]
        self._bars[rows[kth_best]] = scores[kth_best]
        top_k = order[concat_ranges(starts, counts)]
        self.row, self.id, self.score = rows[top_k], ids[top_k], scores[top_k]
