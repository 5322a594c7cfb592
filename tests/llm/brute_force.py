"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def component_labels_and_degrees(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return (smallest node ID in its connected component, degree) for each node."""
    labels, degrees = list(range(num_nodes)), [0] * num_nodes
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return list(zip(labels, degrees))


def jaccard_clusters(
    texts: list, shingle_words: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), *stats)
        for i, stats in enumerate(component_labels_and_degrees(len(texts), edges))
    ]


def cosine_clusters(vectors: np.ndarray) -> list[tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return component_labels_and_degrees(
        len(vectors), np.argwhere(np.triu(normalized @ normalized.T >= 0.9, 1)).tolist()
    )


def top_k_inner_products(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def strip_repeated_passages(texts: list, min_length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


def rule_matches(text: str) -> list[str]:
    key_pattern = "(?i:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""{key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]
