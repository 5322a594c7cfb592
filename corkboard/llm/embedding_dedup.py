"""Find near-duplicate embeddings using an inverted multi-index.

Each vector is assigned to its nearest cell and probes neighbouring cells. The number of cells
probed is calibrated against brute force until the target recall is met. Candidate pairs in a cell
are verified by exact cosine similarity, in tiles, so a skewed cell is spread across many tasks.

A large cluster of near-duplicates would still have quadratic cost. Vectors within half the
threshold angle of its centre form a *clique*: the triangle inequality guarantees that they are
linked, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import (
    lengths_to_offsets,
    list_array,
    map_chunks,
    to_padded_matrix,
)
from corkboard.llm.links import (
    SUMMARY_SCHEMA,
    summarize_cliques,
    summarize_links,
    with_components,
    with_representatives,
)
from corkboard.llm.multi_index import MultiIndex, should_probe
from corkboard.llm.samples import collect_sample
from corkboard.llm.tiles import map_tiles
from corkboard.llm.vectors import prepare_vectors
from corkboard.operators.ordering import top_per_group
from corkboard.workspace import materialize

_SAMPLE_ROWS_PER_WORD = 8
# Recall evaluation: query vectors compared against all rows, and links sampled per query.
_PROBES, _LINKS_PER_PROBE = 512, 8
_BORDERLINE_PAIRS = 4096
# Minimum number of sampled members that makes a clique worthwhile, and the size of that sample.
_CLIQUE_MEMBERS, _CLIQUE_SAMPLE = 32, 4096
_NO_CLIQUE = -1


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    target_recall: float = 0.97,
    cell_vectors: int = 256,
    tile_vectors: int = 1024,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return one (vec_id, n_links, component_id, kept, recall) row per vector.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``threshold`` (inclusive). The smallest ID in a connected component is
    its component ID and is marked ``kept``. Codebooks are fitted on at most ``sample_size`` vectors,
    targeting about ``cell_vectors`` per cell; all vectors are indexed. ``recall`` is the lower of
    two measurements, both at least ``target_recall``: one on links found by brute force, and one on
    synthetic pairs at the threshold. Exact duplicates are always linked.

    Vectors that are null, empty, zero or contain a null or non-finite value have no links. Shorter
    vectors are zero-padded. Duplicate rows count once, rows with a null ``vec_id`` are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("the threshold and the target recall must be in (0, 1]")
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    prepared = materialize(
        with_representatives(
            prepare_vectors(embeddings).withColumn("digest", F.when(is_nonzero, digest))
        )
    )
    vectors = prepared.dropna(subset="digest").filter(
        F.col("id") == F.col("representative")
    )
    vectors = vectors.select("id", "copies", "vector")
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()

    summaries = prepared.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    recall = 1.0
    if num_vectors:
        sampled_rows = collect_sample(vectors, sample_size, num_vectors)
        sample = _normalize_vectors(sampled_rows["vector"], dim)
        codebook_size = math.ceil(
            min(
                math.sqrt(num_vectors / cell_vectors),
                len(sample) / _SAMPLE_ROWS_PER_WORD,
            )
        )
        index = MultiIndex.fit(sample, codebook_size)
        query_ids = sampled_rows["id"].to_numpy()[:_PROBES]
        eval_sets = [
            _sample_ground_truth_pairs(vectors, sample[:_PROBES], query_ids, threshold),
            _generate_borderline_pairs(sample, threshold),
        ]
        nprobe = 1
        while (
            recall := min(index.recall(*pairs, nprobe) for pairs in eval_sets)
        ) < target_recall:
            nprobe = math.ceil(nprobe * 1.2)
        indexed = materialize(_assign_cells(vectors, index, nprobe, sample, threshold))
        summaries = _verify_cells(indexed, threshold, tile_vectors)

    return with_components(
        prepared.select("id", "representative", "copies"), summaries
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def _assign_cells(
    vectors: DataFrame,
    index: MultiIndex,
    nprobe: int,
    sample: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Add each vector's ``clique`` and the ``cells`` it probes, starting with its own cell."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    centres = _select_clique_centres(sample[:_CLIQUE_SAMPLE], half_angle_cosine)

    def assign_chunk(chunk: pa.Array) -> pa.Array:
        normalized = _normalize_vectors(chunk, centres.shape[1])
        cells = index.nearest_cells(normalized, nprobe)
        probe_mask = should_probe(cells[:, :1], cells)
        matching_cliques = np.where(
            normalized @ centres.T >= half_angle_cosine, range(len(centres)), _NO_CLIQUE
        )
        clique = matching_cliques.max(axis=1, initial=_NO_CLIQUE).astype(np.int32)
        probed_cells = list_array(
            cells[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )
        return pa.StructArray.from_arrays([clique, probed_cells], ["clique", "cells"])

    assignment = map_chunks(
        lambda: assign_chunk, "clique int, cells array<long>", "vector"
    )
    return vectors.withColumn("placed", assignment).select(*vectors.columns, "placed.*")


def _select_clique_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    centres = sample[:0]
    for candidate, is_neighbour in zip(
        sample, sample[:_PROBES] @ sample.T >= min_cosine
    ):
        if (
            is_neighbour.sum() >= _CLIQUE_MEMBERS
            and not (centres @ candidate >= min_cosine).any()
        ):
            centroid = sample[is_neighbour].mean(axis=0)
            centres = np.vstack([centres, centroid / np.linalg.norm(centroid)])
    return centres


def _verify_cells(indexed: DataFrame, threshold: float, tile_vectors: int) -> DataFrame:
    """Summarize all links, comparing each query vector with cell members outside its own clique."""
    dim, max_clique_id = indexed.agg(F.max(F.size("vector")), F.max("clique")).first()

    def compare_tile(
        members: pa.RecordBatch, queries: pa.RecordBatch
    ) -> pa.RecordBatch:
        member_matrix, query_matrix = (
            _rescale_vectors(batch["vector"], dim) for batch in (members, queries)
        )
        norm_products = np.outer(
            np.linalg.norm(member_matrix, axis=1), np.linalg.norm(query_matrix, axis=1)
        )
        is_cross_cell = queries["home"].to_numpy() != queries["cell"].to_numpy()
        is_ordered = members["id"].to_numpy()[:, None] < queries["id"].to_numpy()
        is_linked = (member_matrix @ query_matrix.T / norm_products >= threshold) & (
            is_cross_cell | is_ordered
        )
        return summarize_links(members, queries, is_linked)

    vectors = indexed.withColumns(
        {"home": F.col("cells")[0], "load": F.lit(1 / tile_vectors)}
    )
    other_cliques = F.filter(
        F.sequence(F.lit(_NO_CLIQUE), F.lit(max_clique_id)),
        lambda clique: (clique == _NO_CLIQUE) | (clique != F.col("clique")),
    )
    members = vectors.withColumn("cell", F.col("home")).drop("cells")
    queries = vectors.withColumn("cell", F.explode("cells")).drop("cells")
    queries = queries.withColumn("clique", F.explode(other_cliques))
    summaries = map_tiles(
        members, queries, ["cell", "clique"], compare_tile, SUMMARY_SCHEMA
    )
    return summaries.union(
        summarize_cliques(indexed.filter(F.col("clique") != _NO_CLIQUE), "clique")
    )


def _sample_ground_truth_pairs(
    vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the queries against all vectors and return a random sample of each query's links."""
    dim = queries.shape[1]

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("lot")
            is_linked = (
                queries @ _normalize_vectors(batch["vector"], dim).T >= threshold
            )
            is_linked &= query_ids[:, None] != batch["id"].to_numpy()
            query_idx, row_idx = np.nonzero(is_linked)
            within_limit = (
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < _LINKS_PER_PROBE
            )
            yield batch.take(row_idx[within_limit]).append_column(
                "probe", pa.array(query_idx[within_limit])
            )

    hashed = vectors.select("id", "vector", F.xxhash64("id").alias("lot"))
    links = hashed.mapInArrow(find_links, f"{hashed.schema.toDDL()}, probe long")
    sampled = top_per_group(links, ["probe"], ["lot"], _LINKS_PER_PROBE).toArrow()
    return queries[sampled["probe"].to_numpy()], _normalize_vectors(
        sampled["vector"].combine_chunks(), dim
    )


def _generate_borderline_pairs(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with randomly rotated copies whose cosine similarity is ``threshold``."""
    vectors = np.resize(sample, (_BORDERLINE_PAIRS, sample.shape[1]))
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return vectors, threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal


def _rescale_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Scale vectors by a power of two, which is exact and avoids over/underflow when squaring."""
    matrix = to_padded_matrix(vectors, dim, np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _rescale_vectors(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
