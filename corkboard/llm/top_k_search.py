"""Exact top-k inner-product search by norm-bucketed retrieval.

Vectors are grouped into bands by L2 norm. A sample of the highest-norm vectors gives each query a
lower bound on its k-th best score, and bands that cannot reach that bound are skipped. Blocks of
queries and vectors are paired into tiles, where ``norm_buckets`` prunes further and verifies the
inner products.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corkboard.llm.batches import map_chunks, to_padded_matrix
from corkboard.llm.norm_buckets import TOLERANCE, TopKAccumulator, l2_norms
from corkboard.llm.samples import collect_sample
from corkboard.llm.tiles import map_tiles
from corkboard.llm.vectors import prepare_vectors
from corkboard.operators.ordering import top_per_group
from corkboard.workspace import materialize

# Norms within a band differ by at most this factor, so doubles allow only a few thousand bands.
_BAND_RATIO = 1.5
_SEED_VECTORS = 2048


def top_k_search(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    bucket_vectors: int = 2048,
    tile_vectors: int = 16_384,
    tile_queries: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` largest inner products.

    Both inputs have ``vec_id`` and ``embedding`` columns. Scores are exact longs if both contain
    integers, and doubles otherwise. Ranks start at 1 and ties go to the smaller ``vec_id``. If
    there are fewer than ``k`` candidates, all are returned. With ``exclude_own``, a query does not
    match the row with the same id.

    A vector is excluded if it is null, has a null or non-finite component, or its squared norm
    overflows the score type. Zero and empty vectors score 0, and vectors with fewer dimensions are
    zero-padded. Rows are deduplicated, rows with a null ``vec_id`` are dropped, and other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, embeddings)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")
    norm_limit = 2.0**31.5 * (1 - TOLERANCE) if is_integral else math.inf
    queries, vectors = (
        materialize(_with_norm_bands(df, norm_limit)) for df in (queries, embeddings)
    )

    bands = vectors.groupBy("band").agg(
        F.count("*").alias("rows"),
        F.max("length").alias("longest"),
        F.max(F.size("vector")).alias("width"),
    )
    bands = sorted(bands.collect(), reverse=True)
    if not bands:
        schema = f"query_id long, rank int, vec_id long, score {score_type}"
        return vectors.sparkSession.createDataFrame([], schema)
    dim = max(
        queries.agg(F.max(F.size("vector"))).first()[0] or 1, *(b.width for b in bands)
    )

    cumulative_rows = np.cumsum([band.rows for band in bands])
    cutoff_idx = min(
        np.searchsorted(cumulative_rows, _SEED_VECTORS + k), len(bands) - 1
    )
    high_norm_vectors = vectors.filter(F.col("band") >= bands[cutoff_idx].band)
    seeds = collect_sample(
        high_norm_vectors, _SEED_VECTORS + k, int(cumulative_rows[cutoff_idx])
    )["vector"]
    seeds = to_padded_matrix(seeds, dim, np.float64)

    def compute_bounds(chunk: pa.Array) -> pa.Array:
        return pa.array(
            _compute_score_lower_bounds(
                to_padded_matrix(chunk, dim, np.float64), seeds, k + exclude_own
            )
        )

    def search_tile(
        vector_batch: pa.RecordBatch, query_batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        query_ids = query_batch["id"].to_numpy()
        top_k = TopKAccumulator(
            to_padded_matrix(query_batch["vector"], dim, dtype),
            query_batch["floor"].to_numpy(),
            query_ids if exclude_own else None,
            k,
        )
        candidates = to_padded_matrix(vector_batch["vector"], dim, dtype)
        top_k.search(candidates, vector_batch["id"].to_numpy(), bucket_vectors)
        return pa.record_batch(
            {"query_id": query_ids[top_k.row], "vec_id": top_k.id, "score": top_k.score}
        )

    all_bands = F.arrays_zip(
        F.lit([band.band for band in bands]).alias("band"),
        F.lit([band.longest for band in bands]).alias("longest"),
    )
    banded_queries = (
        materialize(
            queries.withColumn(
                "floor", map_chunks(lambda: compute_bounds, "double", "vector")
            )
        )
        .select("id", "vector", "length", "floor", F.inline(all_bands))
        .filter(F.col("length") * F.col("longest") >= F.col("floor"))
        .select("band", "id", "vector", "floor", F.lit(1 / tile_queries).alias("load"))
    )
    banded_vectors = vectors.select(
        "band", "id", "vector", F.lit(1 / tile_vectors).alias("load")
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    matches = map_tiles(banded_vectors, banded_queries, ["band"], search_tile, schema)
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _with_norm_bands(embeddings: DataFrame, norm_limit: float) -> DataFrame:
    """Return (id, vector, length, band) for valid vectors with an L2 norm below ``norm_limit``."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    band = F.floor(F.log(_BAND_RATIO, F.greatest("length", F.lit(1e-300))))
    return (
        prepare_vectors(embeddings)
        .withColumn("length", F.sqrt(squared_norm))
        .filter(F.col("length") < norm_limit)
        .withColumn("band", band)
    )


def _compute_score_lower_bounds(
    queries: np.ndarray, seeds: np.ndarray, rank: int
) -> np.ndarray:
    """Return each query's ``rank``-th best score among the seeds, minus a rounding margin."""
    if len(seeds) < rank:
        return np.full(len(queries), -np.inf)
    blocks = np.array_split(queries, 1 + len(queries) // 512)
    scores = [
        np.partition(block @ seeds.T, -rank, axis=1)[:, -rank].copy()
        for block in blocks
    ]
    return (
        np.concatenate(scores) - TOLERANCE * l2_norms(queries) * l2_norms(seeds).max()
    )
