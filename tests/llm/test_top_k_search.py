import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.llm.norm_buckets import iter_candidate_blocks
from corkboard.llm.top_k_search import top_k_search
from corkboard.llm.vectors import quantize
from tests.llm import brute_force
from tests.llm.support import make_embeddings_df, with_edge_cases


@pytest.mark.parametrize("width, k, count", [(3, 5, 3000), (40, 20, 2500), (2, 50, 30)])
def test_matches_brute_force(spark, width, k, count):
    rng = np.random.default_rng(width)
    vectors = rng.standard_normal((count, width)) * rng.lognormal(2, 0.7, (count, 1))
    vectors = vectors.astype(np.int64)
    # A third of the rows are duplicates, which forces tied scores. One query is the zero vector.
    vectors[::3], vectors[20] = vectors[0], 0
    embeddings_df = with_edge_cases(make_embeddings_df(spark, vectors.tolist(), "long"))
    queries_df = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    result_df = top_k_search(
        queries_df,
        embeddings_df,
        k,
        bucket_vectors=50,
        tile_vectors=300,
        tile_queries=60,
    )
    assert sorted(result_df.collect()) == brute_force.top_k_inner_products(
        vectors, range(0, count, 20), k
    )


def test_large_integer_scores_are_exact(spark):
    vectors = np.array([[2**31, 1], [2**31, 3], [2**31, 2], [-(2**31), 0]])
    embeddings_df = make_embeddings_df(spark, [*vectors.tolist(), [2**62, 1]], "long")
    result_df = top_k_search(embeddings_df, embeddings_df, 2)
    assert sorted(result_df.collect()) == brute_force.top_k_inner_products(
        vectors, range(4), 2
    )


def test_handles_edge_case_vectors_and_double_scores(spark):
    invalid = [None, [None, 1.0], [np.nan, 1.0], [-np.inf, 1.0]]
    embeddings_df = make_embeddings_df(
        spark, [[0.5, 1.0], *invalid, [], [3.0], [-1.0, 0.0, 7.0]]
    )
    result_df = top_k_search(
        embeddings_df.filter("vec_id < 5"), embeddings_df, 9, exclude_own=False
    )
    assert result_df.collect() == [
        (0, 1, 6, 1.5),
        (0, 2, 0, 1.25),
        (0, 3, 5, 0.0),
        (0, 4, 7, -0.5),
    ]


def test_handles_empty_queries_or_corpus(spark):
    embeddings_df = make_embeddings_df(spark, [[1.0], [2.0]])
    empty_df = make_embeddings_df(spark, [])
    assert (
        top_k_search(embeddings_df, empty_df, 3).collect()
        == top_k_search(empty_df, embeddings_df, 3).collect()
        == []
    )


def test_quantize_rounds_down(spark):
    embeddings_df = make_embeddings_df(
        spark, [[0.5, -0.001, 0.0155, np.nan, 1e30, None]]
    )
    assert embeddings_df.select(quantize("embedding", 64)).first()[0] == [
        32,
        -1,
        0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "spread, width", [(0.0, 3), (1.0, 30)], ids=["coordinate", "length"]
)
def test_each_pruning_rule_reduces_candidates_without_false_negatives(spread, width):
    rng = np.random.default_rng(0)
    bucket = rng.standard_normal((2000, width))
    bucket /= np.linalg.norm(bucket, axis=1, keepdims=True)
    bucket *= np.sort(rng.lognormal(0, spread, (2000, 1)), axis=0)[::-1]
    queries = rng.standard_normal((50, width))
    scores = queries @ bucket.T
    thresholds = np.sort(scores, axis=1)[:, -3]
    candidate_counts = np.zeros(scores.shape, int)
    for query_indices, vector_indices in iter_candidate_blocks(
        bucket, queries, thresholds
    ):
        candidate_counts[np.ix_(query_indices, vector_indices)] += 1
    assert (
        candidate_counts[scores >= thresholds[:, None]] == 1
    ).all() and candidate_counts.mean() < 0.4
