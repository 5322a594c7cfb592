import numpy as np
import pytest

from corkboard.llm.embedding_dedup import find_embedding_near_duplicates
from corkboard.llm.multi_index import MultiIndex
from tests.llm import brute_force
from tests.llm.support import make_embeddings_df, with_edge_cases


def clustered_vectors() -> np.ndarray:
    """Generate pairs with cosine similarity around 0.9, a dense cluster, and exact duplicates."""
    rng = np.random.default_rng(3)
    base = rng.standard_normal((700, 32))
    perturbed = 5 * (base + 0.45 * rng.standard_normal(base.shape))
    near_duplicates = base[0] + 0.05 * rng.standard_normal((300, 32))
    return np.vstack([base, perturbed, near_duplicates, base[[1] * 40]])


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    vectors = clustered_vectors()
    embeddings_df = with_edge_cases(make_embeddings_df(spark, vectors.tolist()))
    rows = sorted(
        find_embedding_near_duplicates(
            embeddings_df, cell_vectors=16, tile_vectors=64
        ).collect()
    )
    expected = brute_force.cosine_clusters(vectors)
    assert [row.vec_id for row in rows] == list(range(len(vectors)))
    for row, (component_id, degree) in zip(rows, expected):
        assert row.n_links <= degree and expected[row.component_id][0] == component_id
        assert row.kept == (row.vec_id == row.component_id) and row.recall >= 0.97
    near_threshold = slice(2, 700)
    total_degree = sum(row.n_links for row in rows[near_threshold])
    assert (
        total_degree
        >= 0.95 * sum(degree for _, degree in expected[near_threshold])
        > 300
    )
    assert [(row.component_id, row.n_links) for row in rows[1400:]] == expected[1400:]


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ] * 2
    similar = [[1.0], [1e300, 0.0], [1e-300, -0.0, 0.0], [4.0, 3.0]]
    result_df = find_embedding_near_duplicates(
        make_embeddings_df(spark, similar + invalid), threshold=0.8
    )
    rows = [row[:4] for row in sorted(result_df.collect())]
    assert rows[:4] == [(vec_id, 3, 0, vec_id == 0) for vec_id in range(4)]
    assert rows[4:] == [(vec_id, 0, vec_id, True) for vec_id in range(4, 18)]


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_empty_and_single_row_input(spark, vectors):
    rows = find_embedding_near_duplicates(
        make_embeddings_df(spark, vectors, "float")
    ).collect()
    assert [row[:4] for row in rows] == [(0, 0, 0, True)] * len(vectors)


@pytest.mark.parametrize("visits", [1, 4, 20, 99])
def test_traversal_visits_cells_in_order_of_distance(visits):
    points = np.random.default_rng(0).standard_normal((200, 9))
    index = MultiIndex.fit(points, words=6)
    centroids = np.array(
        [np.append(a, b) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (index.nearest_cells(points, visits) == cells_by_distance[:, :visits]).all()
