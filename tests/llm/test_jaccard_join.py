from random import Random

import pytest
from pyspark.sql import functions as F

from corkboard.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_prose, with_edge_cases


def make_near_duplicate_corpus() -> list:
    """Generate clusters straddling the threshold, exact duplicates, and texts sharing a passage."""
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for cluster_id, num_words in enumerate([12, 25, 40, 60, 90, 150, 400]):
        for _ in range(25):
            words = make_prose(cluster_id, num_words).split()
            for _ in range(rng.randrange(2 + num_words // 40)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = [
                    "edit"
                ] * rng.randrange(3)
            texts.append(" ".join(words))
    texts += [
        make_prose(50, 80) + make_prose(seed, seed % 25) for seed in range(100, 160)
    ]
    return [
        *texts,
        make_prose(9, 20_000),
        make_prose(9, 19_500),
        *[make_prose(8, 30)] * 60,
    ]


@pytest.mark.parametrize(
    "words, percent, tile", [(3, 90, 512), (5, 80, 7), (1, 50, 40), (2, 100, 9)]
)
def test_matches_brute_force(spark, words, percent, tile):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(
        with_edge_cases(documents(spark, texts)), words, percent / 100, tile
    )
    assert sorted(result_df.collect()) == brute_force.jaccard_clusters(
        texts, words, percent
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [" ".join(map(str, range(count))) for count in (100, 90, 81, 72)]
    result_df = jaccard_join(documents(spark, texts), shingle_words=1, threshold=0.9)
    assert sorted(result_df.collect()) == [
        (0, 100, 0, 1),
        (1, 90, 0, 2),
        (2, 81, 0, 1),
        (3, 72, 3, 0),
    ]


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    # An all-pairs join would need more than a billion comparisons.
    text = F.concat(F.lit(make_prose(1, 30)), F.col("id").cast("string"))
    docs_df = spark.range(50_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    counts_df = jaccard_join(docs_df).groupBy("component_id", "n_links").count()
    assert counts_df.collect() == [(0, 49_999, 50_000)]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = with_edge_cases(
        documents(
            spark,
            [None, None, make_prose(1, 99), make_prose(1, 100), make_prose(2, 100)],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {None, 0, 1, 2, 4}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    result_df = jaccard_join(documents(spark, texts))
    assert sorted(result_df.collect()) == brute_force.jaccard_clusters(texts, 5, 80)
