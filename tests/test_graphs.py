"""Check co-occurrence, PageRank, set similarity and connected components against brute force."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from corkboard.operators import centrality
from corkboard.operators.baskets import Baskets
from corkboard.operators.centrality import rank_items
from corkboard.operators.components import connected_components
from corkboard.operators.cooccurrence import find_frequent_pairs, count_neighbours
from corkboard.operators.prefix_index import PrefixIndex
from corkboard.operators.similarity import find_similar_baskets
from corkboard.queries.tags import related_pins, repin_groups, tag_rank
from corkboard.workspace import materialize
from tests import brute_force
from tests.support import to_multiset, final_plan


def make_edge_case_sets() -> dict[str, set[str]]:
    """Build dense small sets, duplicates, clusters of large sets, one huge set and isolated sets."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(150)]
    sets = [set(rng.sample(words[:14], rng.randint(1, 9))) for _ in range(250)]
    sets += [{"w0", "w1", "w2"}] * 30 + [set(words[40:58])] * 3
    sets += [set(words[60:85])] * 2 + [{f"twin{n}" for n in range(22)}] * 4
    sets += [{"w0", "w1", "w2", f"own{n}", f"mine{n}"} for n in range(30)]
    for size in (12, 18, 21, 30, 45):
        cluster_items = rng.sample(words, size)
        for _ in range(5):
            subset = rng.sample(cluster_items, rng.randint(size // 2, size))
            sets.append({*subset, *rng.sample(words, 2)})
    sets += [
        {*words, *(f"rare{n}" for n in range(100))},
        {"alone"},
        {"x", "y"},
        {"y", "z"},
    ]
    return {f"s{n}": items for n, items in enumerate(sets)}


SETS = make_edge_case_sets()
SET_SCHEMA = "name string, words array<string>"


@pytest.fixture(scope="module")
def baskets(spark) -> Baskets:
    """Build baskets from two overlapping rows per set in ``SETS``, plus one empty basket."""
    rows = [
        (name, sorted(items)[start:])
        for name, items in SETS.items()
        for start in (0, 3)
    ]
    return Baskets.of(
        spark.createDataFrame([*rows, ("empty", [])], SET_SCHEMA), short_limit=20
    )


def pair_counts(sets: dict[str, set[str]]) -> Counter:
    return Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs(baskets, min_shared):
    item_counts = Counter(item for items in SETS.values() for item in items)
    assert to_multiset(find_frequent_pairs(baskets, min_shared)) == to_multiset(
        (a, b, pair_count, pair_count * len(SETS) / (item_counts[a] * item_counts[b]))
        for (a, b), pair_count in pair_counts(SETS).items()
        if pair_count >= min_shared
    )


def test_large_basket_tiles_are_joined_in_parallel(baskets):
    plan = final_plan(find_frequent_pairs(baskets, 1))
    assert re.search(r"SortMergeJoin \[basket[^]]*strip_a[^]]*strip_b", plan)


def assert_ranks(result_df, sets: dict[str, set[str]]) -> None:
    pairs = pair_counts(sets)
    node_index = {
        item: n
        for n, item in enumerate(sorted({item for pair in pairs for item in pair}))
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for (a, b), pair_count in pairs.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = pair_count
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(num_nodes, 0.15 / num_nodes)
    )
    items, degrees, actual_scores = zip(*sorted(result_df.collect()), strict=True)
    assert list(items) == list(node_index)
    assert list(degrees) == list((weights > 0).sum(axis=0))
    np.testing.assert_allclose(actual_scores, expected_scores, rtol=0.01)


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_pagerank_with_large_baskets(baskets, broadcast_nodes):
    assert_ranks(rank_items(baskets, broadcast_nodes=broadcast_nodes), SETS)


def test_pagerank_iterations_share_one_broadcast_budget(spark, monkeypatch):
    sets = {f"s{n}": {f"w{n}", f"w{n + 1}"} for n in range(9)}
    rows = [(name, sorted(items)) for name, items in sets.items()]
    plans = []

    def materialize_spy(df):
        if "share" in df.columns:
            plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(centrality, "materialize", materialize_spy)
    chain = Baskets.of(spark.createDataFrame(rows, SET_SCHEMA))
    assert_ranks(rank_items(chain, broadcast_nodes=25), sets)
    assert "".join(plans).count("BroadcastHashJoin") == 2


def test_tag_rank(spark, odd_data, odd_tables):
    assert_ranks(
        tag_rank(spark, odd_data), brute_force.tags_by_pin(odd_tables["pin_source"])
    )


def test_counts_neighbours_in_huge_baskets_without_enumerating_pairs(spark):
    shared_items = [f"t{n}" for n in range(50_000)]
    rows = [("one", [*shared_items, "a"]), ("two", [*shared_items, "b", "c"])]
    empty_edges_df = spark.createDataFrame([], "a string, b string")
    counts_df = count_neighbours(
        Baskets.of(spark.createDataFrame(rows, SET_SCHEMA)), empty_edges_df
    )
    expected = [(50_002, 50_000), (50_000, 1), (50_001, 2)]
    assert to_multiset(counts_df.groupBy("neighbours").count()) == to_multiset(expected)


def test_unrelated_large_baskets_rarely_share_a_bucket(spark):
    rng, candidate_counts = random.Random(3), []
    for num_baskets in (2_000, 4_000):
        rows = [
            (f"s{n}", [f"w{k}" for k in rng.sample(range(1_000), 20)])
            for n in range(num_baskets)
        ]
        index = PrefixIndex(
            Baskets.of(spark.createDataFrame(rows, SET_SCHEMA)), Fraction(1, 2), 3
        )
        bucket_sizes_df = index.entries.groupBy("key").count()
        candidate_counts.append(
            bucket_sizes_df.selectExpr("sum(count * count)").first()[0]
        )
    assert candidate_counts[1] < 2.1 * candidate_counts[0]


def assert_similar(
    result_df, sets: dict, threshold: Fraction, wanted: int, min_size: int
) -> None:
    """Assert that pairs meet the Jaccard threshold and each set has all matches up to ``wanted``."""
    sets = {name: items for name, items in sets.items() if len(items) >= min_size}
    expected_scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in sets
        for b in sets
        if a != b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    rows = result_df.collect()
    assert expected_scores and len(set(rows)) == len(rows)
    assert all(expected_scores[a, b] == similarity for a, b, similarity in rows)
    match_counts = Counter(a for a, _ in expected_scores)
    assert Counter(a for a, _, _ in rows) == {
        a: min(n, wanted) for a, n in match_counts.items()
    }


@pytest.mark.parametrize(
    ("threshold", "wanted", "min_size"),
    [(Fraction(1, 2), 5, 3), (Fraction(1, 2), 400, 3), (Fraction(4, 5), 1, 2)],
)
def test_similar_baskets_match_reference(baskets, threshold, wanted, min_size):
    result_df = find_similar_baskets(baskets, threshold, wanted, min_size)
    assert_similar(result_df, SETS, threshold, wanted, min_size)


def test_finds_match_beyond_first_bucket_entries(spark):
    # In every bucket the two similar sets share, many smaller, dissimilar sets sort first.
    shared_items = [f"shared{n}" for n in range(6)]
    sets = {
        name: {*shared_items, f"{name}1", f"{name}2"} for name in ("twin-a", "twin-b")
    }
    for n, triple in enumerate(list(combinations(shared_items, 3)) * 5):
        sets[f"decoy{n}"] = {*triple, "common1", "common2", "common3"}
    rows = [(name, sorted(items)) for name, items in sets.items()]
    baskets = Baskets.of(spark.createDataFrame(rows, SET_SCHEMA))
    assert_similar(
        find_similar_baskets(baskets, Fraction(1, 2), 1, 3), sets, Fraction(1, 2), 1, 3
    )


def test_duplicates_beyond_first_bucket_entries_are_not_compared_pairwise(spark):
    # Small dissimilar sets sort first in every bucket. Pairing all duplicates would be quadratic.
    words = [f"w{n}" for n in range(8)]
    num_duplicates = 20_000
    rows = [
        (f"decoy{n}", triple)
        for n, triple in enumerate(list(combinations(words, 3)) * 8)
    ]
    rows += [(f"copy{n}", words) for n in range(num_duplicates)]
    baskets = Baskets.of(spark.createDataFrame(rows, SET_SCHEMA))
    result_df = find_similar_baskets(baskets, Fraction(1, 2), 5, 3)
    assert to_multiset(result_df.groupBy("similarity").count()) == to_multiset(
        [(1.0, 5 * len(rows))]
    )


def test_candidates_sharing_only_frequent_items_are_not_shuffled(spark, monkeypatch):
    rng, shuffled_counts = random.Random(4), []
    sets = {
        f"s{n}": {f"w{k}" for k in rng.sample(range(40), 6 + n % 6)}
        for n in range(1_000)
    }
    rows = [(name, sorted(items)) for name, items in sets.items()]
    original_with_overlap = PrefixIndex._with_overlap

    def with_overlap_spy(index, pairs):
        shuffled_counts.append(pairs.count())
        return original_with_overlap(index, pairs)

    monkeypatch.setattr(PrefixIndex, "_with_overlap", with_overlap_spy)
    baskets = Baskets.of(spark.createDataFrame(rows, SET_SCHEMA))
    matches = find_similar_baskets(baskets, Fraction(1, 2), 5, 3).collect()
    assert matches and sum(shuffled_counts) < 5 * len(sets)
    assert all(
        len(sets[a] & sets[b]) / len(sets[a] | sets[b]) == s >= 0.5
        for a, b, s in matches
    )


def test_groups_exceeding_task_limit_return_same_matches(baskets):
    default_limit_df = find_similar_baskets(baskets, Fraction(1, 2), 5, 3)
    low_limit_df = find_similar_baskets(baskets, Fraction(1, 2), 5, 3, group_limit=300)
    assert to_multiset(low_limit_df) == to_multiset(default_limit_df)


def test_related_pins(spark, odd_data, odd_tables):
    pin_tags = brute_force.tags_by_pin(odd_tables["pin_source"])
    assert_similar(related_pins(spark, odd_data), pin_tags, Fraction(1, 2), 5, 3)


def components(edges: list[tuple]) -> dict:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.mark.parametrize("links_per_chunk", [12, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_chunk):
    nodes = random.Random(2).sample(range(1_000), 400)
    edges = [*pairwise(nodes[:200]), *pairwise(nodes[200:203]), (nodes[1], nodes[0])]
    edges += [(nodes[-1], node) for node in nodes[300:]]
    result_df = connected_components(
        spark.createDataFrame(edges, "x int, y int"), links_per_chunk
    )
    assert to_multiset(result_df) == to_multiset(
        (n, min(group), len(group)) for n, group in components(edges).items()
    )


def test_repin_groups(spark, odd_data, odd_tables):
    rows = [row for row in odd_tables["pin_source"] if row["unique_id"] is not None]
    rows_with_url = [
        row
        for row in rows
        if (row["image_src"] or "").startswith(("http://", "https://"))
    ]
    edges = [(row["unique_id"], row["unique_id"]) for row in rows] + [
        (a["unique_id"], b["unique_id"])
        for a, b in combinations(rows_with_url, 2)
        if a["image_src"] == b["image_src"]
    ]
    expected = (
        (pin, min(group), len(group)) for pin, group in components(edges).items()
    )
    assert to_multiset(repin_groups(spark, odd_data)) == to_multiset(expected)
