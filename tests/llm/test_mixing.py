import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corkboard.llm.mixing import mix_sources, apply_mix, permute_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    make_prose,
    with_edge_cases,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_prose(0, 5000),
    *(make_prose(seed, seed) for seed in range(150)),
]
SOURCES = ("hot", "b", "hot", "é", None, "hot", "Z", "a")
SETTINGS = {"total_share": 1.5, "block_words": 16, "shard_blocks": 100}


def word_count(text: str | None) -> int:
    return len(re.findall(r"\S+", text or "", re.ASCII))


def redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sources
        } | capped
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in sources if targets[s] > 2 * sizes[s]
            }
        ):
            return targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        with_edge_cases(documents(spark, TEXTS, SOURCES)), (5, 2, 1), **SETTINGS
    )


def test_sources_meet_targets_within_repetition_limit(mix):
    rows = sorted(mix.taken_per_document().collect())
    assert [row.size for row in rows] == list(map(word_count, TEXTS))
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = redistributed_targets(sizes)
    assert any(targets[source] == 2 * sizes[source] for source in sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 1
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size


def test_shards_are_full_and_shuffled(mix):
    pieces_df = mix.pieces.join(mix.documents, "doc_id")
    slots = (
        pieces_df.groupBy("shard", "slot", "source")
        .agg(F.sum("n_words").alias("n"))
        .collect()
    )
    assert sorted(100 * slot.shard + slot.slot for slot in slots) == list(
        range(len(slots))
    )
    assert max(slot.n for slot in slots) == 16
    assert sum(slot.n < 16 for slot in slots) <= 2 * len(set(SOURCES))
    hot_slots_by_shard = Counter(slot.shard for slot in slots if slot.source == "hot")
    counts = [hot_slots_by_shard[shard] for shard in range(len(slots) // 100)]
    assert len(set(counts)) > 2
    assert all(
        abs(count - 100 * hot_slots_by_shard.total() / len(slots)) < 20
        for count in counts
    )


def test_output_matches_mix_plan_regardless_of_partitioning(spark, mix, configure):
    configure({"spark.sql.shuffle.partitions": "7"})
    docs_df = with_clashing_columns(documents(spark, TEXTS, SOURCES)).repartition(5)
    mixed_df = apply_mix(docs_df, mix_sources(docs_df, (5, 2, 1), **SETTINGS))
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id] += word_count(row.text)
        assert set(row.text.split()) <= set(TEXTS[row.doc_id].split())
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mix.taken_per_document().collect()}
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(mixed_df)
    )


def test_accepts_weights_by_source_name(spark):
    docs_df = documents(spark, ["w " * 100] * 6, ("a", None, "unlisted"))
    sampled_df = mix_sources(
        docs_df, {"a": 2, None: 1}, total_share=0.5
    ).taken_per_document()
    words_by_source = dict(sampled_df.groupBy("source").sum("taken").collect())
    assert words_by_source == {"a": 200, None: 100, "unlisted": 0}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    rows = (
        mix_sources(documents(spark, texts), (5, 2, 1)).taken_per_document().collect()
    )
    assert [(row.size, row.target, row.taken) for row in rows] == [(0, 0, 0)] * len(
        texts
    )


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    rows = indices_df.withColumn(
        "to", permute_index(F.col("col"), F.col("id"), F.lit(5))
    ).collect()
    assert sorted((row.id, row.to) for row in rows) == sorted(
        (row.id, row.col) for row in rows
    )
    assert sum(row.to == row.col for row in rows) < len(rows) / 10
