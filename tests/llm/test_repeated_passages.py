from random import Random

import numpy as np
import pytest

from corkboard.llm.repeated_passages import remove_repeated_passages
from corkboard.llm.suffix_levels import SuffixLevels
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_prose, with_edge_cases


def make_repeated_passage_corpus() -> list:
    """Generate texts with repeated excerpts around the length threshold and a shared footer."""
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, make_prose(0, 20_000), "é" * 60 + "\0" * 60]
    for seed in range(1, 150):
        text = make_prose(seed, 30)
        for _ in range(rng.randrange(4)):
            source = rng.choice(texts[3:])
            start = rng.randrange(len(source))
            text += source[start : start + rng.choice((8, 48, 49, 50, 51, 400))]
            text += "è" * (seed % 2)
        texts.append(text + make_prose(999, 20) * (seed % 3 == 0))
    return [*texts, *EDGE_CASE_TEXTS, texts[11], *[texts[20]] * 30]


@pytest.mark.parametrize(
    "length, shard_bytes, batch", [(50, 3000, 200), (8, 1 << 21, 1 << 16)]
)
def test_matches_brute_force(spark, length, shard_bytes, batch):
    texts = make_repeated_passage_corpus()
    result_df = remove_repeated_passages(
        with_edge_cases(documents(spark, texts)),
        length,
        shard_bytes=shard_bytes,
        batch_suffixes=batch,
    )
    expected = brute_force.strip_repeated_passages(texts, length)
    assert sorted(result_df.collect()) == sorted([*expected, expected[3]])


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = "".join(map(str, range(10, 40)))
    texts = [full_text[:30], full_text[30:], full_text, full_text[5:55]]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert [row.spans for row in sorted(result_df.collect())] == [[], [], [], [(0, 50)]]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    result_df = remove_repeated_passages(documents(spark, texts))
    assert sorted(result_df.collect()) == brute_force.strip_repeated_passages(texts, 50)


def test_suffix_levels_stay_compacted_and_return_earliest_match():
    data = np.random.default_rng(0).integers(0, 2, 5011, np.uint8)
    index = SuffixLevels(data, depth=12)
    first_offsets = {}
    for batch in np.split(np.arange(5000), 100):
        expected = [
            first_offsets.setdefault(data[start : start + 12].tobytes(), start)
            for start in batch
        ]
        assert index.add(batch).tolist() == expected
        size_tiers = [len(level).bit_length() for level in index.levels]
        assert size_tiers == sorted(set(size_tiers), reverse=True)
    assert sum(map(len, index.levels)) == len(first_offsets)
