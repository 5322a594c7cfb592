import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corkboard.llm.batches import groups
from corkboard.llm.words import NON_WHITESPACE, WordCache, hash_words, tokenize

WORDS = st.lists(st.text("a\0é", max_size=20).map(str.encode), max_size=30)


@settings(max_examples=100)
@given(st.lists(WORDS, max_size=8))
def test_word_cache_is_correct_when_capacity_is_exceeded(batches):
    cache = WordCache(lambda words: [word[::-1] + b"!" for word in words], capacity=8)
    for words in batches:
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            w[::-1] + b"!" for w in words
        ]


@settings(max_examples=100)
@given(WORDS)
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = hash_words(pa.array(words, pa.binary())).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@settings(max_examples=100)
@given(st.lists(st.text("ab \t\n\v\f\r\x1c\xa0").map(str.encode), max_size=6))
def test_tokens_do_not_cross_text_boundaries(texts):
    tokens = tokenize(pa.array([b"left out", *texts], pa.binary())[1:], NON_WHITESPACE)
    words = tokens.values.to_pylist()
    bounds = tokens.text_bounds
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == [
        text.split() for text in texts
    ]


def test_groups_may_span_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, "int64")})
        for keys in ([1, 2], [], [2, 2, 3])
    ]
    assert [group["key"].to_pylist() for group in groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]
