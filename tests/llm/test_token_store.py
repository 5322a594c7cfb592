import pytest
from tokenizers import Tokenizer

from corkboard.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from corkboard.llm.token_encoding import TokenEncoding
from corkboard.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    make_prose,
    with_edge_cases,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_prose(0, 30_000),
    *(make_prose(n, 40) for n in range(400)),
    *make_fuzz_texts(3000),
]


def load_encoding(name: str = WORD_TOKENIZER, end_id: int = 2) -> TokenEncoding:
    return TokenEncoding.from_file(get_tokenizer_path(name), end_id)


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    store_path = str(tmp_path / "store")
    write_token_store(
        with_edge_cases(documents(spark, TEXTS)),
        store_path,
        load_encoding(name, end_id),
        shards=5,
    )
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    expected = []
    offset = 0
    for doc_id in sorted([*range(len(TEXTS)), 3]):
        ids = reference.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [
            end_id
        ]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert len(list(tmp_path.glob("store/shards/*.bin"))) == 5
    # Simulate an orphaned shard from a lost executor: no committed task references it.
    (tmp_path / "store/shards/00000001-lost.bin").write_bytes(b"half a shard")
    assert sorted(read_token_store(spark, store_path).collect()) == expected
    subset_df = read_token_store(spark, store_path, doc_ids=[7, 9, 300])
    assert sorted(subset_df.collect()) == [expected[8], expected[10], expected[301]]


def test_compression_dictionary_shrinks_short_documents_and_is_validated(
    spark, tmp_path
):
    docs_df = documents(
        spark, [make_prose(0, 30) + make_prose(seed, 10) for seed in range(400)]
    )
    write_token_store(docs_df, str(tmp_path / "with"), load_encoding())
    write_token_store(
        docs_df, str(tmp_path / "without"), load_encoding(), sample_documents=0
    )
    size_with_dict, size_without_dict = (
        sum(shard.stat().st_size for shard in tmp_path.glob(f"{name}/shards/*"))
        for name in ("with", "without")
    )
    assert size_with_dict < size_without_dict / 2
    # Simulate a corrupted dictionary file.
    (tmp_path / "with/dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="another dictionary"):
        read_token_store(spark, str(tmp_path / "with"))


@pytest.mark.parametrize("texts, expected", [([], []), ([None], [(0, 0, 1, [2])])])
def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, texts, expected):
    store_path = str(tmp_path / "store")
    write_token_store(documents(spark, texts), store_path, load_encoding())
    assert read_token_store(spark, store_path).collect() == expected
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, texts), store_path, load_encoding())
