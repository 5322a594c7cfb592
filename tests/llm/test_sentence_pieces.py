from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from corkboard.llm.piece_lattice import Segmenter
from corkboard.llm.queries import PIECE_MODEL, get_tokenizer_path
from corkboard.llm.sentence_pieces import (
    SPACE_MARK,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    load_piece_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    get_executed_plan,
    make_prose,
    with_edge_cases,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_prose(1, 30_000),
    *(f"a{' ' * n}b;\r\n{'=' * n}" for n in range(40)),
]
TEXTS += [*make_fuzz_texts(3000), "<turn>hello<turn><turn>s <turn <turn>>\n\n\n\nend"]
USER_PIECES = ("<turn>", "<|endoftext|>", "\n", "\n\n", "\n\n\n", "🙂🙂")


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


def make_model_variant(
    output_dir, unigram=False, tidy_spaces=False, byte_pieces=True, user_pieces=False
):
    """Write a copy of the public SentencePiece model with modified settings and return its path."""
    proto = ModelProto.FromString(get_tokenizer_path(PIECE_MODEL).read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = tidy_spaces
    if unigram:
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -4 - piece_id * 7919 % 64 / 8
    if not byte_pieces:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    for piece in USER_PIECES if user_pieces else ():
        proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return output_dir / "altered.model"


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"unigram": True},
        {"tidy_spaces": True, "byte_pieces": False},
        {"user_pieces": True},
        {"user_pieces": True, "unigram": True},
    ],
    ids=str,
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, changes):
    path = make_model_variant(tmp_path, **changes)
    reference = SentencePieceProcessor(model_file=str(path))
    model = load_piece_model(path)
    encoded_df = with_edge_cases(documents(spark, TEXTS)).withColumn(
        "ids", encode_pieces("text", model)
    )
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", model)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.ids == reference.encode(row.text or "")
        assert row.decoded == reference.decode(row.ids)
        assert "tidy_spaces" in changes or row.decoded == (row.text or "").replace(
            SPACE_MARK, " "
        )


def test_decodes_edge_case_token_ids(spark, model):
    word_id = model.ids[" word"]
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "word word"),
        ([3 + 0xFF], "�"),
    ]
    cases += [([invalid_id], " ⁇ ") for invalid_id in (None, -1, 32_000)]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert (
        cases_df.filter(decode_pieces("ids", model) != F.col("expected")).collect()
        == []
    )


def test_verification_detects_lossy_round_trip(spark, model):
    docs_df = documents(spark, ["a b", f"a{SPACE_MARK}b", None]).orderBy("doc_id")
    ids = [model.ids[" a"], model.ids[" b"]]
    actual = [
        result
        for (result,) in docs_df.select(encode_and_verify("text", model)).collect()
    ]
    assert actual == [(ids, True), (ids, False), ([], True)]


def test_handles_empty_input_and_does_not_shuffle(spark, model):
    decoded_df = documents(spark, []).select(
        decode_pieces(encode_pieces("text", model), model)
    )
    assert decoded_df.collect() == [] and "Exchange" not in get_executed_plan(
        decoded_df
    )


PIECES = ["".join(letters) for n in (2, 3, 4) for letters in product("ab", repeat=n)]
VOCABULARIES = st.dictionaries(st.sampled_from(PIECES), st.integers(-9, -1).map(float))


@settings(max_examples=300)
@given(VOCABULARIES, st.text("ab", max_size=14))
def test_single_pass_segmentation_matches_iterative_bpe(scores, text):
    scores |= {"a": -20.0, "b": -20.0}
    symbols = list(text)
    while pairs := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
    ]:
        i = max(pairs, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert Segmenter(scores, merges=True).segment(text) == symbols


@settings(max_examples=100)
@given(VOCABULARIES, st.text("ab", max_size=10))
def test_single_pass_unigram_segmentation_is_optimal(scores, text):
    scores |= {"a": -3.0, "b": -4.0}

    def compute_best_score(suffix: str) -> float:
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    pieces = Segmenter(scores, merges=False).segment(text)
    assert "".join(pieces) == text and sum(
        map(scores.get, pieces)
    ) == compute_best_score(text)
