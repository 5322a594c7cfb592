"""Column functions for SentencePiece encoding and decoding. Neither requires a shuffle.

The model file supplies the vocabulary and the normalisation rules. Segmentation is done by
``piece_lattice`` and produces the same ids as the SentencePiece library.
"""

import re
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from corkboard.llm.batches import (
    binary_array,
    lengths_to_offsets,
    buffers,
    list_array,
    list_offsets,
    map_chunks,
    parent_indices,
    concat_ranges,
    run_start_mask,
    encode_utf8,
)
from corkboard.llm.piece_lattice import Segmenter
from corkboard.llm.words import WordCache, encode_by_word

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Unigram score for user-defined pieces, higher than that of any trained piece.
_USER_DEFINED_SCORE = -0.1


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Pieces use plain spaces instead of U+2581."""

    ids: dict[str, int] = field(repr=False)
    scores: dict[str, float] = field(repr=False)
    byte_ids: dict[int, int] = field(repr=False)
    surfaces: list[bytes] = field(repr=False)
    # User-defined pieces of a BPE model, which are split out before merges are applied.
    reserved: list[str] = field(repr=False)
    unknown_id: int
    merges: bool
    leading_space: bool
    tidy_spaces: bool
    # The serialised model, kept only if it has normalisation rules.
    normalizer: bytes | None = field(repr=False)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a unigram or BPE ``.model`` file, which only needs to exist on the submitting machine."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path} ends its words with a space, which is not supported")
    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    reserved = []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece] = piece_id
            surfaces.append(piece.encode())
            if entry.type == piece_types.NORMAL:
                scores[piece] = entry.score
            elif is_bpe:
                reserved.append(piece)
            else:
                scores[piece] = _USER_DEFINED_SCORE
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(f"{path} has unused pieces, which are not supported")
    needs_normalizer = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        reserved,
        unknown_id=trainer_spec.unk_id,
        merges=is_bpe,
        leading_space=normalizer_spec.add_dummy_prefix,
        tidy_spaces=normalizer_spec.remove_extra_whitespaces,
        normalizer=serialized if needs_normalizer else None,
    )


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode text as piece ids without truncation. Null or empty text returns an empty array.

    Out-of-vocabulary characters fall back to their UTF-8 bytes, or to the unknown id if the model
    has no byte pieces. Rows are encoded independently, so duplicates and other columns have no effect.
    """
    return map_chunks(lambda: _Encoder(model), "array<int>", encode_utf8(text))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null or empty array returns an empty string.

    Control ids are skipped, null or out-of-range ids decode as the unknown piece, and invalid UTF-8
    becomes U+FFFD. With byte fallback and no normalisation rules this is the exact inverse of
    ``encode_pieces``, except that the format cannot distinguish U+2581 from a space.
    """
    decoded = map_chunks(lambda: _Decoder(model), "binary", ids)
    return F.make_valid_utf8(decoded.cast("string"))


def encode_and_verify(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of ``ids`` and ``round_trip``, which is true if they decode to the input.

    Equivalent to ``encode_pieces`` then ``decode_pieces``, without passing the ids through the JVM.
    """

    def make_verifier():
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def verify_round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            matches_input = pc.equal(decoder(ids), texts)
            return pa.StructArray.from_arrays(
                [ids, matches_input], ["ids", "round_trip"]
            )

        return verify_round_trip

    return map_chunks(
        make_verifier, "ids array<int>, round_trip boolean", encode_utf8(text)
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model.scores, model.merges)
        longest_first = sorted(model.reserved, key=len, reverse=True)
        self._reserved = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self._memo = WordCache(self._encode_words)
        self._rules = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        # Every segmentation splits between two characters whose bytes are never adjacent in a piece.
        # The resulting segments are mostly words, which repeat and so cache well.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._cuts[piece_bytes[:-1], piece_bytes[1:]] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._normalize(text.decode()) for text in texts.to_pylist()]
        )
        ids, offsets = encode_by_word(normalized, self._cuts, self._memo)
        if not self._model.byte_ids:
            # Collapse consecutive unknown characters into a single id.
            keep_mask = (ids != self._model.unknown_id) | run_start_mask(
                ids, parent_indices(offsets)
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return list_array(ids, offsets)

    def _normalize(self, text: str) -> str:
        if self._rules:
            text = self._rules.normalize(text)
        elif text and self._model.leading_space:
            text = " " + text
        return text.replace(SPACE_MARK, " ")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = {word: self._encode_word(word) for word in sorted(words)}
        return [encoded[word] for word in words]

    def _segment(self, word: str) -> list[str]:
        if not self._model.reserved:
            return self._segmenter.segment(word)
        pieces = []
        for index, fragment in enumerate(self._reserved.split(word)):
            pieces += [fragment] if index % 2 else self._segmenter.segment(fragment)
        return pieces

    def _encode_word(self, word: bytes) -> bytes:
        model, ids = self._model, array("i")
        for piece in self._segment(word.decode()):
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(model.unknown_id)
        return ids.tobytes()


class _Decoder:
    def __init__(self, model: PieceModel):
        self._model = model
        initial_surfaces = list(model.surfaces)
        if model.leading_space or model.tidy_spaces:
            for piece_id in model.ids.values():
                initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(
                    b" "
                )
        # Each id has a second surface form, at id + vocabulary size, used at the start of a text.
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._begins = np.array(
            [*map(bool, initial_surfaces if model.tidy_spaces else model.surfaces)]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._model.surfaces)
        offsets = list_offsets(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id)
        nonempty_indices = np.append(np.flatnonzero(self._begins.take(ids)), len(ids))
        prefix_ends = np.minimum(
            nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += vocab_size
        data, piece_offsets = buffers(self._surfaces.take(ids))
        return binary_array(data, piece_offsets[offsets])
