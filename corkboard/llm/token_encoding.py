"""Encode texts as serialised token ids using the ``tokenizers`` library."""

import string
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from corkboard.llm.batches import binary_array, buffers
from corkboard.llm.words import WHITESPACE, WordCache, byte_set, encode_by_word

_WORDS_PER_CALL = 128
_WORD_CACHE_SIZE = 3 << 19
_SEPARATORS = b" \n.,;:!?#$%&*"
_PROBE_TEXT = "It's a test.\n\n  Two   spaces, 12 345 (été)!\nΣ end \n x"


@dataclass(frozen=True)
class TokenEncoding:
    """A tokenizer definition in the ``tokenizers`` JSON format, and its end-of-document id.

    Caching means each distinct word is tokenized about once per worker. This requires that no token
    spans a letter followed by one of the ``separators``; otherwise, pass empty ``separators``.
    """

    definition: str = field(repr=False)
    end_id: int
    separators: bytes = _SEPARATORS

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, separators: bytes = _SEPARATORS):
        return cls(Path(path).read_text(encoding="utf-8"), end_id, separators)


class IdSerializer:
    """Tokenizes texts and serialises their ids as uint16, or as uint32 if any id needs it."""

    def __init__(self, encoding: TokenEncoding):
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode, _WORD_CACHE_SIZE)
        self._cuts = _build_split_table(encoding.separators)
        max_id = max(self._tokenizer.get_vocab_size() - 1, encoding.end_id)
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"
        probe_ids, _ = encode_by_word(pa.array([_PROBE_TEXT]), self._cuts, self._memo)
        if (
            probe_ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer cannot encode word by word; give no separators"
            )

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's ids, batching words that concatenate safely to reduce call overhead."""
        texts = [word.decode() for word in words]
        data, offsets = buffers(pa.array(words, pa.binary()))
        data = np.append(data, 0)
        is_empty = np.diff(offsets) == 0
        can_concat = self._cuts[data[offsets[:-1] - 1], data[offsets[:-1]]] & ~is_empty
        can_concat[::_WORDS_PER_CALL] = False
        for start, stop in pairwise(
            [*np.flatnonzero(~can_concat).tolist(), len(words)]
        ):
            encoded = self._tokenizer.encode(
                "".join(texts[start:stop]), add_special_tokens=False
            )
            id_bytes = array("i", encoded.ids).tobytes()
            token_starts = [token_start for token_start, _ in encoded.offsets]
            word_starts = accumulate(map(len, texts[start : stop - 1]), initial=0)
            byte_offsets = [
                *(
                    4 * bisect_left(token_starts, word_start)
                    for word_start in word_starts
                ),
                len(id_bytes),
            ]
            yield from (id_bytes[a:b] for a, b in pairwise(byte_offsets))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = encode_by_word(texts, self._cuts, self._memo)
        terminated_ids = np.insert(
            ids.astype(self.id_type), offsets[1:], self._encoding.end_id
        )
        return binary_array(
            terminated_ids, offsets + np.arange(len(offsets))
        ).to_pylist()


def _build_split_table(separators: bytes) -> np.ndarray:
    """Mark byte pairs to split: letter then separator, or non-space then whitespace separator."""
    letters = byte_set(string.ascii_letters.encode())
    whitespace_last_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    whitespace_separators = byte_set(separators) & byte_set(WHITESPACE)
    return np.outer(letters, byte_set(separators)) | np.outer(
        ~byte_set(whitespace_last_bytes), whitespace_separators
    )
