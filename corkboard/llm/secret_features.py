"""Feature extraction for the secret tagger: token shape, context tokens and file type."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from corkboard.llm.batches import lengths_to_offsets, buffers, parent_indices
from corkboard.llm.words import WordCache, byte_set, tokenize

# A token is a run of identifier or base64 characters, or a single punctuation mark.
_WORD_CHARACTERS = string.ascii_letters + string.digits + "_+/-"
_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in _WORD_CHARACTERS
).encode()
_IN_WORDS = byte_set(_WORD_CHARACTERS.encode())
_ALONE = byte_set(_PUNCTUATION)

# Publicly documented access key prefixes of common services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Token shapes in priority order; the first matching pattern is used.
_SHAPE_PATTERNS = (
    r"[A-Z]?[a-z]+",
    r"[0-9]+",
    r"[0-9a-f]+|[0-9A-F]+",
    rf"(?:{'|'.join(KEY_PREFIXES)}).{{12,}}",
    r"eyJ.{8,}",
    r"[A-Z]+",
    r".",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9_+/-]+",
    r"(?:[A-Z]?[a-z]{2,}+|[_/-])++|[A-Z_-]+",
    r"[a-z0-9]*+[_/-][a-z0-9_/-]*",
    r"[A-Za-z]+",
    r"[A-Z]?[a-z]+[0-9]+",
    r"[a-z0-9]+|[A-Z0-9]+",
    r"[A-Za-z0-9]+",
    r".+",
)
# Cue words that make a nearby secret more or less likely, matched against the lowercased token.
_CUE_PATTERNS = (
    r".*(?:password|passwd|pwd|passphrase|passwort|[_-]pass)",
    r".*(?:secret|token|credentials?|auth|(?:api|access|private|secret|signing|account)[_-]?key)",
    r"bearer|basic",
    r"authorization",
    r"-+begin",
    r"-+end",
    r"private",
    r"key-+",
    r"key",
    r"is|ist|est|es|was|to",
    r"//.*",
    r"commit|sha-?[0-9]*|md5|.*(?:hash|checksum|digest|version|name|[_-]id)|id|uuid|etag",
    r"none|null|true|false|secret|changeme|x{4,}|os|env|self|config|your.*",
)
_SHAPE_REGEX = re.compile(
    "|".join(f"({pattern})" for pattern in _SHAPE_PATTERNS).encode(), re.DOTALL
)
_CUE_REGEX = re.compile("|".join(f"({pattern})" for pattern in _CUE_PATTERNS).encode())
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 32)
_CHARACTER_RUNS = re.compile(rb"[a-z]+|[A-Z]+|[0-9]+|.")

PROSE, SETTINGS, CODE = range(3)
_FILE_TYPE_BY_EXTENSION = {
    **dict.fromkeys(("txt", "md", "rst", "html"), PROSE),
    **dict.fromkeys(
        ("env", "ini", "cfg", "conf", "json", "yaml", "yml", "toml", "pem"), SETTINGS
    ),
    **dict.fromkeys(
        ("py", "js", "ts", "java", "go", "rb", "php", "c", "cpp", "rs", "sh"), CODE
    ),
}

# Feature ids per template and values per code. Code 0 marks padding.
_TEMPLATE_SIZE, _CODES = 4096, 64
_CONTEXT_WINDOW = 4
FEATURE_COUNT = 16 * _TEMPLATE_SIZE


def make_token_featurizer() -> WordCache:
    return WordCache(lambda tokens: map(_featurize_token, tokens))


def _featurize_token(token: bytes) -> bytes:
    """Return three codes: shape, length bin with a character-mixing flag, and cue or punctuation."""
    is_highly_mixed = 3 * len(_CHARACTER_RUNS.findall(token)) > len(token)
    length_code = 1 + 2 * bisect_right(_LENGTH_BINS, len(token)) + is_highly_mixed
    if token in _PUNCTUATION:
        cue_code = 2 + len(_CUE_PATTERNS) + _PUNCTUATION.index(token)
    else:
        cue_code = 1 + (
            cue_match.lastindex
            if (cue_match := _CUE_REGEX.fullmatch(token.lower()))
            else 0
        )
    return bytes([_SHAPE_REGEX.fullmatch(token).lastindex, length_code, cue_code])


class TokenSequence:
    """Tokens from a batch of texts, concatenated into one sequence with padding around each text.

    ``places`` holds each token's position in the padded sequence, ``text`` the index of its source
    text, and ``starts`` and ``ends`` its byte offsets within that text.
    """

    def __init__(
        self, texts: pa.Array, paths: Sequence[str | None], featurizer: WordCache
    ):
        data, offsets = buffers(texts)
        tokens = tokenize(texts, _IN_WORDS, _ALONE)
        self.text = parent_indices(tokens.text_bounds)
        self.text_bounds = tokens.text_bounds
        self.starts, self.ends = (
            tokens.starts - offsets[self.text],
            tokens.ends - offsets[self.text],
        )
        self.places = np.arange(len(self.text)) + _CONTEXT_WINDOW * (self.text + 1)

        shapes, length_codes, cues = (
            buffers(featurizer(tokens.values))[0].reshape(-1, 3).T
        )
        gaps = np.where(
            tokens.starts == np.roll(tokens.ends, 1), np.uint8(1), np.uint8(2)
        )
        gaps[(self.starts == 0) | (data[tokens.starts - 1] == ord("\n"))] = 3
        file_types = _infer_file_types(paths, cues, tokens.text_bounds)[self.text]
        self._codes = np.zeros(
            (5, len(self.text) + _CONTEXT_WINDOW * (len(texts) + 1)), np.uint8
        )
        for row, codes in zip(
            self._codes, (shapes, length_codes, cues, gaps, file_types)
        ):
            row[self.places] = codes
        self.is_token = self._codes[0] > 0

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature template, holding the feature id at each position."""
        shape, length_code, cue, gap, file_type = self._codes.astype(np.uint16)

        def at_offset(codes: np.ndarray, offset: int) -> np.ndarray:
            return np.roll(codes, -offset)

        templates = (
            (shape, length_code),
            (cue, gap),
            (shape, 4 * gap + at_offset(gap, 1)),
            (at_offset(shape, -1), at_offset(length_code, -1)),
            (at_offset(shape, 1), at_offset(length_code, 1)),
            (at_offset(cue, -1), gap),
            (at_offset(cue, 1), at_offset(gap, 1)),
            (at_offset(cue, -1), at_offset(cue, 1)),
            (at_offset(cue, -2), at_offset(cue, -1)),
            (at_offset(cue, -3), at_offset(cue, -2)),
            (at_offset(cue, -4), at_offset(cue, -2)),
            (at_offset(cue, -1), shape),
            (file_type, shape),
            (file_type, length_code),
        )
        for template_index, (first, second) in enumerate(templates):
            yield first * _CODES + second + template_index * _TEMPLATE_SIZE


def _infer_file_types(
    paths: Sequence[str | None], cues: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Infer each file's type from its extension, falling back to its density of syntax tokens."""
    is_syntax = byte_set(
        _featurize_token(bytes([char]))[2] for char in b"=:;{}[]"
    ).take(cues)
    syntax_counts = np.diff(lengths_to_offsets(is_syntax)[offsets])
    fallback_types = np.where(20 * syntax_counts > np.diff(offsets) + 20, CODE, PROSE)
    extensions = ((path or "").rpartition(".")[2].lower() for path in paths)
    return np.fromiter(
        map(_FILE_TYPE_BY_EXTENSION.get, extensions, fallback_types), np.uint8
    )
