"""Sparse TF-IDF cosine similarity between text passages and license templates.

A license notice can appear anywhere in a text and would be diluted in a whole-document vector.
Each sentence is therefore scored separately, as is each paragraph of license-like lines, both alone
and combined with the next few paragraphs.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corkboard.llm.batches import (
    lengths_to_offsets,
    buffers,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from corkboard.llm.words import Tokens, ascii_lower, byte_set, tokenize

_TERM_BYTES = byte_set(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
# A single rare term can dominate a short template's score, and "mit" is also a German word.
_MIN_SHARED_TERMS = 3
_MAX_PASSAGE_PARAGRAPHS = 4
_TERM_BATCH_SIZE = 1 << 15


class LicenseMatcher:
    """Match passages to license templates, weighting terms by sqrt(count) * IDF across licenses.

    Out-of-vocabulary terms get the IDF of a term found in a single license. A passage must share
    at least three terms with a template, or all of the template's terms if it has fewer.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        self.licenses = [name for name, _ in templates]
        self._threshold = threshold
        tokens = _extract_terms(pa.array([text for _, text in templates]))
        encoded = tokens.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        # The last row represents all out-of-vocabulary terms.
        counts = np.zeros((len(self._vocabulary) + 1, len(templates)))
        np.add.at(
            counts, (encoded.indices.to_numpy(), parent_indices(tokens.text_bounds)), 1
        )
        names, license_idx = np.unique(self.licenses, return_inverse=True)
        doc_freq = np.count_nonzero(counts @ np.eye(len(names))[license_idx], axis=1)
        self._idf = 1 + np.log(len(names) / np.maximum(doc_freq, 1))
        vectors = np.sqrt(counts) * self._idf[:, None]
        self._lengths = np.linalg.norm(vectors, axis=0)
        self._templates = vectors / self._lengths
        self._greatest_weight = self._templates.max(axis=1)
        self._least_shared = np.minimum(
            np.count_nonzero(counts, axis=0), _MIN_SHARED_TERMS
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, str, float, float]]:
        """Yield (text index, license, cosine, evidence) for each passage that matches a template.

        The evidence score is the template's vector norm times the fourth power of the cosine.
        """
        tokens = _extract_terms(texts)
        oov_id = len(self._vocabulary)
        term_ids = (
            pc.index_in(tokens.values, self._vocabulary).fill_null(oov_id).to_numpy()
        )
        starts, stops = _find_passage_spans(
            buffers(texts)[0], tokens, term_ids != oov_id
        )

        def sum_per_passage(term_weights: np.ndarray) -> np.ndarray:
            prefix_sums = np.concatenate([[0], np.cumsum(term_weights.take(term_ids))])
            return prefix_sums[stops] - prefix_sums[starts]

        # Prune most passages using two upper bounds on the cosine, computed from prefix sums.
        norms = np.sqrt(sum_per_passage(self._idf**2))
        in_vocab_norms = np.sqrt(
            sum_per_passage(self._idf**2 * (self._greatest_weight > 0))
        )
        product_bound = sum_per_passage(self._idf * self._greatest_weight)
        is_candidate = (
            np.minimum(in_vocab_norms, product_bound) >= self._threshold * norms - 1e-3
        )
        starts, sizes = starts[is_candidate], (stops - starts)[is_candidate]
        text_idx = np.searchsorted(tokens.text_bounds, starts, side="right") - 1

        chunk_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // _TERM_BATCH_SIZE)
        for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
            passage_terms = term_ids[concat_ranges(starts[chunk], sizes[chunk])]
            cosines = self._cosines(passage_terms, lengths_to_offsets(sizes[chunk]))
            for passage_idx in np.flatnonzero(cosines.max(axis=1) >= self._threshold):
                best_idx = cosines[passage_idx].argmax()
                cosine = float(cosines[passage_idx, best_idx])
                evidence = cosine**4 * self._lengths[best_idx]
                yield int(text_idx[chunk][passage_idx]), self.licenses[
                    best_idx
                ], cosine, evidence

    def _cosines(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the passage-by-template cosine matrix, multiplying only the terms that occur."""
        entries, counts = np.unique(
            parent_indices(offsets) * len(self._idf) + term_ids, return_counts=True
        )
        passage_idx, term_idx = np.divmod(entries, len(self._idf))
        weights = np.sqrt(counts) * self._idf[term_idx]
        starts = run_offsets(passage_idx)[:-1]
        template_weights = self._templates[term_idx]
        dot_products = np.add.reduceat(template_weights * weights[:, None], starts)
        dot_products[
            np.add.reduceat(template_weights > 0, starts) < self._least_shared
        ] = 0
        return (
            dot_products / np.sqrt(np.add.reduceat(weights**2, starts))[:, None]
        ).round(9)


def _extract_terms(texts: pa.Array) -> Tokens:
    return tokenize(ascii_lower(texts), _TERM_BYTES)


def _find_passage_spans(
    data: np.ndarray, tokens: Tokens, in_vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) token index of each passage."""

    def count_separators(positions: np.ndarray) -> np.ndarray:
        """Count the byte positions in the gap before each token. A text boundary counts as two."""
        counts = np.bincount(
            np.searchsorted(tokens.starts, positions), minlength=len(in_vocab) + 1
        )
        counts[tokens.text_bounds] = 2
        return counts

    newlines = count_separators(np.flatnonzero(data == ord("\n")))
    periods = count_separators(
        np.flatnonzero((data[:-1] == ord(".")) & (data[1:] == ord(" ")))
    )
    sentences = np.flatnonzero(newlines + periods)
    lines = np.flatnonzero(newlines)
    starts, stops = [sentences[:-1]], [sentences[1:]]

    # A paragraph is a run of lines made up mostly of license terms, with no blank line in between.
    is_relevant = 2 * np.diff(lengths_to_offsets(in_vocab)[lines]) > np.diff(lines)
    continues = np.zeros(len(lines), bool)
    continues[1:-1] = is_relevant[1:] & is_relevant[:-1] & (newlines[lines[1:-1]] == 1)
    para_starts = lines[:-1][is_relevant & ~continues[:-1]]
    para_stops = lines[1:][is_relevant & ~continues[1:]]
    text_idx = np.searchsorted(tokens.text_bounds, para_starts, side="right")
    for lookahead in range(min(_MAX_PASSAGE_PARAGRAPHS, len(para_starts))):
        n_spans = len(para_starts) - lookahead
        same_text = text_idx[:n_spans] == text_idx[lookahead:]
        starts.append(para_starts[:n_spans][same_text])
        stops.append(para_stops[lookahead:][same_text])
    return np.concatenate(starts), np.concatenate(stops)
