"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) token tagging."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_LOG_ZERO = -1e4


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF over BIO tags.

    ``weights[feature]`` holds the BEGIN and INSIDE emission scores relative to OUTSIDE, and
    ``transitions[from, to]`` holds the transition scores. OUTSIDE to OUTSIDE scores 0, and every
    sequence starts and ends in OUTSIDE.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        is_token: np.ndarray,
        feature_count: int,
        *,
        epochs: int = 6,
        batch_size: int = 128,
        learning_rate: float = 0.7,
        l2_penalty: float = 0.01,
    ) -> "ChainCrf":
        """Fit the model by maximizing the conditional likelihood with AdaGrad.

        ``tags`` and ``is_token`` have one row per sequence, padded with at least one non-token.
        ``features`` holds one matrix of feature IDs of the same shape per template.
        """
        model = cls(np.zeros((feature_count, 2), np.float32), np.zeros((3, 3)))
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones(param.shape) for param in parameters]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for batch_idx in np.array_split(
                rng.permutation(len(tags)), 1 + len(tags) // batch_size
            ):
                gradients = model._slopes(
                    features[:, batch_idx], tags[batch_idx], is_token[batch_idx]
                )
                for param, gradient, accumulator in zip(
                    parameters, gradients, accumulators
                ):
                    gradient -= l2_penalty * param
                    accumulator += gradient**2
                    param += learning_rate * gradient / np.sqrt(accumulator)
        model.transitions[:] -= model.transitions[OUTSIDE, OUTSIDE]
        return model

    def scores(
        self, features: Iterable[np.ndarray], is_token: np.ndarray
    ) -> np.ndarray:
        """Return BEGIN and INSIDE emission scores per position, forcing non-tokens to OUTSIDE."""
        emissions = np.zeros((*is_token.shape, 2), np.float32)
        for feature_ids in features:
            emissions += self.weights.take(feature_ids, axis=0)
        emissions[~is_token] = _LOG_ZERO
        return emissions

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the most likely tags for a long sequence, like ``viterbi`` but much faster.

        The best path only leaves OUTSIDE for spans that score at least 0. Prefix sums of an upper
        bound prune nearly all positions, and Viterbi decodes the rest.
        """
        max_entry = self.transitions[:, 1:].max(axis=0)
        max_exit = self.transitions[1:, OUTSIDE].max()
        upper_bounds = np.maximum(
            scores[:, 0] + max_entry[0], scores[:, 1] + max_entry[1]
        )
        prefix_sums = np.concatenate([[0], np.cumsum(upper_bounds)])
        best_end = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        is_candidate = (
            best_end - np.minimum.accumulate(prefix_sums[:-1]) + max_exit > -1e-3
        )
        tags = np.zeros(len(scores), np.int8)
        span_bounds = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        for start, stop in span_bounds.reshape(-1, 2).tolist():
            tags[start:stop] = self.viterbi(scores[start:stop])
        return tags

    def viterbi(self, scores: np.ndarray) -> list[int]:
        incoming = self.transitions.T.tolist()
        best_scores, backpointers = [0.0, -np.inf, -np.inf], []
        for begin, inside in [*scores.tolist(), (-np.inf, -np.inf)]:
            candidates = [
                [score + transition for score, transition in zip(best_scores, row)]
                for row in incoming
            ]
            backpointers.append([paths.index(max(paths)) for paths in candidates])
            best_scores = [
                max(paths) + emission
                for paths, emission in zip(candidates, (0.0, begin, inside))
            ]
        tags = [OUTSIDE]
        for previous in backpointers[:0:-1]:
            tags.append(previous[tags[-1]])
        return tags[:0:-1]

    def _slopes(
        self, features: np.ndarray, tags: np.ndarray, is_token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients with the forward-backward algorithm.

        The gradients are the observed minus expected counts of features and transitions.
        """
        scores = self.scores(features, is_token).astype(np.float64)
        exp_emissions = np.exp(np.pad(scores, ((0, 0), (0, 0), (1, 0)))).transpose(
            1, 0, 2
        )
        exp_transitions = np.exp(self.transitions)
        forward = np.zeros((len(exp_emissions) + 1, len(tags), 3))
        forward[0, :, OUTSIDE] = 1
        for pos in range(len(exp_emissions)):
            unnormalized = forward[pos] @ exp_transitions * exp_emissions[pos]
            normalizer = unnormalized.sum(axis=1, keepdims=True)
            forward[pos + 1] = unnormalized / normalizer
            exp_emissions[pos] /= normalizer
        backward = np.ones_like(forward)
        for pos in reversed(range(len(exp_emissions))):
            backward[pos] = (exp_emissions[pos] * backward[pos + 1]) @ exp_transitions.T

        one_hot = np.eye(3)[np.pad(tags, ((0, 0), (1, 0))).T]
        residuals = (one_hot - forward * backward)[1:].transpose(1, 0, 2)[is_token]
        feature_ids = features[:, is_token].ravel()
        weight_gradients = [
            np.bincount(
                feature_ids,
                np.tile(residuals[:, tag], len(features)),
                len(self.weights),
            )
            for tag in (BEGIN, INSIDE)
        ]
        observed = one_hot[:-1].reshape(-1, 3).T @ one_hot[1:].reshape(-1, 3)
        expected = (
            forward[:-1].reshape(-1, 3).T
            @ (exp_emissions * backward[1:]).reshape(-1, 3)
            * exp_transitions
        )
        return np.column_stack(weight_gradients).astype(np.float64), observed - expected
