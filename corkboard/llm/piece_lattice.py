"""Optimal segmentation of a string into subword pieces in a single left-to-right pass.

An Aho-Corasick automaton finds the pieces ending at each position, and each match updates the best
score at that position (Viterbi).

A unigram model scores a path as the sum of its piece scores. BPE scores are merge priorities, so
summing them is meaningless. BPE paths are scored by their transitions instead: a sequence of pieces
is a valid BPE encoding if and only if every adjacent pair is, so exactly one path is allowed
("Formalizing BPE tokenization", Berglund and van der Merwe, 2023).
"""

from collections import deque
from collections.abc import Iterable, Mapping
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

# SentencePiece's penalty for an unknown character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0


class PieceAutomaton:
    """Aho-Corasick automaton: a piece trie with failure and output links. State 0 is the root."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.children[state].setdefault(char, len(self.children))
                if state == len(self.children):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece

        # Failure links point to the longest proper suffix in the trie, and output links to the
        # longest one that is a complete piece.
        self.failure = [0] * len(self.children)
        self.output = [0] * len(self.children)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                suffix = self.failure[state] = self.step(self.failure[parent], char)
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)


class MergeOrder:
    """Checks whether two pieces can be adjacent in a BPE encoding."""

    def __init__(self, priorities: Mapping[str, float]):
        self._priorities = priorities
        self._history = cache(self._replay)

    def _replay(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next priority) for each merge step of a piece.

        Returns an empty list if the merges cannot produce the piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(a + b, -inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                return []
            steps.append((symbols[0], symbols[-1], max_priority))
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, -inf)]

    def may_follow(self, left: str, right: str) -> bool:
        """Check that both pieces form with no merge across the boundary. ``left`` may be empty."""
        right_steps = self._history(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, suffix, left_priority), (prefix, _, right_priority) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_priority = self._priorities.get(suffix + prefix, -inf)
            # Priority ties go to the leftmost merge.
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return True
            if left_priority >= right_priority:
                i += 1
            else:
                j += 1


class Segmenter:
    """Segments strings with a unigram model, or with a BPE model if ``merges`` is set."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._automaton = PieceAutomaton(scores)
        self._scores = dict.fromkeys(scores, 0.0) if merges else scores
        self._unknown = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(1 << 16)(MergeOrder(scores).may_follow) if merges else None
        )
        # Cached lattice of the previous text: (best score, last piece, state) per position.
        self._text, self._columns = "", [(0.0, "", 0)]

    def segment(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own token.

        The lattice is reused for the prefix shared with the previous text, so sorted input is
        fastest.
        """
        step = self._automaton.step
        pieces = self._automaton.piece
        output = self._automaton.output
        scores = self._scores
        may_follow = self._may_follow
        lattice = self._columns
        prefix_length = 0
        for old_char, new_char in zip(self._text, text):
            if old_char != new_char:
                break
            prefix_length += 1
        self._text = text
        del lattice[prefix_length + 1 :]

        state = lattice[-1][2]
        for char in text[prefix_length:]:
            state = step(state, char)
            best_score = -inf if char in scores else lattice[-1][0] + self._unknown
            best_piece = ""
            match = state if pieces[state] else output[state]
            while match:
                piece = pieces[match]
                score, prev_piece, _ = lattice[-len(piece)]
                score += scores[piece]
                if score > best_score and (
                    not may_follow or may_follow(prev_piece, piece)
                ):
                    best_score, best_piece = score, piece
                    if may_follow:
                        break
                match = output[match]
            lattice.append((best_score, best_piece, state))

        tokens, end = [], len(text)
        while end:
            tokens.append(lattice[end][1] or text[end - 1])
            end -= len(tokens[-1])
        return tokens[::-1]
