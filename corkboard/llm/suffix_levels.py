"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980)."""

import numpy as np

from corkboard.llm.batches import run_start_mask


class SuffixLevels:
    """Finds, for each added suffix, the earliest suffix with the same ``depth``-byte prefix.

    Suffixes are positions in ``data``. They are sorted and deduplicated by that prefix only, keeping
    the earliest position. Level sizes decrease by powers of two, so there are O(log n) levels and
    each suffix is merged O(log n) times.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._prefixes = np.ndarray(
            len(data) - depth + 1, f"S{depth}", data, strides=(1,)
        )
        self.levels: list[np.ndarray] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of ascending positions, which must all follow those of earlier batches.

        Returns the earliest match for each position, or the position itself if its prefix is new.
        """
        order, is_first = self._sort(positions)
        suffix_array = positions[order[is_first]]
        earliest = suffix_array.copy()
        for level in self.levels:
            # In the merged order, a match directly follows its counterpart from the level.
            merged_order, is_run_start = self._sort(
                np.concatenate([level, suffix_array])
            )
            matches = np.flatnonzero(~is_run_start)
            earliest[merged_order[matches] - len(level)] = level[
                merged_order[matches - 1]
            ]
        self._push(suffix_array[earliest == suffix_array])
        match_positions = np.empty_like(positions)
        match_positions[order] = earliest[np.cumsum(is_first) - 1]
        return match_positions

    def _push(self, level: np.ndarray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            combined = np.concatenate([self.levels.pop(), level])
            level = combined[np.argsort(self._prefixes[combined], kind="stable")]
        if len(level):
            self.levels.append(level)

    def _sort(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes' sort order and a mask of where each run of equal prefixes starts.

        NumPy's stable sort detects sorted runs, so two concatenated suffix arrays merge in linear time.
        """
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        return order, run_start_mask(prefixes.take(order))
