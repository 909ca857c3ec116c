"""A bidirectional FM-index over delimited words, with search schemes for edit distance one.

The index follows Lam et al. (BIBM 2009) and the search schemes follow Kucherov, Salikhov and Tsur
(CPM 2014). A pattern is represented by two suffix array intervals of equal size, one for the text and
one for its reverse, so it can be extended in either direction. Each step is vectorised across queries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm.batches import lengths_to_offsets

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1


class _Matches(NamedTuple):
    """A batch of partial matches. `search` is the query index and `cursor` the text position to match next.

    `rank` is the interval start in the direction of extension, and `mirror_rank` the start in the opposite direction.
    """

    search: np.ndarray
    cursor: np.ndarray
    rank: np.ndarray
    mirror_rank: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "_Matches":
        return _Matches(*(column[selector] for column in self))

    @staticmethod
    def concat(batches: Sequence["_Matches"]) -> "_Matches":
        return _Matches(*map(np.concatenate, zip(*batches)))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a delimiter-terminated text by prefix doubling. Delimiters sort by position."""
    is_delimiter = text == _DELIMITER
    keys = np.where(
        is_delimiter, np.cumsum(is_delimiter), text + np.count_nonzero(is_delimiter)
    )
    ranks = np.empty(len(text), np.int64)
    prefix_length = 1
    while True:
        order = keys.argsort()
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1
        if ranks[order[-1]] == len(text) - 1:
            return order
        keys = ranks * len(text) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, which grows logarithmically with alphabet size."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        symbols = text[suffix_array - 1]
        # Index of the word that follows each delimiter, in rank order.
        self.words = np.flatnonzero(text == _DELIMITER).searchsorted(
            suffix_array[symbols == _DELIMITER]
        )
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~is_set)).astype(np.int32)))
            symbols = np.append(symbols[~is_set], symbols[is_set])
        self.shifts = lengths_to_offsets(np.bincount(symbols))[:-1]
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.shifts[symbols[run_starts]] -= run_starts

    def extend(
        self, matches: _Matches, symbols: np.ndarray, direction: int
    ) -> _Matches:
        """Extend each match by its symbol. The opposite interval skips occurrences that extend by a smaller symbol."""
        low = matches.rank
        high = matches.rank + matches.size
        smaller_count = 0
        for bit, zero_counts in self.levels:
            is_set = (symbols >> bit & 1).astype(bool)
            zeros_low = zero_counts[low]
            zeros_high = zero_counts[high]
            smaller_count = smaller_count + is_set * (zeros_high - zeros_low)
            low = np.where(is_set, zero_counts[-1] + low - zeros_low, zeros_low)
            high = np.where(is_set, zero_counts[-1] + high - zeros_high, zeros_high)
        ranks = low + self.shifts[symbols]
        return _Matches(
            matches.search,
            matches.cursor + direction,
            ranks,
            matches.mirror_rank + smaller_count,
            high - low,
        )

    def continuations(self, matches: _Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the match index and symbol of every possible one-symbol extension."""
        match_indices, low, high = (
            np.arange(len(matches.rank)),
            matches.rank,
            matches.rank + matches.size,
        )
        symbols = np.zeros(len(match_indices), np.int32)
        for bit, zero_counts in self.levels:
            low, high = (
                np.append(
                    zero_counts[bound], zero_counts[-1] + bound - zero_counts[bound]
                )
                for bound in (low, high)
            )
            non_empty = np.flatnonzero(low < high)
            match_indices = np.tile(match_indices, 2)[non_empty]
            symbols = np.append(symbols, symbols | 1 << bit)[non_empty]
            low, high = low[non_empty], high[non_empty]
        return match_indices, symbols


class WordIndex:
    """A bidirectional FM-index of one or more distinct, non-empty words."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self.text = np.insert(symbols, np.cumsum(self.lengths), _DELIMITER)
        self.sides = {
            _LEFT: _BurrowsWheelerTransform(self.text),
            _RIGHT: _BurrowsWheelerTransform(np.roll(self.text[::-1], -1)),
        }
        self.sides[_RIGHT].words = len(words) - 1 - self.sides[_RIGHT].words

    def near(
        self, words: np.ndarray, edit_start: np.ndarray, edit_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each word index in `words` with the words reachable by substituting or deleting one code point.

        The edit position is in [`edit_start`, `edit_end`), which must lie within one half of the word. In a run of
        identical code points, a deletion is attributed to the last one to avoid duplicate pairs.
        """
        starts = self.starts[words]
        midpoints = self.lengths[words] // 2
        query_indices, matched_words = [], []
        for direction, queries in (
            (_RIGHT, np.flatnonzero(edit_start >= midpoints)),
            (_LEFT, np.flatnonzero(edit_start < midpoints)),
        ):
            start_cursors = starts + midpoints - (direction == _LEFT)
            zeros = np.zeros(len(queries), np.int64)
            half_matches = self._finish(
                _Matches(
                    queries,
                    start_cursors[queries] - direction,
                    zeros,
                    zeros,
                    zeros + len(self.text),
                ),
                -direction,
            )
            reversed_matches = _Matches(
                half_matches.search,
                start_cursors[half_matches.search],
                half_matches.mirror_rank,
                half_matches.rank,
                half_matches.size,
            )
            full_matches = self._finish(
                self._err_once(
                    reversed_matches, direction, starts + edit_start, starts + edit_end
                ),
                direction,
            )
            query_indices.append(full_matches.search)
            matched_words.append(self.sides[direction].words[full_matches.rank])
        return words[np.concatenate(query_indices)], np.concatenate(matched_words)

    def _finish(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches exactly up to and including the delimiter, dropping any that fail."""
        completed = [matches.take(slice(0))]
        while len(matches.search):
            symbols = self.text[matches.cursor]
            matches = self.sides[direction].extend(matches, symbols, direction)
            has_match = matches.size > 0
            is_delimiter = symbols == _DELIMITER
            if is_delimiter.any():
                completed.append(matches.take(has_match & is_delimiter))
            matches = matches.take(has_match & ~is_delimiter)
        return _Matches.concat(completed)

    def _err_once(
        self,
        matches: _Matches,
        direction: int,
        edit_start: np.ndarray,
        edit_end: np.ndarray,
    ) -> _Matches:
        """Match each query word exactly, branching with one substitution or deletion at every allowed position."""
        bwt = self.sides[direction]
        edited_matches = [matches.take(slice(0))]
        # An interval of size one contains only the query word itself.
        while len(
            (
                matches := matches.take(
                    (matches.size > 1) & (self.text[matches.cursor] != _DELIMITER)
                )
            ).search
        ):
            editable = matches.take(
                (edit_start[matches.search] <= matches.cursor)
                & (matches.cursor < edit_end[matches.search])
            )
            match_indices, symbols = bwt.continuations(editable)
            cursors = editable.cursor[match_indices]
            if (
                is_substitution := (symbols != self.text[cursors])
                & (symbols != _DELIMITER)
            ).any():
                edited_matches.append(
                    bwt.extend(
                        editable.take(match_indices[is_substitution]),
                        symbols[is_substitution],
                        direction,
                    )
                )
            if (
                is_deletion := (symbols == self.text[cursors + direction])
                & (self.text[cursors] != self.text[cursors + 1])
            ).any():
                edited_matches.append(
                    editable.take(match_indices[is_deletion])._replace(
                        cursor=cursors[is_deletion] + direction
                    )
                )
            matches = bwt.extend(matches, self.text[matches.cursor], direction)
        return _Matches.concat(edited_matches)
