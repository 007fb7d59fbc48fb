"""An FM-index over one shard of passages (Ferragina and Manzini, 2000).

The index stores neither the text nor the suffix array, only the Burrows-Wheeler transform in a
wavelet tree, a one-byte longest common prefix (LCP) length per suffix, and the minimum owner ID of
each maximum-length pattern. Matching statistics follow Ohlebusch, Gog and Kügel (2010),
vectorized across texts.
"""

import numpy as np

from starmart.llm.arrays import mark_run_starts, sorted_unique

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree in the pointerless layout of Claude and Navarro (2012).

    Each level is one bit vector. Levels run from the least to the most significant bit, so the
    leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for shift in range((alphabet - 1).bit_length()):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            packed = np.packbits(padded, bitorder="little").view("<u8")
            ones = np.bitwise_count(packed).astype(np.int64)
            self._levels.append(
                (packed, np.cumsum(ones) - ones, len(bits) - ones.sum())
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for shift, (packed, ones_before, zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                packed[word_idx] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An index for finding patterns of up to ``depth`` symbols in a set of texts.

    Text ``i`` is ``symbols[first[i]:first[i + 1]]`` and belongs to ``owners[i]``. Every symbol must
    be less than ``alphabet``.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        first: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
        depth: int,
    ):
        self.depth = depth
        text = np.insert(symbols + 1, first[1:], 0)
        suffix_array = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._common = _build_lcp_array(text, suffix_array, depth)
        suffix_owners = np.repeat(owners, np.diff(first) + 1)[suffix_array]
        self._earliest = np.minimum.reduceat(
            suffix_owners, self._boundaries(depth)[:-1]
        )

    def _boundaries(self, length: int) -> np.ndarray:
        """Return the rows where the suffixes' first ``length`` symbols change, plus both ends."""
        return np.flatnonzero(self._common < length)

    def matching_statistics(
        self, symbols: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and suffix array row of the longest match starting at each position.

        Uses backward search: each step prepends one symbol to the current match. If the extension
        fails or the match reaches ``depth`` symbols, its last symbol is dropped.
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        starts, cursors = first[:-1], first[1:] - 1
        match_lens = np.zeros_like(cursors)
        intervals = np.stack([match_lens, match_lens + len(self._common) - 1])
        while (active := cursors >= starts).any():
            starts = starts[active]
            cursors = cursors[active]
            match_lens = match_lens[active]
            intervals = intervals.compress(active, axis=1)
            extended = self._transform.sorted_position(symbols[cursors] + 1, intervals)
            has_match = extended[0] < extended[1]
            resolved = has_match | (match_lens == 0)
            intervals = np.where(has_match, extended, intervals)
            match_lens += has_match
            lengths[cursors], rows[cursors] = match_lens, intervals[0]
            cursors -= resolved
            self._shorten(
                intervals,
                match_lens,
                np.flatnonzero(~resolved | (match_lens == self.depth)),
            )
        return lengths, rows

    def _shorten(
        self, intervals: np.ndarray, match_lens: np.ndarray, text_idx: np.ndarray
    ) -> None:
        match_lens[text_idx] -= 1
        for length in sorted_unique(match_lens[text_idx]).tolist():
            selected = text_idx[match_lens[text_idx] == length]
            boundaries = self._boundaries(length)
            end_idx = np.searchsorted(boundaries, intervals[0, selected], side="right")
            intervals[:, selected] = boundaries[end_idx - 1], boundaries[end_idx]

    def earliest_owner(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum owner ID of the matching texts. Only valid for full-depth matches."""
        return self._earliest[np.searchsorted(self._boundaries(self.depth), rows)]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, treating each 0 as a unique text terminator."""
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + np.int64(is_terminator.sum())
    )
    step = 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-step] += ranks[step:]
        suffix_array = np.argsort(keys)
        is_new_key = mark_run_starts(keys[suffix_array])
        if is_new_key.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_key)
        step *= 2


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Build the LCP array of adjacent suffixes, capped at ``depth``, with -1 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(-depth - 1))
    lcp[[0, -1]] = -1
    rows = np.arange(1, len(text))
    for offset in range(depth):
        symbols = text[suffix_array[rows] + offset]
        rows = rows[(symbols == text[suffix_array[rows - 1] + offset]) & (symbols != 0)]
        lcp[rows] += 1
    return lcp
