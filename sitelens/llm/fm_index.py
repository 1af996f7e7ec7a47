"""Per-shard FM-index (Ferragina and Manzini, 2000) with search vectorized across query texts."""

import numpy as np

from sitelens.llm.suffixes import suffix_array


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, supporting rank queries.

    All nodes in a level share one bit vector, as in the wavelet matrix of Claude and Navarro
    (2012). Each 64-bit block stores 32 data bits and the number of set bits preceding them.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = symbols & (1 << bit) != 0
            packed = np.packbits(is_set, bitorder="little")
            words = np.pad(packed, (0, 4 - len(packed) % 4)).view("<u4")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    bit,
                    (np.cumsum(popcounts) - popcounts) << 32 | words,
                    len(symbols) - popcounts.sum(),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its rank (occurrences before the given position)."""
        for bit, blocks, num_zeros in self._levels:
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(
                (block & (1 << (positions & 31)) - 1).view(np.uint64)
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (num_zeros + rank1 - rank0)
        return positions


class _RangeMinimum:
    """A segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def is_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``low:high`` contains a value below its limit."""
        result = np.zeros(len(low), bool)
        query_ids = np.flatnonzero(low < high)
        low, high = low[query_ids], high[query_ids]
        for values in self._levels:
            result[query_ids] = found = (
                np.minimum(values[low], values[high - 1]) < limits[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
            pending = np.flatnonzero(~found & (low < high))
            if not len(pending):
                break
            query_ids = query_ids[pending]
            low = low[pending]
            high = high[pending]
        return result


def _lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, with -1 at both ends."""
    lengths = np.zeros(len(suffixes) + 1, np.int32)
    lengths[[0, -1]] = -1
    positions = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    while len(positions):
        symbols = text[left]
        matches = np.flatnonzero((symbols == text[right]) & (symbols != 0))
        positions = positions[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lengths[positions] += 1
    return lengths.astype(np.min_scalar_type(-1 - int(lengths.max())))


class FMIndex:
    """An FM-index over texts encoded as positive symbols, each with an owner ID.

    Stores the Burrows-Wheeler transform, the suffix tree topology (to shorten matches that cannot be
    extended) and the rank of each suffix's owner. The text and suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffixes = suffix_array(np.where(text > 0, text, -np.arange(len(text))))
        self._transform = WaveletTree(text[suffixes - 1])
        counts = np.bincount(text)
        leaf_offsets = self._transform.descend(
            np.arange(len(counts)), np.zeros_like(counts)
        )
        self._shifts = np.cumsum(counts) - counts - leaf_offsets
        self._size = len(text)

        self._owners, ranks = np.unique(owners, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(owners)))
        self._owner_ranks = _RangeMinimum(
            np.repeat(ranks, np.diff(offsets) + 1)[suffixes]
        )

        self._depths = _lcp_array(text, suffixes)
        self._nodes = np.zeros((2, len(text) + 1), np.int32)
        for depth in range(int(self._depths.max()) + 1):
            positions = np.flatnonzero(self._depths == depth)
            bounds = np.flatnonzero(self._depths < depth)
            upper_indices = np.searchsorted(bounds, positions)
            self._nodes[:, positions] = bounds[upper_indices - 1], bounds[upper_indices]

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's parent: its longest prefix with more occurrences."""
        low, high = intervals
        deeper_bounds = np.where(self._depths[low] >= self._depths[high], low, high)
        return self._nodes[:, deeper_bounds], self._depths[deeper_bounds]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each position, among texts with a smaller owner ID.

        Query texts must use the index's alphabet and are scanned right to left as a batch. Each backward
        search step prepends one symbol to the match. If no text with a smaller owner ID contains the
        result, the match is truncated from the right (Ohlebusch, Gog and Kügel, 2010).
        """
        result = np.zeros(len(symbols), np.int64)
        limits = np.searchsorted(self._owners, owners)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(owners), axis=1)
        lengths = np.zeros(len(owners), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            limits = limits[active]
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            prev_intervals = intervals.take(active, axis=1)
            current_symbols = symbols[positions].astype(np.int64)
            intervals = (
                self._transform.descend(current_symbols, prev_intervals)
                + self._shifts[current_symbols]
            )
            can_extend = self._owner_ranks.is_below(*intervals, limits)
            must_shorten = ~can_extend & (lengths > 0)
            intervals[:, ~can_extend] = [[0], [self._size]]
            intervals[:, must_shorten], lengths[must_shorten] = self._parents(
                prev_intervals[:, must_shorten]
            )
            lengths += can_extend
            result[positions] = lengths
            positions -= ~must_shorten
        return result
