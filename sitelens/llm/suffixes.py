"""Suffix array construction for a single shard."""

from collections.abc import Iterator

import numpy as np

from sitelens.llm import arrays

# A difference cover: every residue modulo PERIOD is the difference of two of these numbers.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLES_PER_BUCKET = 32


class _PartialSort:
    """Incremental multi-key sort in which each additional key is needed only for tied items."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self._begins_run = np.zeros(len(items) + 1, bool)
        self._begins_run[[0, -1]] = True
        self._find_ties(np.arange(len(items)))

    def _find_ties(self, positions: np.ndarray) -> None:
        self._places = positions[
            ~(self._begins_run[positions] & self._begins_run[positions + 1])
        ]
        self._runs = np.cumsum(self._begins_run[self._places]) - 1
        self.tied = self.items[self._places]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of ties by ``keys``, which has one key per item in ``tied``."""
        key_order = np.argsort(keys)
        permutation = key_order[
            np.sort(self._runs[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
        ]
        self.items[self._places], keys = self.tied[permutation], keys[permutation]
        self._begins_run[self._places[1:][keys[1:] != keys[:-1]]] = True
        self._find_ties(self._places)

    def pivots(self) -> np.ndarray:
        """Return a pivot for each item in ``tied``: the middle item of its run."""
        offsets = arrays.run_offsets(self._runs)
        return self.tied[(offsets[:-1] + offsets[1:]) // 2][self._runs]

    def ranks(self) -> np.ndarray:
        """Return the dense rank of each item in ``items``."""
        return np.cumsum(self._begins_run[:-1])


def suffix_array(symbols: np.ndarray, stride: int = 1) -> np.ndarray:
    """Return the indices that sort the sequences ``symbols[i::stride]``, using prefix doubling."""
    size = len(symbols)
    sorter = _PartialSort(np.arange(size))
    sorter.refine(symbols[sorter.tied])
    ranks = np.empty(size, np.int64)
    while len(sorter.tied):
        ranks[sorter.items] = sorter.ranks()
        next_starts = sorter.tied + stride
        sorter.refine(
            np.where(
                next_starts < size, ranks.take(next_starts, mode="clip"), -next_starts
            )
        )
        stride *= 2
    return sorter.items


class BlockwiseSuffixSorter:
    """Space-efficient blockwise suffix sorting (Kärkkäinen, 2007).

    Ranks are precomputed only for the one in seven suffixes that start on the difference cover. For
    any two suffixes, a common shift of under ``PERIOD`` bytes puts both on the cover. Suffixes whose
    first ``PERIOD`` bytes match are therefore ordered by a single rank comparison, regardless of the
    length of their common prefix.
    """

    def __init__(self, data: np.ndarray):
        self._words = arrays.sliding_uint64(data, padding=3 * PERIOD)
        is_covered = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
        self._slots = np.cumsum(is_covered) - 1
        is_shift_covered = is_covered[
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
        ]
        self._shifts = (is_shift_covered[:, None] & is_shift_covered[None, :]).argmax(
            axis=2
        )

        sample = np.add.outer(
            np.arange(0, len(data) + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sorter = self._sort_by_prefix(sample)
        prefix_ranks = np.empty(len(sample), np.int64)
        prefix_ranks[self._sample_index(sorter.items)] = sorter.ranks()
        self._ranks = np.empty(len(sample), np.int32)
        self._ranks[suffix_array(prefix_ranks, stride=len(DIFFERENCE_COVER))] = (
            np.arange(len(sample))
        )

    def _sample_index(self, starts: np.ndarray) -> np.ndarray:
        return starts // PERIOD * len(DIFFERENCE_COVER) + self._slots[starts % PERIOD]

    def _key(self, starts: np.ndarray) -> np.ndarray:
        return self._words[starts].byteswap()

    def _sort_by_prefix(self, starts: np.ndarray) -> _PartialSort:
        sorter = _PartialSort(starts)
        for depth in range(0, PERIOD, 8):
            sorter.refine(self._key(sorter.tied + depth))
        return sorter

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes match, returning -1, 0 or 1 for each."""
        shift = self._shifts[left % PERIOD, right % PERIOD]
        left = self._sample_index(left + shift)
        right = self._sample_index(right + shift)
        return np.sign(self._ranks[left] - self._ranks[right])

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = np.empty(len(left), bool)
        pending = np.arange(len(left))
        for depth in range(0, PERIOD, 8):
            left_keys = self._key(left[pending] + depth)
            right_keys = self._key(right[pending] + depth)
            result[pending] = left_keys < right_keys
            pending = pending[left_keys == right_keys]
        result[pending] = self._compare_tied(left[pending], right[pending]) < 0
        return result

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        sorter = self._sort_by_prefix(starts)
        while len(sorter.tied):
            sorter.refine(self._compare_tied(sorter.tied, sorter.pivots()))
        return sorter.items

    def _bucket_numbers(self, starts: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted splitters that precede it."""
        keys = self._key(starts)
        bounds = self._key(splitters)
        low = np.searchsorted(bounds, keys)
        high = np.searchsorted(bounds, keys, "right")
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_after = self._precedes(splitters[middle], starts[pending])
            low[pending[is_after]] = middle[is_after] + 1
            high[pending[~is_after]] = middle[~is_after]
        return low

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in consecutive buckets of about ``bucket_size`` suffixes.

        Buckets are sorted one at a time. Their boundaries are sampled suffixes rather than prefixes,
        so repetitive text does not cause skew.
        """
        sample_size = min(len(starts), len(starts) // bucket_size * _SAMPLES_PER_BUCKET)
        sample = self._sort(
            np.random.default_rng(0).choice(starts, sample_size, replace=False)
        )
        splitters = sample[_SAMPLES_PER_BUCKET // 2 :: _SAMPLES_PER_BUCKET]
        bucket_ids = np.empty(len(starts), np.min_scalar_type(len(splitters)))
        for i in range(0, len(starts), bucket_size):
            bucket_ids[i : i + bucket_size] = self._bucket_numbers(
                starts[i : i + bucket_size], splitters
            )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(starts[bucket_ids == bucket_id])

    def agreeing(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes match."""
        pair_indices = np.arange(len(left))
        for depth in range(0, length, 8):
            difference = (
                self._words[left[pair_indices] + depth]
                ^ self._words[right[pair_indices] + depth]
            )
            pair_indices = pair_indices[
                difference << 8 * max(depth + 8 - length, 0) == 0
            ]
        return pair_indices
