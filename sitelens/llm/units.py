"""Flattened byte-level and word-level views of a text column."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitelens.llm import arrays

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Bytes:
    """Flattened bytes of a non-null text column. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.unpack(texts, np.uint8)

    def hashes(self, start: int, end: int) -> np.ndarray:
        """Return each byte in the range as a 64-bit integer."""
        return self.data[start:end].astype(np.uint64)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte ranges as binary values."""
        data = self.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array([data[start:end] for start, end in spans], pa.binary())


class Words:
    """Flattened words of a non-null text column. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string(), safe=False))
        # Replace empty strings with null, since splitting one would produce a single empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.words = word_lists.flatten()
        self.offsets = np.asarray(word_lists.offsets, np.int64)

    def hashes(self, start: int, end: int) -> np.ndarray:
        """Return a 64-bit hash of each word in the range, computed in eight-byte chunks."""
        data, offsets = arrays.unpack(self.words[start:end], np.uint8)
        chunk_counts = (np.diff(offsets) + 7) >> 3
        chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * arrays.concat_ranges(
            0, chunk_counts
        )
        remaining_bytes = (np.repeat(offsets[1:], chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunks = arrays.sliding_uint64(data)[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        chunk_hashes = arrays.mix64(chunks + remaining_bytes * arrays.GOLDEN_GAMMA)
        return np.add.reduceat(
            chunk_hashes, arrays.lengths_to_offsets(chunk_counts)[:-1]
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range as a space-separated binary value."""
        words = self.words.take(arrays.concat_ranges(starts, ends - starts))
        word_lists = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(ends - starts), words
        )
        return pc.binary_join(word_lists, " ").cast(pa.binary())


class RollingHash:
    """Polynomial rolling hash over ranges of a sequence of up to ``capacity`` symbols."""

    def __init__(self, capacity: int):
        inverse = np.uint64(pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64))
        self._powers = (
            np.cumprod(np.full(capacity, arrays.GOLDEN_GAMMA)) * arrays.GOLDEN_GAMMA
        )
        self._inverses = np.cumprod(np.full(capacity + 1, inverse))

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent hash of each ``symbols[start:end]``."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[
            : len(prefix_sums)
        ][starts]
