"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

import numpy as np

from sitelens.llm import arrays

_FEATURE_BATCH_SIZE = 256
# Just under 2**-32, so that a scaled 32-bit integer never rounds up to 1.
_UNIFORM_SCALE = np.float32(2.0**-32 * (1 - 2.0**-22))


class WeightedMinHash:
    """Samples weighted sets with a collision probability equal to their weighted Jaccard similarity."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        self._bands = bands
        random_ints = np.random.default_rng(seed).integers(
            1 << 32, size=(5, bands * rows, 1), dtype=np.uint32
        )
        self._multipliers = random_ints | 1

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sampled ``(feature, step)``. Expects hashed features and positive weights."""
        sample_ids = np.arange(self._multipliers.shape[1])
        min_log_a = np.full(len(sample_ids), np.inf)
        signature = np.zeros(len(sample_ids), np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = features[start : start + _FEATURE_BATCH_SIZE]
            # Derive each feature's five uniform values from its hash so they are consistent across sets.
            uniform = ((batch.astype(np.uint32) | 1) * self._multipliers).astype(
                np.float32
            ) * _UNIFORM_SCALE
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            steps = np.floor(log_weights[start : start + len(batch)] / r + beta)
            log_a = np.log(c) - r * (steps - beta + 1)
            min_indices = log_a.argmin(axis=1)
            samples = arrays.mix64(batch[min_indices]) + steps[
                sample_ids, min_indices
            ].astype(np.int64).view(np.uint64)
            signature = np.where(
                log_a[sample_ids, min_indices] < min_log_a, samples, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_ids, min_indices])
        return signature

    def band_keys(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all their samples in that band match."""
        signature = self.samples(features, weights)
        positional_hashes = arrays.mix64(
            signature + np.arange(len(signature), dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        return positional_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)
