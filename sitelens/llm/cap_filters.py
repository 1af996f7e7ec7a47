"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. A
product code splits the coordinates into blocks and samples codewords for each; every combination of
one codeword per block is a filter. List decoding finds a vector's filters without an exhaustive search.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from sitelens.llm import arrays

# Vectors are projected or padded to about this many dimensions. With fewer, a low-probability cap
# would be too narrow to contain a similar pair; more would only slow down decoding.
_DIMENSIONS = 64
_MAX_CODEWORDS = 512
_FILTERS_PASSED_PER_CODE = 3
_FALSE_POSITIVES_PER_FILTER = 0.05
_TRIAL_PAIRS = 2000


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_threshold(dimensions: int, area_fraction: float) -> float:
    """Return the cosine threshold at which a cap covers ``area_fraction`` of the sphere."""
    angles = np.linspace(0, np.pi, 100_001)
    areas = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(angles[np.searchsorted(areas, area_fraction * areas[-1])])


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes of ``words ** blocks`` filters each, generated from ``seed``."""

    blocks: int
    width: int
    words: int
    threshold: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Tune the filters so that a pair with similarity ``cosine`` collides with probability ``recall``.

        Code size grows with ``num_vectors`` to keep false positives per vector constant. Vectors are
        randomly rotated, so the number of codes estimated from simulated pairs holds for any data.
        """
        num_filters = (
            max(num_vectors, _TRIAL_PAIRS)
            * _FILTERS_PASSED_PER_CODE
            / _FALSE_POSITIVES_PER_FILTER
        )
        num_blocks = max(3, math.ceil(math.log(num_filters, _MAX_CODEWORDS)))
        num_codewords = math.ceil(num_filters ** (1 / num_blocks))
        block_width = math.ceil(_DIMENSIONS / num_blocks)
        threshold = _cap_threshold(
            num_blocks * block_width,
            _FILTERS_PASSED_PER_CODE / num_codewords**num_blocks,
        )
        single_code = cls(num_blocks, block_width, num_codewords, threshold, 1, seed)

        anchors, orthogonal = _l2_normalize(
            np.random.default_rng(seed).normal(
                size=(2, _TRIAL_PAIRS, num_blocks * block_width)
            )
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        collisions = set(zip(*single_code.passed(anchors))) & set(
            zip(*single_code.passed(neighbours))
        )
        num_colliding_pairs = len({pair for pair, _ in collisions})
        # Subtract two standard errors for a conservative estimate.
        collision_probability = (
            num_colliding_pairs - 2 * math.sqrt(num_colliding_pairs)
        ) / _TRIAL_PAIRS
        if collision_probability <= 0:
            raise ValueError(
                f"a cosine of {cosine} is too low for a near-duplicate search"
            )
        return replace(
            single_code,
            codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_probability)),
        )

    def scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return partial inner products with the filters, indexed by block, unit vector and codeword."""
        rng = np.random.default_rng([self.seed, code + 1])
        dimensions = self.blocks * self.width
        vectors = np.pad(vectors, [(0, 0), (0, max(dimensions - vectors.shape[1], 0))])
        # Two rounds of random sign flips and a Hartley transform give a matrix-free O(d log d) rotation.
        for signs in rng.choice([-1.0, 1.0], (2, vectors.shape[1])):
            spectrum = np.fft.fft(vectors * signs, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        vectors = _l2_normalize(vectors[:, :dimensions])
        codewords = _l2_normalize(
            rng.normal(size=(self.blocks, self.words, self.width))
        ) / math.sqrt(self.blocks)
        return vectors.reshape(-1, self.blocks, self.width).swapaxes(
            0, 1
        ) @ codewords.swapaxes(1, 2)

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter index of every match for one code.

        Codewords are chosen block by block. A prefix is pruned as soon as the best codewords of the
        remaining blocks cannot reach the threshold, so every remaining prefix yields a match.
        """
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.threshold
        rows = np.flatnonzero(slack >= 0)
        filter_indices = np.zeros(len(rows), np.int64)
        prefix_slack = slack[rows]
        for score_gaps in max_scores[:, :, None] - scores:
            candidate_rows, codewords = np.nonzero(score_gaps <= slack[:, None])
            counts = np.bincount(candidate_rows, minlength=len(slack))
            parents = arrays.row_indices(counts[rows])
            codewords = codewords[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[rows], counts[rows]
                )
            ]
            prefix_slack = prefix_slack[parents] - score_gaps[rows[parents], codewords]
            parents = parents[prefix_slack >= 0]
            codewords = codewords[prefix_slack >= 0]
            prefix_slack = prefix_slack[prefix_slack >= 0]
            rows = rows[parents]
            filter_indices = filter_indices[parents] * self.words + codewords
        return rows, filter_indices

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter the unit vectors pass, across all codes."""
        matches = [
            self.decode(self.scores(vectors, code)) for code in range(self.codes)
        ]
        filter_ids = [
            filter_indices * self.codes + code
            for code, (_, filter_indices) in enumerate(matches)
        ]
        return np.concatenate([rows for rows, _ in matches]), np.concatenate(filter_ids)
