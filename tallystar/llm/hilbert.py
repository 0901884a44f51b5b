"""Sort keys based on randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

AXES = 16
BITS = 8
# Grid width, in standard deviations of each projection.
_SPAN = 8


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index of each row of uint8 grid coordinates, as big-endian bytes.

    Implements the algorithm from Skilling (2004), "Programming the Hilbert curve".
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class Curves:
    """Hilbert orderings in which vectors with a large inner product tend to be close together.

    An extra coordinate maps all candidates onto a sphere of radius ``longest``, with queries on its
    equator. This reduces maximum inner product search to nearest-neighbour search.
    """

    longest: float
    projections: np.ndarray
    origins: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_curves: int, seed: int
    ) -> "Curves":
        """Centre and scale ``num_curves`` random grids on a sample, then shift each randomly."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, np.zeros(len(sample), bool), max_norm)
        directions = rng.normal(size=(num_curves, max(points.shape[1], AXES), AXES))
        directions = np.linalg.qr(directions)[0][:, : points.shape[1]]
        stddev = np.maximum((points @ directions).std(axis=1, keepdims=True), 1e-9)
        projections = directions / (stddev * _SPAN)
        shifts = rng.uniform(-0.5, 0.5, (num_curves, 1, AXES)) / _SPAN
        centres = (points @ projections).mean(axis=1, keepdims=True)
        return cls(max_norm, projections, centres + shifts - 0.5)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert key bytes, indexed by vector and curve."""
        scaled = (
            _project_to_sphere(vectors, is_query, self.longest) @ self.projections
            - self.origins
        )
        cells = np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint8)
        return np.stack([hilbert_keys(grid) for grid in cells], axis=1)


def _project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    scaled = (
        vectors / np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.nan_to_num(np.column_stack([scaled, extra_coordinate]))
