"""Sort keys for vectors, based on random projections and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRID_BITS = 8
# Grid width in standard deviations, centred on the mean and shifted by up to one deviation.
_GRID_SPAN = 8.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as big-endian bytes.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = np.array(cells.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint16)[:, None, None]
    gray_code = (
        (axes >> levels & 1).astype(np.uint8).reshape(bits * len(axes), len(cells))
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert ordering of points, defined by a shifted projection into the unit cube."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, dimensions: int, rng: np.random.Generator
    ) -> HilbertCurve:
        """Fit a random curve with axes biased towards high-variance directions of ``sample``."""
        mean = sample.mean(axis=0)
        centred = sample - mean
        axes = np.linalg.qr(centred.T @ rng.normal(size=(len(sample), dimensions))).Q
        projection = axes / (_GRID_SPAN * ((centred @ axes).std(axis=0).max() or 1.0))
        offsets = rng.uniform(-1, 1, axes.shape[1]) / _GRID_SPAN
        return cls(projection, 0.5 + offsets - mean @ projection)

    def keys(self, points: np.ndarray) -> list[bytes]:
        """Return binary sort keys that order the points along the curve."""
        grid_size = 1 << GRID_BITS
        cells = ((points @ self.projection + self.shift) * grid_size).clip(
            0, grid_size - 1
        )
        return [key.tobytes() for key in hilbert_keys(cells, GRID_BITS)]
