"""Vectors of floating-point numbers as exact integers, for results that don't depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A component ``x`` becomes ``floor(SCALE * x)``.
SCALE = 1024


def integer_matrix(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors of a list column, one per row, and which rows hold a usable one.

    A null, a null component or one that isn't finite makes a row unusable, as
    does another length than ``width``.  Without ``width`` shorter vectors are
    filled up with zeros.  Unusable rows are left out of the matrix.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(values * SCALE)
    usable = lengths >= 0 if width is None else lengths == width
    sizes = np.maximum(lengths, 0)
    row = np.repeat(np.arange(len(lengths)), sizes)
    usable[row[~np.isfinite(scaled)]] = False
    if not usable.any():
        return np.zeros((0, width or 0), np.int64), usable
    kept = usable[row]
    scaled, row = scaled[kept], row[kept]
    if scaled.size and np.abs(scaled).max() >= 2 ** 27:
        raise OverflowError(f"vector components beyond {2 ** 27 // SCALE} can't be squared and summed in 64 bits")
    place = np.arange(len(kept))[kept] - (np.cumsum(sizes) - sizes)[row]
    matrix = np.zeros((int(usable.sum()), int(lengths[usable].max()) if width is None else width), np.int64)
    matrix[(np.cumsum(usable) - 1)[row], place] = scaled
    return matrix, usable
