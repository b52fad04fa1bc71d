"""Arrow list columns as flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column (of numbers without nulls) and the length of each list."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]], np.diff(offsets)
