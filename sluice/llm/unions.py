"""Union of linked rows inside one task, on numpy arrays."""

from __future__ import annotations

import numpy as np


def unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of ``left[i]`` and ``right[i]`` for every i, in place.

    ``labels[x]`` is the smallest row of the group of ``x``, before and after.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up
