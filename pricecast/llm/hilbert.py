"""Positions along a Hilbert curve through a grid of many dimensions: neighbours on the curve are neighbours in the grid."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """For each row of grid coordinates, each of ``bits`` bits, a key that sorts as bytes in the order of the curve."""
    x = cells.astype(np.uint32).T.copy()
    planes = [np.uint32(1 << k) for k in reversed(range(bits))]
    for plane in planes[:-1]:
        below = plane - np.uint32(1)
        for row in x:
            # Where the bit is set, the first axis is mirrored below it; elsewhere the two axes change places.
            far = (row & plane) != 0
            swap = np.where(far, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(far, below, swap)
            row ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for plane in planes[:-1]:
        turn ^= np.where(x[-1] & plane, plane - np.uint32(1), 0).astype(np.uint32)
    x ^= turn
    spread = np.stack([(x & plane) != 0 for plane in planes])
    return [key.tobytes() for key in np.packbits(spread.reshape(-1, x.shape[1]).T, axis=1)]
