"""Edit distance of word lists within a band of diagonals, a column of the band in a few operations on integers."""

from __future__ import annotations

from collections.abc import Sequence


def edits_within(a: Sequence, b: Sequence, most: int) -> int | None:
    """The fewest insertions, deletions and replacements that turn ``a`` into ``b``, or None if over ``most``.

    Bit k of an integer stands for row ``column + k - most``. Going down a column, values rise by one where ``up`` has a
    bit and fall by one where ``down`` has one. Values on a diagonal never fall, so the search ends once the last cell's
    diagonal is over ``most``.
    """
    if len(a) < len(b):
        a, b = b, a
    score = len(a) - len(b)
    if score > most:
        return None
    start, end = 0, len(b)
    while start < end and a[start] == b[start]:
        start += 1
    while end > start and a[end + score - 1] == b[end - 1]:
        end -= 1
    a, b = a[start:end + score], b[start:end]
    rows: dict = {}
    for k, word in enumerate(a):
        rows[word] = rows.get(word, 0) | 1 << k
    full = (1 << 2 * most + 1) - 1
    top, target = 1 << 2 * most, 1 << score + most
    up, down = full ^ ((1 << most + 1) - 1), 0
    for column, word in enumerate(b, 1):
        up, down = up >> 1 | top, down >> 1
        same, shift = rows.get(word, 0), column - most - 1
        same = (same >> shift if shift >= 0 else same << -shift) & full
        level = (((same & up) + up) ^ up | same | down) & full
        if not level & target:
            score += 1
            if score > most:
                return None
        right_up = (down | full ^ (up | level)) << 1 | 1
        up, down = ((up & level) << 1 | full ^ (full & (level | right_up))) & full, level & right_up
    return score
