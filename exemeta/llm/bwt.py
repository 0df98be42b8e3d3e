"""Repeated strings of one length, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

#: Ends every text; the byte never occurs in UTF-8.
BREAK = 0xFF


def _rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations of a text in order of their first ``depth`` bytes or more, and their first 8 bytes."""
    n = len(text)
    around = np.concatenate([text, np.resize(text, 7)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for k in range(8):
        first = (first << np.uint64(8)) | around[k:k + n]
    order = np.argsort(first)
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], np.diff(first[order]) != 0]))
    known = 8
    while known < depth and rank.max() < n - 1:
        pair = rank * n + np.roll(rank, -(known % n))
        order = np.argsort(pair)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) != 0]))
        known *= 2
    return order, first


def same_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the positions of ``text`` so that equal strings of ``length`` bytes are neighbours.

    Returns the positions and a number for each that changes where the string does; the text is
    read as a ring. Common prefixes are derived from the transform alone, shortest first: the rows
    that begin with a string w form an interval, and the bytes before them tell where the rows that
    begin with cw lie, for every byte c. An interval is followed only if its end was not yet known as
    a border, and the search stops at ``length``.
    """
    n = len(text)
    order, first = _rotations(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    last_first = np.empty(n, np.int64)
    last_first[by_byte] = np.arange(n)
    # The next and the previous row preceded by the same byte.
    after, prior = np.full(n, n, np.int64), np.full(n, -1, np.int64)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    after[by_byte[:-1][same]], prior[by_byte[1:][same]] = by_byte[1:][same], by_byte[:-1][same]

    # Prefixes shorter than 8 bytes come from the first 8 bytes of each row.
    keys = first[order]
    apart = keys[1:] ^ keys[:-1]
    border = np.ones(n + 1, bool)
    border[1:-1] = apart != 0
    start = np.flatnonzero(border)
    low, high = start[:-1], start[1:]
    new = np.ones(len(high), bool)
    new[:-1] = apart[high[:-1] - 1] < 256  # exactly seven bytes in common
    low, high = low[new], high[new]
    for _ in range(8, length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        row = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        ends, starts = after[row] >= high[owner], prior[row] < low[owner]
        if (sizes == 1).all():
            next_low = last_first[row]
            next_high = next_low + 1
        else:
            def by_interval(which, owner=owner, row=row):
                return last_first[row[which]][np.argsort(owner[which] * 256 + before[row[which]], kind="stable")]
            next_low, next_high = by_interval(starts), by_interval(ends) + 1
        new = ~border[next_high]
        low, high = next_low[new], next_high[new]
        border[high] = True
    return order, np.cumsum(border[:-1])
