"""Simple-8b: integers packed into 64-bit words, several per word.

The top four bits of a word select how many values it holds and how wide they
are.  Selector 0 marks an escape: the word's payload is an index into a side
list of full 64-bit values, for ids too wide for any other selector.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = (1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack values, each word taking as many as fit; returns words and escaped values."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    position = np.arange(n)
    selector = np.zeros(n, np.uint8)
    largest = int(values.max())
    for choice in range(len(COUNTS) - 1, 0, -1):
        # Whether the next COUNTS[choice] values are narrow enough; past the end, all are.
        fits = np.ones(n + COUNTS[1], bool)
        if largest >> WIDTHS[choice]:
            np.less(values, np.uint64(1 << WIDTHS[choice]), out=fits[:n])
            if not fits[:n].any():
                break
            seen = 1
            while seen < COUNTS[choice]:
                shift = min(seen, COUNTS[choice] - seen)
                fits[:-shift] &= fits[shift:].copy()
                seen += shift
        np.putmask(selector, fits[:n], choice)
    step = np.array(COUNTS)[selector]
    following = (position + step).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts)
    chosen = selector[starts]
    padded = np.concatenate([values, np.zeros(COUNTS[1], np.uint64)])
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen):
        rows = np.flatnonzero(chosen == choice)
        if choice == 0:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for slot in range(COUNTS[choice]):
            words[rows] |= padded[starts[rows] + slot] << np.uint64(slot * WIDTHS[choice])
    return words, values[starts[chosen == 0]]


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values that ``pack`` put into the words."""
    chosen = (words >> np.uint64(60)).astype(np.intp)
    ends = np.cumsum(np.array(COUNTS)[chosen])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for choice in np.unique(chosen):
        rows = np.flatnonzero(chosen == choice)
        first = ends[rows] - COUNTS[choice]
        mask = np.uint64((1 << WIDTHS[choice]) - 1)
        if choice == 0:
            out[first] = escapes[(words[rows] & mask).astype(np.intp)]
            continue
        for slot in range(COUNTS[choice]):
            out[first + slot] = words[rows] >> np.uint64(slot * WIDTHS[choice]) & mask
    return out[:n]
