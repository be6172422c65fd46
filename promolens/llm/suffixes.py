"""Two-stage suffix sorting of a byte string, to a bounded depth.

Only suffixes smaller than their successors are compared with each other.
Every other suffix starts with a byte that is larger than what follows, so its
place follows from the place of a later suffix: buckets of first bytes are
filled in ascending order from those already in place.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least.

    ``text`` is an array of uint8; past its end count zero bytes.  Suffixes
    that agree in ``depth`` bytes stand next to each other in any order.
    """
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64)
    change = np.flatnonzero(np.diff(text)) + 1
    run_end = np.append(change, n)[np.searchsorted(change, np.arange(n), "right")]
    after = np.append(text, 0)[run_end]
    small = (text < after) & (run_end < n)  # the suffix at the end is larger than the empty one

    direct = np.flatnonzero(small)
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]

    counts = np.bincount(text, minlength=256)
    starts = np.cumsum(counts) - counts
    induced = np.bincount(text[~small], minlength=256)
    rank = np.full(n + 1, -1, dtype=np.int64)
    firsts = np.searchsorted(text[direct], np.arange(256))
    rank[direct] = starts[text[direct]] + induced[text[direct]] + np.arange(len(direct)) - firsts[text[direct]]

    rest = np.flatnonzero(~small)
    rest = rest[np.argsort(text[rest], kind="stable")]
    end = 0
    for byte in np.flatnonzero(induced):
        bucket = rest[end:end + induced[byte]]
        end += induced[byte]
        # The run of this byte ends in a lower bucket, which is in place; a
        # shorter run meets the smaller byte sooner and comes first.
        run = run_end[bucket] - bucket
        order = np.argsort(run * (n + 1) + rank[run_end[bucket]] + 1, kind="stable")
        rank[bucket[order]] = starts[byte] + np.arange(len(bucket))
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    return suffixes


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix shares with the one before it."""
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    shared = np.zeros(len(suffixes), dtype=np.int64)
    open_ = np.arange(1, len(suffixes))
    for k in range(depth):
        open_ = open_[padded[suffixes[open_] + k] == padded[suffixes[open_ - 1] + k]]
        if not len(open_):
            break
        shared[open_] = k + 1
    return shared
