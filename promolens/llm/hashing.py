"""Vectorised digests of words and of every window of fixed width.

Digests are polynomials modulo 2**64 over random values for the bytes, one
numpy pass per power of two of the width.  Two seeds give 128 bits where equal
digests are taken as equal text.
"""

from __future__ import annotations

import numpy as np

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def byte_values(seed: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return np.random.default_rng(1000 + seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a text's end also ends its last word."""
    letter = np.ones(len(data) + 1, dtype=bool)
    letter[:-1] = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    letter[-1] = False
    start = letter[:-1].copy()
    start[1:] &= ~letter[:-2]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[first] = letter[first]
    end = letter[:-1] & ~letter[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    end[last] = letter[last]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def word_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit digest of each word, worked out for some thousand words at a time."""
    values, digests = byte_values(seed), np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), 1 << 16):
        start, lengths = starts[i:i + (1 << 16)], (ends - starts)[i:i + (1 << 16)]
        powers = np.full(int(lengths.max()), MULTIPLIERS[seed], dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        letters = values[data[place + np.repeat(start, lengths)]] * powers[place]
        digests[i:i + len(start)] = np.add.reduceat(letters, first) + lengths.astype(np.uint64)
    return mixed(digests)


def window_digests(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A digest of ``values[i:i + width]`` for every i with a whole window."""
    if len(values) < width:
        return np.empty(0, dtype=np.uint64)
    total, done, power, span, bits = None, 0, pow(MULTIPLIERS[seed], 1, 1 << 64), values, width
    size = 1
    while bits:
        if bits & 1:
            part = span[done:]
            if total is None:
                total = part
            else:
                total = total[:len(part)] * np.uint64(power) + part[:len(total)]
            done += size
        bits >>= 1
        if bits:
            span = span[:-size] * np.uint64(power) + span[size:]
            size, power = size * 2, pow(power, 2, 1 << 64)
    return total[:len(values) - width + 1]
