"""Hashes of word shingles of whole texts, computed on their UTF-8 bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

SLICE_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)  # an odd number, so its powers have inverses modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, A-Z like a-z; and which bytes part words (space, tab to carriage return)."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    values[65:91] = values[97:123]
    parts = np.zeros(256, bool)
    parts[[32, *range(9, 14)]] = True
    return values, parts


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(2 * SLICE_BYTES, ODD)
    down = np.full(2 * SLICE_BYTES, np.uint64(pow(int(ODD), -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _slice_words(data: np.ndarray) -> np.ndarray:
    values, parts = _bytes()
    if len(data) > 2 * SLICE_BYTES:  # one word longer than a slice: its blocks' sums, hashed in turn
        up, _ = _powers()
        sums = [np.sum(values[x] * up[:len(x)], dtype=np.uint64) for x in np.array_split(data, -(-len(data) // SLICE_BYTES))]
        return mixed(np.array([np.sum(mixed(np.array(sums, np.uint64)) * up[:len(sums)], dtype=np.uint64)]))
    edge = np.flatnonzero(np.diff(parts[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text, in order."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= 2 * SLICE_BYTES:
        return _slice_words(data)
    parts, found, start = _bytes()[1], [], 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data) and not parts[data[end]]:  # to the end of the word
            ahead = np.flatnonzero(parts[data[end:end + SLICE_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(end + SLICE_BYTES, len(data))
        piece = data[start:end]
        if len(piece) > 2 * SLICE_BYTES:
            last = int(np.flatnonzero(np.concatenate([[True], parts[piece]]))[-1])
            found += [_slice_words(piece[:last]), _slice_words(piece[last:])]
        else:
            found.append(_slice_words(piece))
        start = end
    return np.concatenate(found)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter; none without words."""
    w = word_hashes(text)
    if len(w) == 0:
        return w
    n = min(words, len(w))
    up, _ = _powers()
    total = np.full(len(w) - n + 1, np.uint64(n))
    for i in range(n):
        total = total + w[i:len(w) - n + 1 + i] * up[i + 1]
    return np.unique(mixed(total))
