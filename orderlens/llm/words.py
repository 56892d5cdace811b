"""Vectorised hashing of words and word shingles over many UTF-8 texts at once."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (two multiply and xor-shift rounds)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CODES = mix64(np.frombuffer(_LOWER, dtype=np.uint8).astype(U64) + U64(0x1234567))
_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, _SLICE + 4096), base, dtype=U64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=U64)
    return _powers["up"], _powers["down"]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Words are the runs of bytes other than blanks (0x20, 0x09 to 0x0D), with
    A-Z in lower case. Returns the hashes of all words in order, and for text
    ``i`` the range ``bounds[i]:bounds[i + 1]`` of its words. A word's hash is
    a difference of two prefix sums, so the cost doesn't depend on the number
    of words. Work goes in slices of about 1 MB that end at a blank, so a very
    long text needs little more memory than a short one.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths)])
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data) and not _BLANK[data[end - 1]]:
            step = data[end:end + 65536]
            found = np.flatnonzero(_BLANK[step])
            end += int(found[0]) + 1 if len(found) else len(step)
        part = data[at:end]
        up, down = _power_tables(len(part) + 1)
        sums = np.empty(len(part) + 1, dtype=U64)
        sums[0] = 0
        np.cumsum(_CODES[part] * up[:len(part)], out=sums[1:])
        edge = np.empty(len(part) + 1, dtype=bool)
        blank = _BLANK[part]
        edge[0], edge[-1] = not blank[0], False
        np.not_equal(blank[1:], blank[:-1], out=edge[1:-1])
        edges = np.flatnonzero(edge)
        first, last = edges[0::2], edges[1::2]
        hashes.append(mix64((sums[last] - sums[first]) * down[first]))
        begins.append(first + at)
        at = end
    starts = np.concatenate(begins) if begins else np.zeros(0, dtype=np.int64)
    bounds = np.searchsorted(starts, text_starts)
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=U64)), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of every text, in order, repeats included.

    A text with fewer words than ``size`` has one shingle, its whole word
    sequence; a text without words has none. Returns hashes and ranges as
    ``word_hashes`` does.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][owner] - np.arange(len(words))
    total = np.zeros(len(words), dtype=U64)
    for j in range(size):
        part = words[j:] * U64(pow(_BASE, 3 * j + 1, 1 << 64))
        inside = left[:len(part)] > j
        total[:len(part)] += np.where(inside, part, U64(0))
    keep = left >= size
    short = bounds[:-1][(counts > 0) & (counts < size)]
    keep[short] = True
    total += np.minimum(left, size).astype(U64)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix64(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def byte_chunks(texts: list[bytes], limit: int = 1 << 22):
    """Yield (start, end) ranges of texts of about ``limit`` bytes each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
