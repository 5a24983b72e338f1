"""Word and word-shingle hashes of many texts at once, with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters of the
lower-cased text; everything else separates words. Hashes are 64 bits wide
and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, equal for equal spans wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(texts: list[str | None], lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """The texts, lower-cased if asked, as UTF-8, about a megabyte at a time, with each slice's first position."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        held.append((text.lower() if lower else text).encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (with the end)."""
    data = np.frombuffer(b"\0".join(encoded) + b"\0", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(data, starts, ends)
    text_ends = np.cumsum([len(x) + 1 for x in encoded])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text; a shorter text is one shingle."""
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        total = total * _BASE + np.where(at + k < last, padded[k : k + len(hashes)], np.uint64(0))
    kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    keep = at - np.repeat(bounds[:-1], counts) < np.repeat(kept, counts)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(kept)])
