"""Hashed word shingles of whole texts, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WIDTH = 5
# Words of one document hashed at a time; longer documents go in overlapping slices.
SLICE_WORDS = 100_000
# Bytes hashed at a time, which bounds the working arrays to about 20 MB.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """The words of a text: A-Z in lower case, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_sets(texts: Iterable[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """One sorted array of distinct 64-bit shingle hashes per text.

    A shingle is ``width`` consecutive words; a text with fewer words is one
    shingle, a text without words has none.
    """
    spans, counts, owners = [], [], []
    n = 0
    for n, text in enumerate(texts, 1):
        w = words(text)
        for a in range(0, max(len(w) - width + 1, min(len(w), 1)), SLICE_WORDS):
            part = w[a:a + SLICE_WORDS + width - 1]
            spans.append(b" ".join(part) + b" ")
            counts.append(len(part))
            owners.append(n - 1)
    parts: list[list[np.ndarray]] = [[] for _ in range(n)]
    a = 0
    while a < len(spans):
        b, size = a, 0
        while b < len(spans) and (b == a or size + len(spans[b]) <= CHUNK_BYTES):
            size += len(spans[b])
            b += 1
        for i, hashes in zip(owners[a:b], _hashes(spans[a:b], np.array(counts[a:b]), width)):
            parts[i].append(hashes)
        a = b
    empty = np.empty(0, np.uint64)
    return [np.unique(p[0] if len(p) == 1 else np.concatenate(p)) if p else empty for p in parts]


def _hashes(spans: list[bytes], counts: np.ndarray, width: int) -> list[np.ndarray]:
    # A polynomial hash of any stretch of bytes is a difference of two running sums.
    data = np.frombuffer(b"".join(spans), np.uint8)
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((mix(np.arange(1, 257, dtype=np.uint64)))[data] * up[:len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    base = np.cumsum(counts) - counts
    total, first = np.repeat(counts, counts), np.repeat(base, counts)
    place = np.arange(len(ends)) - first
    whole = (place + width <= total) | ((total < width) & (place == 0))
    last = (np.minimum(place + width, total) - 1 + first)[whole]
    start = starts[whole]
    hashes = mix((sums[ends[last]] - sums[start]) * down[start])
    return np.split(hashes, np.cumsum(np.maximum(counts - width + 1, 1))[:-1])


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
            p = np.full(size, factor, np.uint64)
            p[0] = 1
            _POWERS[name] = np.cumprod(p)
    return _POWERS["up"], _POWERS["down"]
