"""Sets of hashed word shingles, computed for a batch of texts at once.

Words are runs of characters other than white space, with A to Z lower-cased. A
text's set has the 64-bit hashes of its distinct runs of five words; a shorter
text's only member is its whole sequence of words, and a text without words has
an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

WORDS = 5
CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return _kept_powers(2 * CHUNK_BYTES) if length <= 2 * CHUNK_BYTES else _kept_powers.__wrapped__(length)


@cache
def _kept_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, length), _BASE, np.uint64)
    factors[1] = pow(_BASE, -1, 2**64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def _pieces(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive pieces of a buffer that cut no word and, but for very long words, hold about ``CHUNK_BYTES``."""
    start = 0
    while start < len(raw):
        end, step = start, CHUNK_BYTES
        while end < len(raw):
            spaces = np.flatnonzero(_IS_SPACE[raw[end : end + step]])
            end += int(spaces[-1]) + 1 if len(spaces) else step
            if len(spaces):
                break
        yield start, min(end, len(raw))
        start = end


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a buffer of UTF-8 bytes that ends with white space."""
    found = [_hashes_of_piece(raw[start:end], start) for start, end in _pieces(raw)]
    return tuple(np.concatenate(part) for part in zip(*found))


def _hashes_of_piece(raw: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    space = _IS_SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(np.where(space, np.uint64(0), (_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)]), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts]), starts + offset


def _joined(words: np.ndarray, count: int) -> np.ndarray:
    """Hash of each run of ``count`` words."""
    n = len(words) - count + 1
    total = np.full(n, count, np.uint64)
    for i in range(count):
        total = total * _JOIN + words[i : i + n]
    return scramble(total)


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    found: list[np.ndarray] = []
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass") + b" "
        if chunk and size + len(raw) > CHUNK_BYTES:
            found += _chunk_sets(chunk)
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw)
    return found + (_chunk_sets(chunk) if chunk else [])


def _chunk_sets(chunk: Sequence[bytes]) -> list[np.ndarray]:
    words, starts = _word_hashes(np.frombuffer(b"".join(chunk), np.uint8))
    shingles = _joined(words, WORDS) if len(words) >= WORDS else np.zeros(0, np.uint64)
    bounds = np.searchsorted(starts, np.cumsum([0, *map(len, chunk)])).tolist()
    found = []
    for first, end in zip(bounds[:-1], bounds[1:]):
        if end - first >= WORDS:
            found.append(np.unique(shingles[first : end - WORDS + 1]))
        else:
            found.append(_joined(words[first:end], end - first) if end > first else np.zeros(0, np.uint64))
    return found
