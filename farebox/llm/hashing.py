"""Vectorised hashes of words, shingles and byte spans for use inside Spark tasks.

A text is a polynomial over random byte values modulo 2**64; with prefix sums,
the hash of any span costs two lookups. Hashes depend on the bytes alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums that :func:`span_hashes` reads; ``data`` holds bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal bytes have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start])


def slices(texts: Sequence[str | None], most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in groups of about ``most`` bytes with the index of each group's first text.

    Bounds the arrays of one step; a longer text forms a group of its own. Null becomes empty.
    """
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(data) > most:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at ASCII white space), and each text's first word index.

    The second array has one entry more than there are texts.
    """
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
    blank = BLANK[data]
    start = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    end = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return span_hashes(prefix_hashes(data), start, end), np.searchsorted(start, begins)


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within each text, and each text's first shingle index.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = np.repeat(first[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    width = np.repeat(np.minimum(counts, n), sizes)
    out = np.zeros(len(start), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    for k in range(n):
        out = np.where(k < width, out * np.uint64(BASE) + padded[start + k], out)
    return mix(out), offsets
