"""Vectorised word and shingle hashing over Arrow batches of text.

Everything here runs inside Spark tasks on one bounded chunk of rows at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEED = np.random.Generator(np.random.PCG64(20240131))
_BYTES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 1))
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``: equal spans give equal hashes wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``."""
    return span_hashes(_BYTES[data], starts, ends)


def chunks(batches, column: str = "text", size: int = CHUNK_BYTES):
    """Cut Arrow batches into ``(rows, texts)`` of about ``size`` bytes; a null text is empty bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        raw = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start), [x or b"" for x in raw.slice(start, end - start).to_pylist()]


class Words:
    """The words of a chunk of texts: their places in ``data`` and the word range of each text.

    A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``; text ``i`` holds the words
    ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join(texts) + b" "
        self.bytes = np.frombuffer(self.data, dtype=np.uint8)
        space = _SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` reads A-Z as a-z."""
        return span_hashes((_LOWER if lower else _BYTES)[self.bytes], self.starts, self.ends)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return span_hashes(hashes, starts, starts + length)


def word_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    words = Words(texts)
    each = words.hashes(lower=True)
    grams = runs(each, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            out.append(span_hashes(each[a:b], np.array([0]), np.array([b - a])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out

