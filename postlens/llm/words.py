"""Words of whole texts as 64-bit hashes, computed over Arrow batches without a Python loop per word.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Equal words have equal hashes in
every process; two different words share one with a probability of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word pattern for Spark's regular-expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        made = _powers(base, max(n, 1 << 16))
        if n > 2 * CHUNK_BYTES:
            return made  # a very long text: not worth keeping
        _POWERS[base] = made
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive rows: `first[i]:first[i + 1]` are row i's."""

    data: np.ndarray  # the rows' bytes
    data_offsets: np.ndarray  # of each row in data, and the end
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _hash_spans(codes: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for each span, from one running sum."""
    n = len(codes)
    inverse = pow(base, -1, 1 << 64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * powers(base, n), out=total[1:])
    return (total[end] - total[start]) * powers(inverse, n + 1)[start]


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of rows stored back to back in data; row i is offsets[i]:offsets[i + 1]."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # between bytes i-1 and i: a row ends there
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = mix(_hash_spans(_BYTE_CODES[data], _BYTE_BASE, start, end))
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; rows are ignored, so windows across rows must be dropped."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    start = np.arange(len(hashes) - size + 1)
    return mix(_hash_spans(hashes, _WORD_BASE, start, start + size))


def text_chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about `limit` bytes: (first row, bytes, row offsets). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def batch_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a text column, chunk by chunk, with each chunk's first row.

    Arrow keeps the memory of earlier batches, often 100 MB in each worker; here it goes back to the machine.
    """
    for row, data, offsets in text_chunks(texts):
        yield row, words_of(data, offsets, lower)
    pa.default_memory_pool().release_unused()
