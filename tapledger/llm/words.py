"""Word and shingle hashes of whole Arrow columns, computed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ``A``-``Z`` count as ``a``-``z``. Hashes
have 64 bits and are the same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes hashed at a time, and the length beyond which a word is hashed by itself.
SLAB = 1 << 19
LONG_WORD = 1 << 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# All of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLDED = np.arange(256)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_VALUE = mix((_FOLDED.astype(np.uint64) + np.uint64(1)) * _BASE)
_PRIME = 0x5851F42D4C957F2D
_UP = _powers(_PRIME, SLAB + LONG_WORD)
_DOWN = _powers(pow(_PRIME, -1, 1 << 64), SLAB + LONG_WORD)


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts (one more at the end). Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(data: np.ndarray, rows: np.ndarray, breaks: np.ndarray = SPACE, most: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in reading order, and the index of each row's first word (one more at the end).

    ``breaks`` marks the bytes that end a word. With ``most``, only that many
    leading bytes of each word count.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    solid = ~breaks[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = rows[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if most:
        end = np.minimum(end, begin + most)
    out = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        base = begin[at]
        to = max(at + 1, int(np.searchsorted(begin, base + SLAB)))
        stop = min(int(end[to - 1]), int(base) + SLAB + LONG_WORD)
        sums = _VALUE[data[base:stop]]
        sums *= _UP[:stop - base]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])
        b, e = begin[at:to] - base, np.minimum(end[at:to], stop) - base
        out[at:to] = (sums[e] - sums[b]) * _DOWN[b]
        at = to
    for i in np.flatnonzero(end - begin > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(_FOLDED[data[begin[i]:end[i]]].astype(np.uint8).tobytes())
    return mix(out), np.searchsorted(begin, rows)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring words, ``len(words) - n + 1`` of them."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + size]
    return mix(out)


def shingle_sets(words: np.ndarray, starts: np.ndarray, n: int = 5) -> list[np.ndarray]:
    """Each row's distinct ``n``-word shingles as sorted hashes; a shorter row is one shingle, a row without words none."""
    runs = ngram_hashes(words, n)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= n:
            s = np.sort(runs[a:b - n + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        else:
            out.append(ngram_hashes(words[a:b], b - a) if b > a else runs[:0])
    return out
