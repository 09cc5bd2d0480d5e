"""Byte-level BPE encoding and decoding of text columns.

Each task keeps a vocabulary of the pieces it has met. New pieces of a slab
of texts are encoded together. Those of usual length are the columns of an
array, and each step does the next merge of every column. For longer ones an
inverted index leads from a token pair (known by the rank of what it merges
to) to its positions in all pieces, and the merges are replayed over it in
rank order, touching only the neighbours of what was merged. Texts are then
put together from their pieces with numpy.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrow import gather, lists, release, slabs

# How texts split into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same with the letters, numbers and white space below U+0250 spelled out, for the faster standard module.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_SHORT_SPLIT = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
_BEYOND = re.compile("[^\\x00-\u024f]")
# Pieces that a task remembers before it starts afresh.
MAX_PIECES = 100_000
# Text bytes encoded at a time, and new pieces merged at a time.
SLAB, NEW_PIECES = 1 << 19, 30_000
# Bytes of the longest pieces merged as columns, and cells of an array of columns.
COLUMN, CELLS = 255, 1 << 19
# Of longer pieces, ranks below this are merged as arrays.
BULK_RANKS = 12000
# More than any rank and row of a column.
_NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Token ranks from the lines ``base64(token) rank``; a token's rank is its id."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.concatenate([np.zeros(1, np.int64), np.cumsum([len(t) for t in tokens])])

    @cached_property
    def table(self) -> np.ndarray:
        """What two neighbouring tokens merge to: sorted keys ``left << 32 | right``, and their ranks."""
        get = self.ranks.get
        flat = np.fromiter((x for token, rank in self.ranks.items() for i in range(1, len(token))
                            if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None
                            for x in (left << 32 | right, rank)), np.int64).reshape(-1, 2)
        return flat[np.argsort(flat[:, 0])].T.copy()

    @cached_property
    def merges(self) -> dict[int, int]:
        """The same as a dictionary."""
        return dict(zip(*self.table.tolist()))

    @cached_property
    def byte_pairs(self) -> np.ndarray:
        """What two neighbouring bytes merge to, -1 where they don't."""
        return self.merged(self.bytes[:, None], self.bytes[None, :]).astype(np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks that neighbouring tokens merge to, -1 where they don't or where there is no neighbour (-1)."""
        key = left.astype(np.int64) << 32 | right
        pairs, ranks = self.table
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where((pairs[at] == key) & (left >= 0) & (right >= 0), ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and the number of each piece's ids."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        pieces, sizes = [pieces[i] for i in order.tolist()], sizes[order]
        parts, a, long = [], 0, int(np.searchsorted(sizes, COLUMN, side="right"))
        while a < long:  # columns of similar lengths
            most = min(2 * int(sizes[a]), COLUMN)
            b = min(int(np.searchsorted(sizes, most, side="right")), a + CELLS // most)
            parts.append(self.columns(pieces[a:b], sizes[a:b]))
            a = b
        if long < len(pieces):
            parts.append(self.replay(pieces[long:]))
        ids, counts = map(np.concatenate, zip(*parts))
        back = np.argsort(order)
        return gather(ids, np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)]), back)[0], counts[back]

    def columns(self, pieces: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of at most ``COLUMN`` bytes: in each step, every piece does its merge of the lowest rank.

        A cell is a token, known by its place in the flat array; ``scores`` holds the rank that it and the next one
        merge to, then its row. The last row is empty, and is also what lies before the first.
        """
        n, rows = len(pieces), np.arange(sizes[-1] + 1)[:, None]
        data = np.frombuffer(b"".join(pieces) + b"\0", np.uint8)
        data = data[np.minimum(np.cumsum(sizes) - sizes + rows, len(data) - 1)]
        ids = np.where(rows < sizes, self.bytes[data], -1).astype(np.int32).ravel()
        scores = np.full((len(rows), n), _NONE)
        pairs = self.byte_pairs[data[:-1], data[1:]]
        np.copyto(scores[:-1], pairs << 8 | rows[:-1], where=(pairs >= 0) & (rows[1:] < sizes), casting="unsafe")
        flat, cells = scores.ravel(), np.arange(len(ids), dtype=np.int32)
        after, before = cells + n, cells - n
        while True:
            best = scores.min(axis=0)
            live = np.flatnonzero(best != _NONE)
            if not len(live):
                break
            best = best[live]
            rank, at = best >> 8, (best & 255) * n + live
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone], flat[gone] = rank, -1, _NONE
            after[at], before[right] = right, at
            for cell, new in ((at, self.merged(rank, ids[right])), (left, self.merged(ids[left], rank))):
                flat[cell] = np.where(new >= 0, new << 8 | cell // n, _NONE)
        ids = ids.reshape(-1, n).T
        kept = ids >= 0
        return ids[kept], kept.sum(axis=1)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of any length.

        Low ranks have many positions each and are merged as arrays; from
        ``BULK_RANKS`` on, where few positions share a rank, one by one.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        ids = self.bytes[data]
        after = np.arange(1, len(data) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[ends - sizes] = -1
        pair = self.merged(ids, np.where(after >= 0, ids[after % len(ids)], -1))
        index: dict[int, list] = {}
        heap: list[int] = []

        def add(ranks: np.ndarray, spots: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            if not len(order):
                return
            ranks, spots = ranks[order], spots[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(heap, rank)
                index[rank].append(spots[a:b])

        add(pair, np.arange(len(data)))
        while heap and heap[0] < BULK_RANKS:
            rank = heapq.heappop(heap)
            spots = np.sort(np.concatenate(index.pop(rank)))
            spots = spots[(pair[spots] == rank) & np.concatenate([[True], spots[1:] != spots[:-1]])]
            if not len(spots):
                continue
            gone = after[spots]
            if len(spots) > 1 and (gone[:-1] == spots[1:]).any():
                spots = _apart(spots, gone)
                gone = after[spots]
            ids[spots], ids[gone], pair[gone] = rank, -1, -1
            right = after[gone]
            after[spots] = right
            before[right[right >= 0]] = spots[right >= 0]
            new = self.merged(np.full(len(spots), rank), np.where(right >= 0, ids[right], -1))
            pair[spots] = new
            left = before[spots]
            left = left[left >= 0]
            new_left = self.merged(ids[left], ids[after[left]])
            pair[left] = new_left
            add(np.concatenate([new, new_left]), np.concatenate([spots, left]))

        ids, after, before, pair, get = ids.tolist(), after.tolist(), before.tolist(), pair.tolist(), self.merges.get
        for rank, parts in index.items():
            index[rank] = np.concatenate(parts).tolist()
        while heap:
            rank = heapq.heappop(heap)
            for p in sorted(index.pop(rank)):
                if pair[p] != rank:
                    continue
                gone = after[p]
                ids[p], ids[gone], pair[gone] = rank, -1, -1
                right, left = after[gone], before[p]
                after[p], pair[p] = right, -1
                found = []
                if right >= 0:
                    before[right] = p
                    found.append((p, get(rank << 32 | ids[right], -1)))
                if left >= 0:
                    found.append((left, get(ids[left] << 32 | rank, -1)))
                for spot, new in found:
                    pair[spot] = new
                    if new in index:
                        index[new].append(spot)
                    elif new >= 0:
                        index[new] = [spot]
                        heapq.heappush(heap, new)
        flat = np.array(ids, np.int32)
        kept = flat >= 0
        return flat[kept], np.add.reduceat(kept, ends - sizes, dtype=np.int64)


def _apart(spots: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a token, as in ``aaa``, keep the first, then the next that is free."""
    kept, taken = [], -1
    for p, q in zip(spots.tolist(), after.tolist()):
        if p != taken:
            kept.append(p)
            taken = q
    return np.array(kept)


class Encoder:
    """Encodes texts, remembering the pieces met so far. One lasts for a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.short, self.full = re.compile(_SHORT_SPLIT).findall, regex.compile(SPLIT).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new piece gets the next number
        self.pool, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: list[bytes]) -> None:
        """Add the ids of new pieces: one id where the vocabulary has the whole piece, else by merging."""
        whole = np.array([self.vocabulary.ranks.get(p, -1) for p in pieces], np.int32)
        merged = whole < 0
        sizes = np.ones(len(pieces), np.int64)
        ids = whole[:0]
        if merged.any():
            ids, sizes[merged] = self.vocabulary.merge([p for p, m in zip(pieces, merged.tolist()) if m])
        flat = np.empty(sizes.sum(), np.int32)
        places = np.repeat(merged, sizes)
        flat[places], flat[~places] = ids, whole[~merged]
        self.pool = np.concatenate([self.pool, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (one more at the end)."""
        if len(self.known) > MAX_PIECES:
            self.forget()
        pieces, counts = [], np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if text:
                pieces += self.short(text) if text.isascii() or not _BEYOND.search(text) else self.full(text)
            counts[i + 1] = len(pieces)
        before = len(self.known)
        items = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if len(self.known) > before:
            new = islice(self.known, before, None)
            while part := [p.encode() for p in islice(new, NEW_PIECES)]:
                self.learn(part)
        ids, ends = gather(self.pool, self.starts, items)
        return ids, ends[counts]


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be handed to :func:`encode` and :func:`decode`."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(key, token_ids)`` per row of ``docs``; null and empty texts have no ids. Repeated keys stay apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(ranks))
        for batch in slabs(batches, "text", SLAB):
            ids, ends = encoder.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["key"], lists(pa.array(ids), ends)], names=[key, "token_ids"])
            release()  # remembered pieces lie between those that are done with
        del encoder
        release()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, token_ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """``(key, token_ids, decoded)``: the bytes that each row's ids stand for; null counts as no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks)
        for whole in batches:
            for a in range(0, whole.num_rows, 500):
                batch = whole.slice(a, 500)
                rows = batch["token_ids"]
                sizes = np.array([0, *(n or 0 for n in pa.compute.list_value_length(rows).to_pylist())], np.int64)
                flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                data, ends = gather(vocabulary.pool, vocabulary.starts, flat)
                ends = ends[np.cumsum(sizes)].astype(np.int64)
                out = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch["key"], rows, out.cast(pa.binary())], names=[key, "token_ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return (encoded.select(F.col(key).alias("key"), "token_ids")
            .mapInArrow(run, f"`{key}` {kind}, token_ids array<int>, decoded binary"))
