"""Documents linked by the overlap of their five-word shingles.

Two documents link when they share at least ``threshold`` percent of all
their distinct shingles. Sets are compared in groups, each with a signature
tree: a node holds the bits that any and that all of its sets have, and the
range of their sizes. Pairs of nodes are followed downwards from the root
and dropped as soon as no pair of sets below them can overlap enough.

Which sets meet in a group is decided by keys, each made of two least hashes
of a set. A pair at 75 percent fails to share one of the ``KEYS`` keys with a
chance of 2e-11, a closer one with less. Groups first link what is easy to
link: each set joins the one group that its smallest neighbour leads. Then
every key whose sets are not yet in one component is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrow import lists, slabs
from tapledger.llm.frames import cut, small
from tapledger.llm.words import flat_text, mix, shingle_sets, word_hashes
from tapledger.operators.components import components

KEYS = 30
WORDS = 5
# Sets compared in one group at most; larger groups are split into blocks that meet in pairs.
GROUP = 1_500
LEAF = 16
BITS = 1_024

_SALTS = mix(np.arange(1, 2 * KEYS + 1, dtype=np.uint64)) | np.uint64(1)


def least_hashes(s: np.ndarray) -> np.ndarray:
    """The least value of ``2 * KEYS`` hash functions over a set."""
    out = np.full(2 * KEYS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(s), 4_096):
        x = s[a:a + 4_096] * _SALTS[:, None]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def _features(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n_shingles, set_id, keys`` of every row; without words there is no set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            sets = shingle_sets(*word_hashes(*flat_text(batch["text"])), WORDS)
            least = np.array([least_hashes(s) for s in sets]).reshape(-1, KEYS, 2)
            keys = mix(least[:, :, 0] * np.uint64(3) + mix(least[:, :, 1] + np.arange(KEYS, dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                lists(pa.array(keys.view(np.int64).ravel()), np.arange(len(sets) + 1) * KEYS)], names=["id", "n_shingles", "set_id", "keys"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, n_shingles long, set_id long, keys array<long>")


def _set_id(s: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes()))))


def _sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """``set_id, shingles`` (sorted hashes, 8 bytes each) for the documents in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            sets = shingle_sets(*word_hashes(*flat_text(batch["text"])), WORDS)
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets]), pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # Some sets occur only in rows without an id.
    texts = texts.join(wanted.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    return texts.select("text").mapInArrow(run, "set_id long, shingles binary").dropDuplicates(["set_id"])


class Tree:
    """A signature tree over sets in the given order; level 0 holds the sets."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITS // 8), np.uint8)
        for i, s in enumerate(sets):
            on = np.zeros(BITS, np.uint8)
            on[s % np.uint64(BITS)] = 1
            bits[i] = np.packbits(on)
        size = np.array([len(s) for s in sets])
        self.levels = [(bits.view(np.uint64),) * 2 + (size, size)]
        while len(self.levels[-1][2]) > 1:
            some, every, least, most = self.levels[-1]
            at = np.arange(0, len(least), LEAF)
            self.levels.append((np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
        """Which pairs of nodes may hold a pair of sets that links.

        A bit that all sets of one node have and no set of the other stands
        for a shingle that is not shared, which bounds the overlap.
        """
        some, every, least, most = self.levels[level]
        overlap = np.minimum(most[a] - np.bitwise_count(every[a] & ~some[b]).sum(axis=1, dtype=np.int64),
                             most[b] - np.bitwise_count(every[b] & ~some[a]).sum(axis=1, dtype=np.int64))
        return (100 + threshold) * overlap >= threshold * (least[a] + least[b])


def linked(sets: list[np.ndarray], component: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Pairs of sets that link, as many as it takes to join all that are connected; pairs within a component are passed over."""
    tree, component, out = Tree(sets), component.copy(), []

    def follow(level: int, a: np.ndarray, b: np.ndarray) -> None:
        if level == 0:
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
        for at in range(0, len(a), 4_096):
            x, y = a[at:at + 4_096], b[at:at + 4_096]
            keep = tree.possible(level, x, y, threshold)
            x, y = x[keep], y[keep]
            if level:
                for i, j in zip(x.tolist(), y.tolist()):
                    below = len(tree.levels[level - 1][2])
                    i, j = np.arange(i * LEAF, min(below, i * LEAF + LEAF)), np.arange(j * LEAF, min(below, j * LEAF + LEAF))
                    if level == 1 and len(np.unique(component[[*i, *j]])) == 1:
                        continue
                    p, q = np.repeat(i, len(j)), np.tile(j, len(i))
                    follow(level - 1, p[p <= q] if level > 1 else p[p < q], q[p <= q] if level > 1 else q[p < q])
            else:
                while len(x):
                    i, j = int(x[0]), int(y[0])
                    if _links(sets[i], sets[j], threshold):
                        out.append((i, j))
                        component[component == component[j]] = component[i]
                        apart = component[x] != component[y]
                        x, y = x[apart], y[apart]
                    else:
                        x, y = x[1:], y[1:]

    top = len(tree.levels) - 1
    if top:
        follow(top, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return out


def _links(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * shared >= threshold * (len(a) + len(b) - shared)


def _compare(groups: DataFrame, by: list[str], threshold: int) -> DataFrame:
    """Links ``(a, b)`` found within each group of ``set_id, component, shingles``."""
    def run(table: pa.Table) -> pa.Table:
        if table.num_rows < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        ids, component = table["set_id"].to_numpy(), table["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        order = np.lexsort((ids, [len(s) for s in sets], component))
        found = np.array(linked([sets[i] for i in order], component[order], threshold), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[order[found[:, 0]]], "b": ids[order[found[:, 1]]]})

    return groups.select(*by, "set_id", "component", "shingles").groupBy(*by).applyInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, threshold: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` of every row: the size of its set and the smallest key reachable by links.

    Words are told apart by ASCII white space, and ``A``-``Z`` count as
    ``a``-``z``. A text with fewer than five words is one shingle; one
    without words, or null, has none and links with nothing. Rows without a
    key take part but give no name to their component.
    """
    rows = cut(_features(docs, key, text))
    distinct = cut(rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.first("keys").alias("keys")))
    postings = distinct.select("set_id", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("set_id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    postings = cut(postings.join(shared, "key"))
    led = postings.groupBy("set_id").agg(F.min("lead").alias("lead"))
    wanted = cut(led.join(distinct.select("set_id", "id"), "set_id"))
    sets = cut(_sets(docs, small(wanted.select("id").distinct(), wanted.count()), key, text))
    # First groups: by lead; a large one is dealt into blocks, each with the lead itself.
    blocks = wanted.groupBy("lead").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = wanted.join(blocks, "lead").select("set_id", "lead", F.explode(F.when(F.col("set_id") == F.col("lead"), every).otherwise(F.array(block))).alias("block"))
    first = cut(_compare(dealt.join(sets, "set_id").withColumn("component", F.col("set_id")), ["lead", "block"], threshold))
    known = components(first)
    # Then each key that still leads to several components. Most of its sets are often in one of
    # them; blocks of these meet only blocks of the others, which meet each other, too.
    placed = postings.select("set_id", "key").join(known.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "key", F.coalesce("component", "set_id").alias("component"))
    parts = cut(placed.groupBy("key", "component").agg(F.count("*").alias("n")))
    keys = parts.groupBy("key").agg(F.count("*").alias("parts"), F.max_by("component", "n").alias("main"), F.max("n").alias("most"), F.sum("n").alias("size")).where("parts > 1")
    in_main = F.col("component") == F.col("main")
    half = GROUP // 2
    one = F.col("size") <= GROUP
    mains = F.when(one, 0).otherwise(F.ceil(F.col("most") / half)).cast("int")
    others = F.when(one, 1).otherwise(F.ceil((F.col("size") - F.col("most")) / half)).cast("int")
    own = F.when(one, 0).otherwise(F.pmod(F.xxhash64("set_id"), F.when(in_main, F.col("mains")).otherwise(F.col("others")))).cast("int")
    # A meeting is (block of the others, block of the others or, from -1 downwards, of the main component).
    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda o: F.struct(F.least(o, "own").alias("x"), F.greatest(o, "own").alias("y")))
    with_main = F.when(F.col("mains") > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), "mains")), lambda m: F.struct(F.col("own").alias("x"), (-m).cast("int").alias("y")))).otherwise(
        F.array().cast("array<struct<x:int,y:int>>"))
    of_main = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda o: F.struct(o.alias("x"), (-1 - F.col("own")).alias("y")))
    met = (placed.join(keys.withColumn("mains", mains).withColumn("others", others), "key").withColumn("own", own)
           .withColumn("m", F.explode(F.when(in_main & ~one, of_main).otherwise(F.concat(with_others, with_main)))).select("set_id", "component", "key", "m.x", "m.y"))
    second = _compare(met.join(sets, "set_id"), ["key", "x", "y"], threshold)
    joined = components(cut(first.unionByName(second)))
    placed = rows.select("id", "n_shingles", "set_id").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    placed = cut(placed)
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id")).alias("component_id"))
