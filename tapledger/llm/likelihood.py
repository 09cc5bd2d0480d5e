"""How likely a text is, by word counts of the whole corpus and by a self-attention model trained on it.

A word is a longest run of bytes other than white space, ``A``-``Z`` counting
as ``a``-``z``; each text ends with one more word, its end. The attention model
predicts a word's first subword from the words before it. The rest follows
from how often each word with this beginning occurs, less a discount that goes
to other words, which are spelled from counted pairs of subwords.

The weights are trained in every task on the texts it reads and averaged by
Spark after each pass. Words are known by 64-bit hashes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm import attention
from tapledger.llm.arrow import lists, release, slabs
from tapledger.llm.attention import BLOCK, IDS
from tapledger.llm.frames import cut

END = IDS - 1
# Words that make up one in so many of all words, at most so many of them, are sent to every task. The rest is joined.
COMMON = 1_000_000
# Taken off the count of each word, for words not seen so far.
DISCOUNT = 0.75
# The rate of each pass. Every text is trained on whole, in one of the passes, in steps of ``STEP`` blocks.
RATES = (0.01, 0.003)
STEP = 128
# Text bytes that a task works on at a time; the more, the fewer words are split again.
SLAB = 8 << 20

WORD, FOLLOWS, WITHIN = 0, 1, 2


@dataclass
class Model:
    ranks: bytes
    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    beginnings: np.ndarray
    within: np.ndarray
    weights: attention.Weights


class Subwords:
    """Splits words by the first ``END`` entries of a byte-level rank file."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if int(rank) < END}
        self.encoding = tiktoken.Encoding("subwords", pat_str=" [^ ]+", mergeable_ranks=known, special_tokens={})
        self.begins = np.zeros(IDS, bool)
        self.begins[[rank for token, rank in known.items() if token.startswith(b" ")]] = True

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and where each word's begin (one more at the end). The first word is the end of a text."""
        text = b" ".join([b"", *words[1:]]).decode("utf-8", "replace")
        ids = np.concatenate([[END], self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)])
        begins = self.begins[ids]
        begins[0] = True
        return ids, np.append(np.flatnonzero(begins), len(ids))


@dataclass
class Words:
    """The words of some texts: each as its place in ``distinct``, text ``n`` from ``ends[n]`` to ``ends[n + 1]``."""

    distinct: list[bytes]
    items: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)).view(np.int64)

    def before(self) -> np.ndarray:
        """The word before each, the end of a text before its first."""
        out = np.concatenate([[0], self.items[:-1]])
        out[self.ends[:-1][np.diff(self.ends) > 0]] = 0
        return out


def _words(texts: pa.Array, last: np.ndarray) -> Words:
    """The words of some texts or parts of texts, each given with whether the text ends there."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    coded = split.flatten().dictionary_encode()
    distinct, items = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64) + 1
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    if b"" in distinct:  # what white space at a text's edges leaves
        blank = distinct.index(b"") + 1
        distinct.pop(blank - 1)
        items, row = items[items != blank], row[items != blank]
        items -= items > blank
    last = last.astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)) + last)])
    found = np.zeros(ends[-1], np.int64)
    found[np.arange(len(items)) + (np.cumsum(last) - last)[row]] = items
    return Words([b"", *distinct], found, ends)


def _read(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of the texts in a batch, at once or, if it is a single long text, piece after piece."""
    if batch.num_rows > 1:
        yield _words(batch["text"], np.ones(batch.num_rows, bool))
        return
    text, at = (batch["text"][0].as_py() or "").encode(), 0
    while len(text) - at > SLAB:
        stop = at + SLAB
        while stop < len(text) and text[stop] not in b" \t\n\v\f\r":
            stop += 1
        yield _words(pa.array([text[at:stop]]), np.zeros(1, bool))
        at = stop
    yield _words(pa.array([text[at:]]), np.ones(1, bool))


def _counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``kind, key, n, learned, first``: how often each word, pair of neighbouring first subwords and pair within words occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)
        follows, within = np.zeros(IDS * IDS), np.zeros(IDS * IDS)

        def rows(kind: int, keys: np.ndarray, n: np.ndarray, learned: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
            found = np.full(len(keys), kind), keys, n, learned, first
            return pa.record_batch([pa.array(column.astype(np.int64)) for column in found], ["kind", "key", "n", "learned", "first"])
        for batch in slabs(batches, "text", SLAB):
            use = batch["learn"].to_numpy(zero_copy_only=False).astype(bool)
            for words in _read(batch):
                learn = np.repeat(use, np.diff(words.ends))
                n = np.bincount(words.items, minlength=len(words.distinct))
                learned = np.bincount(words.items[learn], minlength=len(words.distinct))
                ids, starts = subwords.split(words.distinct)
                first = ids[starts[:-1]]
                follows += np.bincount(first[words.before()[learn]] * IDS + first[words.items[learn]], minlength=IDS * IDS)
                after = np.append(ids[1:], END)
                after[starts[1:] - 1] = END
                within += np.bincount(ids * IDS + after, np.repeat(learned, np.diff(starts)), IDS * IDS)
                yield rows(WORD, words.hashes()[n > 0], n[n > 0], learned[n > 0], first[n > 0])
        for kind, pairs in ((FOLLOWS, follows), (WITHIN, within)):
            keys = np.flatnonzero(pairs)
            yield rows(kind, keys, pairs[keys], pairs[keys], keys)
        release()
    found = docs.mapInArrow(count, "kind long, key long, n long, learned long, first long")
    return cut(found.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"), F.max("first").alias("first")))


def _pairs(counts: DataFrame, kind: int) -> np.ndarray:
    found = counts.where(F.col("kind") == kind).select("key", "learned").toArrow()
    out = np.zeros(IDS * IDS)
    out[found["key"].to_numpy()] = found["learned"].to_numpy()
    return out.reshape(IDS, IDS)


def _positions(words: Words, model: Model, subwords: Subwords) -> tuple:
    """What the attention model sees of the texts and is to predict, and the logarithm of the rest of each word."""
    ids, starts = subwords.split(words.distinct)
    after = np.append(ids[1:], END)
    after[starts[1:] - 1] = END
    rest = model.within[ids, after]
    rest[0] = 0
    rest = np.add.reduceat(rest, starts[:-1])
    first, last = model.place[ids[starts[:-1]]], model.place[ids[starts[1:] - 1]]
    items, before, ends = words.items, words.before(), words.ends
    at, fresh = attention.blocks(ends[np.concatenate([[True], np.diff(ends) > 0])])
    seen = np.full((2, len(fresh) * BLOCK), first[0])
    seen[0, at], seen[1, at] = first[before], last[before]
    return *seen.reshape(2, -1, BLOCK), fresh, at, first[items], rest[items]


def _train(docs: DataFrame, model: Model, number: int) -> attention.Weights:
    """The weights after one more pass, averaged over all tasks by the words that each trained on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        subwords, learner, seen = Subwords(known.ranks), attention.Adam(known.weights, RATES[number]), 0
        for batch in slabs(batches, "text", SLAB):
            for words in _read(batch):
                if not len(words.items):
                    continue
                first, last, fresh, at, ids, _ = _positions(words, known, subwords)
                for a in range(0, len(fresh), STEP):
                    b, before = a + STEP, max(0, a - 1)  # the block before is read again, for its successor to look at
                    lo, hi = np.searchsorted(at, [a * BLOCK, b * BLOCK])
                    learner.step(attention.gradient(learner.weights, first[before:b], last[before:b], fresh[before:b], at[lo:hi] - before * BLOCK, ids[lo:hi]))
                seen += len(ids)
        if seen:
            flat = learner.flat.astype(np.float64)
            yield pa.record_batch([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * seen), pa.array(np.full(len(flat), seen, np.int64))], ["at", "total", "n"])
        release()
    texts = docs.where("learn").where(F.pmod(F.xxhash64("text"), F.lit(len(RATES))) == number)
    found = texts.mapInArrow(train, "at int, total double, n long").groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean"))
    found = found.toArrow()
    if not found.num_rows:
        return model.weights
    flat = np.zeros(found.num_rows, np.float32)
    flat[found["at"].to_numpy()] = found["mean"].to_numpy()
    return attention.unpacked(flat)


def learn(docs: DataFrame, learned: Column, ranks: bytes) -> tuple[Model, DataFrame]:
    """What the texts of ``docs`` teach where ``learned`` is true, and the counts of all words.

    The counts grow with the texts and stay with Spark; the model has a fixed size but for the common words, of which
    there can be ``COMMON`` at most. Without any text to learn from, all words are equally unknown.
    """
    docs = docs.select("text", F.coalesce(learned, F.lit(False)).alias("learn"))
    counts = _counts(docs, ranks)
    words = counts.where(F.col("kind") == WORD)
    everything, total, distinct = words.agg(*[F.coalesce(c, F.lit(0)) for c in (F.sum("n"), F.sum("learned"), F.count_if(F.col("learned") > 0))]).first()
    common = words.where(F.col("n") * COMMON >= everything).select("key", "learned").toArrow().sort_by("key")
    begun = words.where("learned > 0").groupBy("first").agg(F.sum("learned").alias("n"), F.count("*").alias("kinds")).toArrow()
    beginnings = np.zeros((2, IDS))
    beginnings[:, begun["first"].to_numpy()] = begun["n"].to_numpy(), begun["kinds"].to_numpy()
    place, weights = attention.initial(_pairs(counts, FOLLOWS))
    within = _pairs(counts, WITHIN)
    usual = (within.sum(0) + 0.5) / (within.sum() + 0.5 * IDS)
    within = np.log((within + 2 * usual) / (within.sum(1, keepdims=True) + 2)).astype(np.float32)
    model = Model(ranks, total, distinct, common["key"].to_numpy(), common["learned"].to_numpy(), place, beginnings, within, weights)
    for number in range(len(RATES)):
        model.weights = _train(docs, model, number)
    return model, words


def _word_logs(words: Words, model: Model, subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """For each word two natural logarithms: of what each of its discounted counts adds to its probability, and of the rest."""
    first, last, fresh, at, ids, rest = _positions(words, model, subwords)
    found = np.empty(len(ids), np.float64)
    for a in range(0, len(fresh), STEP):
        b, seen = a + STEP, max(0, a - 1)  # the block before is read again, for its successor to look at
        lo, hi = np.searchsorted(at, [a * BLOCK, b * BLOCK])
        found[lo:hi] = np.log(attention.shares(model.weights, first[seen:b], last[seen:b], fresh[seen:b], at[lo:hi] - seen * BLOCK, ids[lo:hi]) + 1e-30)
    by_place = np.empty_like(model.beginnings)
    by_place[:, model.place] = model.beginnings
    n, kinds = by_place
    each, spelled = -np.log(np.maximum(n, 1)), np.log(np.where(n > 0, DISCOUNT * kinds / np.maximum(n, 1), 1))
    return found + each[ids], found + spelled[ids] + rest


def _shares(count: np.ndarray, each: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of words with these counts."""
    return np.where(count > 0, np.logaddexp(np.log(np.maximum(count - DISCOUNT, 1e-9)) + each, rest), rest)


SUMS = ["n_tokens", "n_known", "base", "score"]
RARE = ["hashes", "each", "rest"]


def score(docs: DataFrame, model: Model, words: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``, whose ``text`` may be null.

    ``base_score`` is the sum of the logarithms to base 10 of all words' smoothed counts, ``score`` that of the model's
    probability of the whole text; ``n_known`` counts the words that were learned. A null text counts as empty, repeated
    rows each have a row, and without rows the result is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    floor = np.log10(model.total + 0.5 * (model.distinct + 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        subwords = Subwords(known.ranks)
        for batch in slabs(batches, "text", SLAB):
            sums, rare, sizes = np.zeros((4, batch.num_rows)), [], np.zeros(batch.num_rows, np.int64)
            for part in _read(batch):
                each, rest = _word_logs(part, known, subwords) if len(part.items) else np.zeros((2, 0))
                hashes = part.hashes()
                at = np.minimum(np.searchsorted(known.hashes, hashes), max(0, len(known.hashes) - 1))
                common = known.hashes[at] == hashes if len(known.hashes) else np.zeros(len(hashes), bool)
                count = np.where(common, known.counts[at], 0)[part.items] if len(known.hashes) else np.zeros(len(part.items))
                common, row = common[part.items], np.repeat(np.arange(batch.num_rows), np.diff(part.ends))
                for n, values in enumerate((np.ones(len(row)), count > 0, np.log10(count + 0.5) - floor, _shares(count, each, rest) / np.log(10))):
                    sums[n] += np.bincount(row, values * (common if n else 1), batch.num_rows)
                rare.append((hashes[part.items[~common]], each[~common].astype(np.float32), rest[~common].astype(np.float32)))
                sizes += np.bincount(row[~common], minlength=batch.num_rows)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.record_batch([batch["key"], *[pa.array(s) for s in sums], *[lists(pa.array(np.concatenate(c)), ends) for c in zip(*rare)]],
                                  ["key", *SUMS, *RARE])
        release()
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), "text").mapInArrow(
        measure, f"key {kind}, {', '.join(f'{c} double' for c in SUMS)}, hashes array<long>, each array<float>, rest array<float>")
    found = cut(found.withColumn("id", F.monotonically_increasing_id()))
    others = found.select("id", F.explode(F.arrays_zip(*RARE)).alias("word")).select("id", F.col("word.hashes").alias("key"), "word.each", "word.rest")
    count = F.coalesce("learned", F.lit(0))
    mixed = F.when(count == 0, F.col("rest") / float(np.log(10))).otherwise(F.log10((count - DISCOUNT) * F.exp("each") + F.exp("rest")))
    others = others.join(words.where("learned > 0").select("key", "learned"), "key", "left").groupBy("id").agg(
        F.count("learned").alias("more_known"), F.sum(F.log10(count + 0.5) - F.lit(float(floor))).alias("more_base"), F.sum(mixed).alias("more_score"))
    zero = F.lit(0.0)
    return found.drop(*RARE).join(others, "id", "left").select(
        F.col("key").alias(key), F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).cast("long").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"), (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
