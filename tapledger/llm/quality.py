"""A quality classifier trained on two views that teach each other.

One classifier sees what a text is made of, the other what is known about
the page: language, source, length and layout. In each round, each marks all
unlabelled documents it is sure enough about, and the other learns from them;
how sure it must be is read off labelled documents.
The two are then calibrated on labelled documents that neither has seen,
combined, and applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from tapledger.llm import logistic
from tapledger.llm.arrow import slabs
from tapledger.llm.frames import columns
from tapledger.llm.words import flat_text, ngram_hashes, word_hashes

# Labelled documents to learn from, at most about.
MAX_LABELLED = 12_000
ROUNDS, STEPS = 3, 3
# How often labels that a view gives must be right.
RIGHT = 0.99
RIDGE = 5.0
# Features for languages and sources; each name sets a few of them, so that hardly any two names look the same.
PAIRS, NAMES, MARKS = 128, 512, 3
DENSE = PAIRS + 6


@dataclass
class Views:
    """The spread of the features, both classifiers and how they are combined."""

    middle: np.ndarray
    spread: np.ndarray
    fits: list[np.ndarray]
    joint: np.ndarray


def content(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per text: shares of byte pairs, of distinct words and of distinct runs of words, and the length of words."""
    out = np.zeros((len(rows) - 1, PAIRS + 3))
    words, starts = word_hashes(data, rows)
    runs = ngram_hashes(words, 4)
    for i, (a, b, s, e) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), starts[:-1].tolist(), starts[1:].tolist())):
        if b > a + 1:
            pairs = (data[a:b - 1].astype(np.uint16) * np.uint16(40503) + data[a + 1:b] * np.uint16(30011)) >> np.uint16(16 - 7)
            out[i, :PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / (b - a))
        if e > s:
            out[i, PAIRS] = len(np.unique(words[s:e])) / (e - s)
            out[i, PAIRS + 1] = np.log((b - a) / (e - s))
            out[i, PAIRS + 2] = len(np.unique(runs[s:e - 3])) / (e - s - 3) if e - s > 3 else 1
    return out


def page(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per text: its length, and the number and length of its lines."""
    sizes = np.diff(rows)
    lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), rows)) + 1
    return np.column_stack([np.log1p(sizes), np.log(lines), np.log1p(sizes / lines)])


def names(batch: pa.RecordBatch) -> np.ndarray:
    """Per text, the features that its language and source set."""
    out = []
    for k, column in enumerate(("lang", "source")):
        column = batch[column].dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest((x or "").encode(), seed=k) for x in [*column.dictionary.to_pylist(), None]], np.uint64)
        at = column.indices.fill_null(len(hashes) - 1).to_numpy(zero_copy_only=False)
        out += [(hashes >> np.uint64(20 * m))[at] % np.uint64(NAMES) for m in range(MARKS)]
    return np.column_stack(out).astype(np.float32)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    data, rows = flat_text(batch["text"])
    return np.column_stack([content(data, rows), page(data, rows), names(batch)]).astype(np.float32)


def _views(x: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> list[np.ndarray]:
    """What either classifier sees of rows of features."""
    dense = (x[:, :DENSE] - middle) / spread
    named = np.zeros((len(x), NAMES))
    for column in x[:, DENSE:].T:
        named[np.arange(len(x)), column.astype(int)] += 1
    return [dense[:, :PAIRS + 3], np.column_stack([dense[:, PAIRS + 3:], named])]


def _inputs(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*more, "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, DENSE + 2 * MARKS)


def features(docs: DataFrame, key: str) -> DataFrame:
    """``(key, x)``: the features of each document as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([r.tobytes() for r in _features(batch)], pa.binary())], names=["key", "x"])

    kind = StructType([StructField("key", docs.schema[key].dataType), StructField("x", BinaryType())])
    return _inputs(docs, F.col(key).alias("key")).mapInArrow(run, kind).withColumnRenamed("key", key)


def _enough(x: np.ndarray, fit: np.ndarray, truth: np.ndarray) -> list[float]:
    """How sure of label 0 and of label 1 a classifier has to be to be right on the labelled rows ``x``; 2 where it never is."""
    out = []
    for label in (0, 1):
        p = logistic.probability(x, fit)
        sure = p if label else 1 - p
        order = np.argsort(-sure, kind="stable")
        right = np.cumsum(truth[order] == label) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= RIGHT)
        enough = enough[enough >= 19]
        out.append(float(sure[order[enough[-1]]]) if len(enough) else 2.0)
    return out


def taught(views: list[np.ndarray], lessons: list[tuple[list[np.ndarray], list[list[float]]]]) -> np.ndarray:
    """The label that each view was first given by the other for each row, -1 for none."""
    out = np.full((2, len(views[0])), -1)
    for fits, limits in lessons:
        for k in (0, 1):
            p = logistic.probability(views[k], fits[k])
            label = np.where(p >= max(0.5, limits[k][1]), 1, np.where(1 - p >= max(0.5, limits[k][0]), 0, -1))
            out[1 - k] = np.where(out[1 - k] < 0, label, out[1 - k])
    return out


def _lesson_sums(pool: DataFrame, middle: np.ndarray, spread: np.ndarray, lessons: list, fits: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, np.ndarray]]:
    """For each view and label, how many documents of ``pool`` were taught and the sums of their slopes."""
    shared = pool.sparkSession.sparkContext.broadcast((middle, spread, lessons, fits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, spread, lessons, fits = shared.value
        sums = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            views = _views(_matrix(batch["x"]), middle, spread)
            for k, given in enumerate(taught(views, lessons)):
                for label in (0, 1):
                    if (rows := given == label).any():
                        new = np.append(logistic.slopes(views[k][rows], np.full(rows.sum(), label), fits[k]).ravel(), rows.sum())
                        sums[k, label] = sums.get((k, label), 0) + new
        for (k, label), values in sums.items():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), 2 * k + label)), pa.array(at), pa.array(values[at])], names=["part", "at", "value"])

    found = columns(pool.select("x").mapInArrow(run, "part long, at long, value double").groupBy("part", "at").agg(F.sum("value").alias("value")))
    out = {}
    for part in np.unique(found["part"]).tolist():
        here, n = found["part"] == part, len(fits[part // 2])
        values = np.zeros((n + 1) * n + 1)
        values[found["at"][here]] = found["value"][here]
        out[part // 2, part % 2] = values[-1], values[:-1].reshape(n + 1, n)
    return out


def learn(sample: DataFrame, pool: DataFrame) -> Views:
    """Fit the views on ``sample``, the features ``x`` of documents with ``quality`` 1 or 0, and ``pool``, those of all unlabelled ones.

    The sample is brought to one place; pass at most about ``MAX_LABELLED``
    documents. The pool may have any size and is read several times.
    """
    table = sample.select(F.col("quality").cast("int").alias("quality"), "x").orderBy("x", "quality").toArrow()
    x, y = _matrix(table["x"]).astype(float), table["quality"].to_numpy().astype(int)
    middle = x[:, :DENSE].mean(axis=0) if len(x) else np.zeros(DENSE)
    spread = x[:, :DENSE].std(axis=0) + 1e-3 if len(x) else np.ones(DENSE)
    views = _views(x, middle, spread)
    apart = np.arange(len(y)) % 4 == 0
    seen, truth = [v[~apart] for v in views], y[~apart]
    fits = [logistic.fit(v, truth.astype(float), ridge=RIDGE, steps=8) for v in seen]
    lessons = []
    for _ in range(ROUNDS if 0 < truth.sum() < len(truth) else 0):
        lessons.append((fits, [_enough(v[apart], fit, y[apart]) for v, fit in zip(views, fits)]))
        for _ in range(STEPS):
            sums = [logistic.slopes(v, truth, fit) for v, fit in zip(seen, fits)]
            for (k, label), (n, more) in _lesson_sums(pool, middle, spread, lessons, fits).items():
                # Together, given labels weigh no more than the true ones of their kind.
                sums[k] = sums[k] + more * min(1.0, (truth == label).sum() / n)
            fits = [logistic.step(fit, s, RIDGE) for fit, s in zip(fits, sums)]
    both = np.column_stack([v[apart] @ f[:-1] + f[-1] for v, f in zip(views, fits)]).clip(-15, 15)
    return Views(middle, spread, fits, logistic.fit(both, y[apart].astype(float)))


def score(docs: DataFrame, views: Views, key: str = "doc_id") -> DataFrame:
    """``(key, score)``: the chance that a document is good, for null and empty texts too. ``key`` may be a column of any type."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            both = np.column_stack([x @ f[:-1] + f[-1] for x, f in zip(_views(_features(batch), views.middle, views.spread), views.fits)])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(logistic.probability(both.clip(-15, 15), views.joint))], names=["key", "score"])

    kind = StructType([StructField("key", docs.schema[key].dataType), StructField("score", DoubleType())])
    return _inputs(docs, F.col(key).alias("key")).mapInArrow(run, kind).withColumnRenamed("key", key)
