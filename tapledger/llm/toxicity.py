"""Toxicity scores from two class-conditional language models.

One model is counted on toxic, one on ordinary texts. Both use Kneser-Ney
smoothing: a fixed discount is taken from every count, and what it frees
goes to the next lower order, from a word to its beginning and from there
to a distribution that both classes share. As always with this smoothing,
an expression counts once for each context it appears in; the contexts are
whole texts, and the shared counts come from all texts of the corpus. A
rare word is therefore equally likely in both classes. A text is scored by
the run of words whose mean log-likelihood ratio is highest, so a long text
is judged by the same measure as a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tapledger.llm import logistic
from tapledger.llm.arrow import slabs
from tapledger.llm.frames import columns, cut, part_of
from tapledger.llm.words import PUNCTUATION, flat_text, word_hashes

# Bytes of a word that stand for it in the lower order.
STEM = 5
DISCOUNT = 2.0
# Words in a run whose log-likelihood ratios are averaged.
RUN = 5
# Labelled texts to learn from, at most about.
MAX_LABELLED = 20_000
# Log-odds of being toxic for all texts when there are no labels to learn from.
UNKNOWN = -3.0


@dataclass
class Models:
    """Known expressions (hashes in order), and for each order and class how much likelier than in the shared counts."""

    known: np.ndarray
    above: np.ndarray  # 2 classes x expressions, without what the lower order adds
    left: np.ndarray   # 2 orders x 2 classes: what the discount frees
    fit: np.ndarray | None = None


def _expressions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of their beginnings (always odd and even), and where each text starts."""
    data, rows = flat_text(batch["text"])
    words, starts = word_hashes(data, rows, PUNCTUATION)
    stems, _ = word_hashes(data, rows, PUNCTUATION, STEM)
    return words | np.uint64(1), stems & ~np.uint64(1), starts


def _once_a_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def _class_counts(labelled: DataFrame) -> DataFrame:
    """For each expression, in how many texts of either class it appears; hash 0 and 1 hold the sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            words, stems, starts = _expressions(batch)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False) == 1
            text = np.repeat(np.arange(len(toxic)), np.diff(starts))
            hashes, text = _once_a_text(np.concatenate([words, stems]), np.concatenate([text, text]))
            found, at = np.unique(hashes, return_inverse=True)
            n = [np.bincount(at[toxic[text] == k], minlength=len(found)) for k in (False, True)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n[0]), pa.array(n[1])], names=["hash", "ordinary", "toxic"])

    return (labelled.select("text", "toxic").mapInArrow(run, "hash long, ordinary long, toxic long")
            .groupBy("hash").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """In how many of all texts each expression appears; hash 0 (beginnings) and 1 (words) hold the sums over all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            words, stems, starts = _expressions(batch)
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            for total, hashes in enumerate((stems, words)):
                found, n = np.unique(_once_a_text(hashes, text)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(found.view(np.int64), total)), pa.array(np.append(n, n.sum()))], names=["hash", "n"])

    return docs.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def evidence(batch: pa.RecordBatch, models: Models) -> np.ndarray:
    """Per text, the highest mean log-likelihood ratio of any run of words, and that of the whole text."""
    words, stems, starts = _expressions(batch)

    def above(hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(models.known, hashes), len(models.known) - 1)
        return models.above[:, at] * (models.known[at] == hashes)

    lower = above(stems) + models.left[1][:, None]
    ratio = above(words) + models.left[0][:, None] * lower
    sums = np.concatenate([[0.0], np.cumsum(np.log(ratio[1] / ratio[0]))])
    ends = np.repeat(starts[1:], np.diff(starts))
    at = np.arange(len(ends))
    runs = (sums[np.minimum(at + RUN, ends)] - sums[at]) / RUN
    filled = np.flatnonzero(np.diff(starts))
    out = np.zeros((batch.num_rows, 2))
    if len(filled):
        out[filled, 0] = np.maximum.reduceat(runs, starts[filled])
        out[filled, 1] = (sums[starts[filled + 1]] - sums[starts[filled]]) / np.diff(starts)[filled]
    return out


def _measured(docs: DataFrame, models: Models, names: list[str], keep: list[str], finish: Callable) -> DataFrame:
    """The ``keep`` columns and the doubles that ``finish`` makes of each text's evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, finish(evidence(batch, shared.value)))], names=[*keep, *names])

    kind = StructType([*(docs.schema[c] for c in keep), *(StructField(n, DoubleType()) for n in names)])
    return docs.select(*keep, "text").mapInArrow(run, kind)


def learn(labelled: DataFrame, docs: DataFrame) -> Models:
    """Fit both models on ``labelled`` (``doc_id, text, toxic``) and the shared counts on the texts of ``docs``.

    Three quarters of the labelled texts are counted; the rest shows how
    evidence turns into a chance, or all of them if the rest lacks a label.
    Rows with a null label are left out. Without texts of both labels nothing
    tells toxic texts apart, and every text gets the same score below 0.5.
    Pass at most about ``MAX_LABELLED`` texts.
    """
    labelled = cut(labelled.where(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic", part_of(0.75, "doc_id").alias("counted")))
    counts = cut(_class_counts(labelled.where("counted")))
    frequent = counts.where((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT))
    # Rarer expressions are left to the lower order whole, so that the models need not hold them.
    totals = docs.sparkSession.createDataFrame([(0, 0, 0), (1, 0, 0)], counts.schema)
    table = columns(frequent.unionByName(totals).join(_corpus_counts(docs), "hash", "left").select("hash", "ordinary", "toxic", F.coalesce("n", F.lit(0)).alias("n")))
    texts = [max(1, int(table["n"][table["hash"] == k].sum())) for k in (0, 1)]
    table = {name: values[(table["hash"] != 0) & (table["hash"] != 1)] for name, values in table.items()}
    least = F.least(F.lit(DISCOUNT), "ordinary"), F.least(F.lit(DISCOUNT), "toxic")
    sums = counts.groupBy((F.col("hash") % 2 != 0).alias("word")).agg(
        F.sum("ordinary"), F.sum("toxic"), F.sum(least[0]), F.sum(least[1])).collect()
    sums = {r["word"]: np.maximum(1e-9, np.array(r[1:], float).reshape(2, 2)) for r in sums}
    order = np.argsort(table["hash"].view(np.uint64))
    known = table["hash"].view(np.uint64)[order] if len(order) else np.zeros(1, np.uint64)
    n = np.array([table["ordinary"][order], table["toxic"][order]], float) if len(order) else np.zeros((2, 1))
    corpus = np.maximum(DISCOUNT, table["n"][order]) if len(order) else np.full(1, DISCOUNT)
    word = (known % np.uint64(2)).astype(bool)
    totals = np.where(word, *(sums.get(k, np.ones((2, 2)))[0][:, None] for k in (True, False)))
    share = corpus / np.where(word, texts[1], texts[0])
    left = np.array([s[1] / s[0] if (s := sums.get(k)) is not None else np.ones(2) for k in (True, False)])
    models = Models(known, np.maximum(n - DISCOUNT, 0) / totals / share, np.maximum(left, 1e-3))
    for part in ("not counted", "true"):
        seen = columns(_measured(labelled.where(part), models, ["best", "mean"], ["toxic"], lambda x: x.T))
        toxic = seen["toxic"] == 1
        if toxic.any() and not toxic.all():
            models.fit = logistic.fit(np.column_stack([seen["best"], seen["mean"]]), toxic.astype(float), ridge=0.01)
            return models
    models.fit = np.array([0.0, 0.0, UNKNOWN])
    return models


def score(docs: DataFrame, models: Models, key: str = "doc_id") -> DataFrame:
    """``(key, score)``: the chance that a text is toxic, for null and empty texts too. ``key`` may be a column of any type."""
    return _measured(docs, models, ["score"], [key], lambda x: [logistic.probability(x, models.fit)])
