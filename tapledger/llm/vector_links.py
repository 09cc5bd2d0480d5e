"""Near-duplicate vectors: all pairs of a label whose cosine reaches a threshold.

Vectors are turned onto their principal axes, which keeps every product.
Two close vectors lie close on the first axis, so a label is cut into
stripes along it and only tiles of neighbouring stripes meet. A tile adds up
products a few axes at a time and lets go of pairs as soon as the lengths of
what is left cannot lift them to the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.frames import cut, part_of
from tapledger.llm.vectors import matrix, usable
from tapledger.operators.components import components

TILE = 1_024
# Vectors that the axes are fitted on, at most about.
MAX_SAMPLE = 5_000
AXES = 8


def _axes(rows: DataFrame, count: int) -> dict[int, np.ndarray]:
    """For each vector length, the principal axes of a random sample, the strongest first."""
    sample = rows.where(part_of(min(1.0, MAX_SAMPLE / max(1, count)), F.lit("axes"), "id")).select("v", F.size("v").alias("length")).toArrow()
    out = {}
    for length in sample["length"].unique().to_pylist():
        x = matrix(sample.filter(pa.compute.equal(sample["length"], length))["v"])
        x /= np.linalg.norm(x, axis=1)[:, None]
        out[length] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return out


def close(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (of length 1, on principal axes) have a product of at least ``threshold``."""
    out = np.zeros((len(a), len(b)), bool)
    i, j = np.arange(len(a)), np.arange(len(b))
    product = np.zeros(out.shape)
    for at in range(0, a.shape[1], AXES):
        product += a[i, at:at + AXES] @ b[j, at:at + AXES].T
        rest = (np.linalg.norm(x[:, at + AXES:], axis=1) for x in (a[i], b[j]))
        alive = product + np.multiply.outer(*rest) >= threshold - 1e-9
        rows, columns = alive.any(axis=1), alive.any(axis=0)
        if not rows.any():
            return out
        i, j, product = i[rows], j[columns], product[np.ix_(rows, columns)]
    out[np.ix_(i, j)] = product >= threshold - 1e-9
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row connected with it."""
    root = np.full(len(links), -1)
    for start in np.flatnonzero(links.any(axis=1)):
        if root[start] < 0:
            edge = np.array([start])
            while len(edge):
                root[edge] = start
                edge = np.flatnonzero(links[edge].any(axis=0) & (root < 0))
    return root


def link_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row: how many others it links to, and the smallest key reachable.

    Rows with a null label or a vector that is null, zero or not finite link
    with nothing; vectors of different lengths never link. Equal vectors are
    compared as one and counted as many. A repeated key counts as another
    vector. Rows without a key get null as component.
    """
    rows = vectors.where(F.col(label).isNotNull() & F.col(key).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<float>").alias("v"))
    distinct = cut(rows.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    # A key may stand for several vectors, so each distinct vector gets a number of its own.
    distinct = cut(distinct.select("*", F.monotonically_increasing_id().alias("id")))
    axes = _axes(distinct, distinct.count())
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def first_axis(batches):
        for batch in batches:
            at, sizes = np.zeros(batch.num_rows, np.int64), batch["length"].to_numpy()
            for length in np.unique(sizes):
                x = matrix(batch["v"].filter(pa.array(sizes == length)))
                if length in axes:
                    at[sizes == length] = np.floor(x @ axes[length][:, 0] / np.linalg.norm(x, axis=1) / reach)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "label", "v", "copies", "length")), pa.array(at)], names=["id", "label", "v", "copies", "length", "stripe"])

    kind = distinct.schema["label"].dataType.simpleString()
    placed = cut(distinct.select("id", "label", "v", "copies", F.size("v").alias("length")).mapInArrow(
        first_axis, f"id long, label {kind}, v array<float>, copies long, length int, stripe long"))
    # Stripes are dealt into tiles; each tile meets those of its own stripe and of the next one.
    place = ["label", "length", "stripe"]
    tiles = cut(placed.groupBy(place).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    after = tiles.select("label", "length", (F.col("stripe") - 1).alias("stripe"), F.col("tiles").alias("next"))
    before = tiles.select("label", "length", (F.col("stripe") + 1).alias("stripe"), F.col("tiles").alias("previous"))
    known = placed.join(tiles.join(after, place, "left").join(before, place, "left"), place)
    known = known.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))

    def meetings(count: str, make) -> F.Column:
        n = F.coalesce(count, F.lit(0))
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), make)).otherwise(F.array().cast("array<struct<stripe:bigint,a:int,next:boolean,b:int,side:boolean>>"))

    def meeting(stripe, a, following: bool, b, side) -> F.Column:
        return F.struct(stripe.alias("stripe"), a.cast("int").alias("a"), F.lit(following).alias("next"), b.cast("int").alias("b"), side.alias("side"))

    tile, stripe = F.col("tile"), F.col("stripe")
    dealt = known.select("id", "label", "v", "copies", "length", F.explode(F.concat(
        meetings("tiles", lambda t: meeting(stripe, F.least(tile, t), False, F.greatest(tile, t), tile > t)),
        meetings("next", lambda t: meeting(stripe, tile, True, t, F.lit(False))),
        meetings("previous", lambda t: meeting(stripe - 1, t, True, tile, F.lit(True))))).alias("m")).select("*", "m.*").drop("m")

    def compare(table: pa.Table) -> pa.Table:
        x = matrix(table["v"])
        x = x / np.linalg.norm(x, axis=1)[:, None]
        turned = x @ axes[x.shape[1]] if x.shape[1] in axes else x
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        alone = not table["next"][0].as_py() and table["a"][0].as_py() == table["b"][0].as_py()
        left, right = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(~side), np.flatnonzero(side))
        links = np.zeros((len(ids),) * 2, bool)
        if len(left) and len(right):
            links[np.ix_(left, right)] = close(turned[left], turned[right], threshold)
            i, j = np.nonzero(links)
            # The sum of rounded products may stray by a hair; the last word is the plain cosine's.
            for a in range(0, len(i), 100_000):
                part = slice(a, a + 100_000)
                links[i[part], j[part]] = np.einsum("ij,ij->i", x[i[part]], x[j[part]]) >= threshold
            links |= links.T
            np.fill_diagonal(links, False)
        root = _roots(links)
        linked = np.flatnonzero(root >= 0)
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": (links[linked] @ copies).astype(np.int64)})

    found = cut(dealt.groupBy("label", "length", "stripe", "a", "next", "b").applyInArrow(compare, "a long, b long, links long"))
    counted = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = distinct.join(counted, "id", "left").join(components(found.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
    joined = cut(joined.select("label", "v", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("label", "v", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    every = vectors.select(F.col(key).cast("long").alias(key), F.when(usable(vector) & F.col(key).isNotNull(), F.col(label)).alias("label"), F.col(vector).cast("array<float>").alias("v"))
    component = F.coalesce("component_id", F.col(key))
    return every.join(classes, ["label", "v"], "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col(key) == component).alias("kept"))
