"""Nearest neighbours of a set of query vectors among all vectors.

Queries and candidates meet as blocks. In each pair of blocks, products of
8-bit copies give all distances with a bound on their error; only pairs that
may be among the nearest are measured again on the original vectors.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.vectors import matrix, usable

CANDIDATE_BLOCK = 2_048
QUERY_BLOCK = 2_048


def _eighth(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components as whole numbers up to 127, their scale, and the length of what rounding lost."""
    scale = np.maximum(np.abs(x).max(axis=1) / 127, 1e-300)
    whole = np.rint(x / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, float, int]]:
    """``(query, distance, vector)``: each query's ``k`` nearest of the block, itself left out."""
    out = []
    whole, scale, lost = _eighth(rows)
    size = np.linalg.norm(rows, axis=1)
    whole = whole.T.astype(np.float32 if rows.shape[1] < 1000 else np.float64)  # exact: sums stay below 2 ** 24
    for a in range(0, len(queries), 256):
        part = queries[a:a + 256]
        q_whole, q_scale, q_lost = _eighth(part)
        q_size = np.linalg.norm(part, axis=1)
        product = (q_whole.astype(whole.dtype) @ whole) * (q_scale[:, None] * scale)
        square = q_size[:, None] ** 2 + size ** 2 - 2 * product
        slack = 2 * (q_size[:, None] * lost + (size + lost) * q_lost[:, None]) + 1e-6 * (q_size[:, None] + size) ** 2
        square[query_ids[a:a + 256, None] == ids] = np.inf
        upper = square + slack
        most = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(part), np.inf)
        for i, limit in enumerate(most):
            left = np.flatnonzero((square[i] - slack[i] <= limit) & np.isfinite(square[i]))
            distance = np.sqrt(((rows[left] - part[i]) ** 2).sum(axis=1))
            best = heapq.nsmallest(k, zip(distance.tolist(), ids[left].tolist()))
            out += [(int(query_ids[a + i]), d, v) for d, v in best]
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest other vectors by Euclidean distance, nearest first.

    Ties go to the smaller id; with fewer candidates there are fewer rows.
    Vectors that are null, zero or not finite and rows without a key take no
    part; vectors of different lengths never meet. Keys should be unique:
    rows that share a query's key are not its neighbours.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"), is_query.alias("query"))
    count = rows.agg(F.count("*"), F.count_if("query")).first()
    stripes, blocks = max(1, ceil(count[0] / CANDIDATE_BLOCK)), max(1, ceil(count[1] / QUERY_BLOCK))
    own = F.pmod(F.xxhash64("id"), F.lit(stripes)).cast("int"), F.pmod(F.xxhash64("id", F.lit("query")), F.lit(blocks)).cast("int")
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (stripes, blocks)]
    dealt = rows.select("id", "v", F.lit(False).alias("query"), own[0].alias("stripe"), every[1].alias("block")).unionByName(
        rows.where("query").select("id", "v", "query", every[0].alias("stripe"), own[1].alias("block")))

    def meet(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        sides = [table.filter(pa.array(side)) for side in (query, ~query)]
        found = nearest_in_block(*(f(s[c]) for s in sides for c, f in (("v", matrix), ("id", lambda x: x.to_numpy()))), k) if all(map(len, sides)) else []
        query_id, score, vec_id = map(list, zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    found = dealt.withColumn("length", F.size("v")).groupBy("stripe", "block", "length").applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
