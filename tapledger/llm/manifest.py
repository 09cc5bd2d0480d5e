"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that it is part of it.

Every group of rows has a tree of its own, and the trees' tops are the leaves
of a last tree. On each level all nodes are joined with their siblings, whose
places follow from a node's own; the first node of each run then emits the
parent. Proofs are handed down from the tops to the leaves, one join a level.

A digest is a SHA-256. Inside the frames it has 32 bytes; where digests are
hashed again, they count as lower-case hexadecimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.frames import cut, shared_folder, small
from tapledger.llm.order import numbered

# Nodes whose proofs, of up to some 2 KB each, may be sent to every executor.
BROADCAST_PROOFS = 2_048
# Nodes of a level that one task takes, and levels that one query hands proofs down before they are written.
TASK_NODES = 16_384
STEPS = 4
NO_PROOF = "cast(array() as array<binary>)"


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table. A checkpoint would keep what Spark infers about its columns, which doubles with every level."""
    folder = shared_folder(df.sparkSession, "manifest")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text(digests: Column) -> Column:
    """One or more digests as hexadecimal text."""
    return F.lower(F.hex(digests))


def digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def record(*columns: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else as its length in bytes, a colon and the value."""
    parts = []
    for c in columns:
        value = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


def _slots(at: Column, arity: int) -> list[Column]:
    """The places of a node's siblings."""
    if arity == 2:
        return [at.bitwiseXOR(F.lit(1))]
    slot = at % arity
    return [at - slot + (slot + offset) % arity for offset in range(1, arity)]


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``others``: the digests of the rest of each node's run end to end, from left to right."""
    # Merged, as broadcasting would pass every level through the driver.
    others = nodes.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("digest").alias("_digest")).hint("merge")
    found = nodes
    for n, place in enumerate(_slots(F.col("at"), arity)):
        found = found.withColumn("_place", place).join(others, (F.col("_tree") == F.col("tree")) & (F.col("_at") == F.col("_place")), "left")
        found = found.withColumn(f"_other{n}", F.when(F.col("_at").isNotNull(), F.struct("_at", "_digest"))).drop("_tree", "_at", "_digest", "_place")
    runs = [f"_other{n}" for n in range(arity - 1)]
    run = F.array_sort(F.array_compact(F.array(*runs)))
    return found.withColumn("others", F.aggregate(run, F.lit(b""), lambda all_, x: F.concat(all_, x["_digest"]))).drop(*runs)


def _grow(leaves: DataFrame, rows: int, trees: int, most: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``leaves`` (``tree, at, n, digest``), from the lowest, and each tree's top.

    ``n`` is the number of nodes that the tree has on the level, at most ``most``. Levels hold ``others`` too, and no
    tree that has a single node left. There are ``rows`` leaves in all.
    """
    levels, nodes, tops = [], leaves, leaves.where("n = 1").select("tree", "digest")
    while most > 1:
        nodes = nodes.where("n > 1")
        level = _stored(_with_siblings(nodes.coalesce(1) if rows <= TASK_NODES else nodes, arity))
        level = level.coalesce(1) if rows <= TASK_NODES else level
        levels.append(level)
        nodes = level.where(F.col("at") % arity == 0).select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            digest(text(F.concat("digest", "others"))).alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
        most, rows = -(-most // arity), rows // arity + trees
    return levels, _stored(tops.coalesce(1) if trees <= TASK_NODES else tops)


def _hand_down(levels: list[DataFrame], arity: int) -> DataFrame:
    """The lowest level with ``proof``: the siblings on each node's way up, one entry a level."""
    paths = levels[-1].withColumn("proof", F.array("others"))
    for step, (above, level) in enumerate(zip(levels[:0:-1], levels[-2::-1]), 1):
        up = paths.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("proof").alias("_proof"))
        up = F.broadcast(up) if above.count() <= BROADCAST_PROOFS else up.hint("merge")
        paths = level.join(up, (F.col("_tree") == F.col("tree")) & (F.col("_at") == F.expr(f"at div {arity}")), "left").withColumn(
            "proof", F.concat(F.array("others"), F.coalesce("_proof", F.expr(NO_PROOF)))).drop("_tree", "_at", "_proof")
        paths = _stored(paths) if step % STEPS == 0 else paths
    return paths.drop("others")


def _trees(leaves: DataFrame, rows: int, trees: int, most: int, arity: int) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their ``proof``, and the top of each tree."""
    levels, tops = _grow(leaves, rows, trees, most, arity)
    alone = leaves.where("n = 1").withColumn("proof", F.expr(NO_PROOF))
    return _hand_down(levels, arity).unionByName(alone) if levels else alone, tops


def build(rows: DataFrame, by: str, order: str, leaf: Column, arity: int = 2) -> DataFrame:
    """The manifest of ``rows``: one row each, with

    ``row`` all columns of the row, ``leaf`` its digest, ``at`` its place in its group's tree, ``proof`` the siblings on
    the way up there, ``tree`` the group's place among the groups, ``subroot`` the top of its tree, ``top_proof`` the
    siblings on the way from there, and ``root``, the same for all rows.

    Rows form groups by column ``by`` and are ordered by column ``order``, nulls first; repeated rows each have a leaf.
    ``arity`` neighbouring nodes become one; the last run of a level may be shorter. Without rows the result is empty.
    """
    found = rows.select(F.struct(*rows.columns).alias("row"), F.col(by).alias("by"), F.col(order).alias("order"), leaf.alias("digest"))
    found = cut(numbered(found, ["by"], ["order", "digest"]))
    groups = cut(numbered(found.groupBy("by").agg(F.max("size").alias("n")), [], ["by"]))
    trees, leaves, most = groups.agg(F.count("*"), *[F.coalesce(c, F.lit(0)) for c in (F.sum("n"), F.max("n"))]).first()
    numbers = small(groups.select(F.col("by").alias("_by"), F.col("position").alias("tree")), trees)
    numbered_leaves = found.join(numbers, F.col("by").eqNullSafe(F.col("_by"))).select(
        "row", "tree", F.col("position").alias("at"), F.col("size").alias("n"), "digest")
    proven, tops = _trees(numbered_leaves, leaves, trees, most, arity)
    tops, root = _trees(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                    F.lit(trees).cast("long").alias("n"), "digest"), trees, 1, trees, arity)
    root = root.first()
    tops = tops.select(F.col("at").alias("_tree"), F.col("digest").alias("subroot"), F.col("proof").alias("top_proof"))
    return proven.join(F.broadcast(tops) if trees <= BROADCAST_PROOFS else tops, F.col("tree") == F.col("_tree")).select(
        "row", F.col("digest").alias("leaf"), "at", "proof", "tree", "subroot", "top_proof",
        F.lit(bytes(root.digest) if root else None).cast("binary").alias("root"))


def fold(leaf: Column, at: Column, proof: Column, arity: int = 2) -> Column:
    """The top of the tree that follows from a ``leaf`` at place ``at`` and its ``proof``."""
    def up(node: Column, others: Column) -> Column:
        left = (node["at"] % arity * 32).cast("int")
        run = F.concat(F.substring(others, 1, left), node["digest"], F.substring(others, left + 1, F.length(others)))
        return F.struct(digest(text(run)).alias("digest"), F.floor(node["at"] / arity).alias("at"))
    return F.aggregate(proof, F.struct(leaf.alias("digest"), at.alias("at")), up)["digest"]
