"""The tree of all beginnings that conversations share, to see what caching them would save.

Equal conversations are first collapsed into one weighted sequence, so only
distinct sequences are expanded into their prefixes. A prefix is known by
its length and by the hashes of its turns, places included, combined with
exclusive or. Long conversations are worked on in segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.frames import cut, small
from tapledger.llm.order import numbered

# Turns of a conversation that one task follows at a time, and ids that are hashed at a time.
SEGMENT = 1024
# With more children than this, a node's children are not gathered to look up their parent.
MANY_CHILDREN = 10_000

NODE = ["depth", "a", "b"]


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, size, role, text`` of all turns: their places from 0 by turn, and the conversation's turns.

    Rows without a turn number come first, equal numbers are ordered by role and text, a null role or text is empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return numbered(turns, ["conv_id"], ["turn", "role", "text"]).drop("turn")


def _running(turns: DataFrame) -> DataFrame:
    """Each turn with its hashes ``h, i``, those of the prefix that it ends, ``a, b``, and the characters up to its end."""
    turns = turns.select("conv_id", "position", F.expr(f"position div {SEGMENT}").alias("segment"), F.length("text").cast("long").alias("chars"),
                         F.xxhash64("position", "role", "text").alias("h"), F.xxhash64(F.lit("b"), "text", "role", "position").alias("i"))
    upto = Window.partitionBy("conv_id", "segment").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    turns = cut(turns.select("*", F.bit_xor("h").over(upto).alias("a"), F.bit_xor("i").over(upto).alias("b"), F.sum("chars").over(upto).alias("end")))
    sums = turns.groupBy("conv_id", "segment").agg(F.bit_xor("h").alias("a"), F.bit_xor("i").alias("b"), F.sum("chars").alias("end"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv_id", "segment", *[f(c).over(before).alias(f"{c}0") for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "end"))])
    sums, zero = small(cut(sums.where("segment > 0"))), F.lit(0).cast("long")
    return turns.join(sums, ["conv_id", "segment"], "left").select(
        "conv_id", "segment", "position", "chars", "h", "i", *[F.col(c).bitwiseXOR(F.coalesce(f"{c}0", zero)).alias(c) for c in "ab"],
        (F.col("end") + F.coalesce("end0", zero)).alias("end"))


def _segments(sequences: DataFrame) -> DataFrame:
    """One row for each segment of a sequence, so that joins with its turns have no key with more than a segment of them."""
    return sequences.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"greatest(length - 1, 0) div {SEGMENT}"))))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each sequence's ids, which arrive in order and in pieces."""
    last, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, ids in zip(batch["conv_id"].to_pylist(), batch["ids"].to_pylist()):
            if key == last:
                digest.update(b",")
            else:
                if digest:
                    keys.append(last)
                    found.append(digest.hexdigest())
                last, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(found, pa.string())], ["conv_id", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([last], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "ends_sha256"])


def _ends(whole: DataFrame, sequences: DataFrame) -> DataFrame:
    """Per sequence, by its ``conv_id``, the digest of the ids of all conversations equal to it, joined by commas in order.

    A digest depends on the order of all ids, so one task takes a sequence's ids, piece after piece and never all at once.
    """
    members = whole.select(F.col("conv_id").alias("member"), F.col("length").alias("depth"), "a", "b").join(
        small(sequences.select("conv_id", F.col("length").alias("depth"), "a", "b")), NODE)
    pieces = members.groupBy("conv_id", F.floor(F.col("member") / SEGMENT).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "ids").mapInArrow(
        _id_digests, "conv_id long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; ``n_children`` is known. A node with very many children is sent to them."""
    parents = nodes.where("n_children > 0").select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                                                   F.col("a").alias("above_a"), F.col("b").alias("above_b"), "n_children")
    key = ["depth", "above_a", "above_b"]
    large = small(parents.where(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    others = parents.where(F.col("n_children") <= MANY_CHILDREN).drop("n_children")
    return nodes.join(large, key).unionByName(nodes.join(large, key, "left_anti").join(others, key, "left"))


def prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` holds ``conv_id, position, role, text`` with places from 0 and no gaps or nulls; ``ids`` may name all
    conversations as ``conv_id``, for those without turns. A node's members are the conversations that start with it.

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id`` (null
    for the empty beginning), ``n_convs`` the members, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes
    without children below it (or itself), ``saved_chars`` the characters that need not be read again below it, its own
    last turn included, if each node is read once, and ``ends_sha256`` the digest of the members that end there. Without
    conversations the result is empty.
    """
    rows, zero = cut(_running(turns)), F.lit(0).cast("long")
    whole = rows.groupBy("conv_id").agg(F.count("*").alias("length"), F.bit_xor("h").alias("a"), F.bit_xor("i").alias("b"), F.sum("chars").alias("total"))
    if ids is not None:
        whole = ids.select("conv_id").distinct().join(whole, "conv_id", "left").select("conv_id", *[F.coalesce(c, zero).alias(c) for c in whole.columns[1:]])
    whole = cut(whole)
    sequences = cut(whole.groupBy("length", "a", "b").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.max("total").alias("total")))

    paths = rows.join(small(_segments(sequences.select("conv_id", "length", "weight", "total"))), ["conv_id", "segment"]).select(
        "conv_id", "segment", "length", "weight", "total", (F.col("position") + 1).alias("depth"), "a", "b",
        F.col("a").bitwiseXOR(F.col("h")).alias("above_a"), F.col("b").bitwiseXOR(F.col("i")).alias("above_b"), (F.col("end") - F.col("chars")).alias("start"))
    start = {c: zero for c in ("segment", "depth", "a", "b", "above_a", "above_b", "start")}
    paths = cut(paths.unionByName(sequences.select("conv_id", "length", "weight", "total").withColumns(start)))

    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.withColumnRenamed("length", "depth").join(inner, NODE, "left_anti")
    nodes = cut(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"),
        F.min("start").alias("start"), F.sum(F.col("weight") * (F.col("total") - F.col("start"))).alias("all_chars")))

    # Every node belongs to its smallest member's sequence, which owns all nodes of its path from one on. So the nodes
    # below a node are the owned parts of the sequences that pass through it.
    owned = nodes.groupBy("conv_id").agg(F.min("start").alias("owned_from"))
    parts = sequences.select("conv_id", "length").join(owned, "conv_id", "left").join(
        leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left")
    below = paths.join(small(cut(_segments(parts).drop("length"))), ["conv_id", "segment"]).groupBy(*NODE).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.when(F.col("owned_from").isNull(), 0).otherwise(F.col("total") - F.greatest("owned_from", "start"))).alias("own_chars"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    ends = sequences.select("conv_id", F.col("length").alias("depth"), "a", "b").join(_ends(whole, sequences), "conv_id").drop("conv_id")
    nodes = cut(nodes.join(below, NODE).join(children, NODE, "left").join(ends, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)))
    return _with_parents(nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("all_chars") - F.col("own_chars")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
