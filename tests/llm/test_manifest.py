"""Manifests against a plain tree built in memory; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tapledger.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, arity):
    """The top of a tree and the other members of each leaf's runs on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k - k % arity:k - k % arity + arity]
            proofs[i].append("".join(run[:k % arity] + run[k % arity + 1:]))
        at = [k // arity for k in at]
        nodes = [h(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_plain_tree(spark, arity):
    groups = {None: 1, "": 2, "a": 13, "z": 9, "é": 3}
    # Columns named like the manifest's own must not disturb it.
    rows = [(g, n, f"text {n}" if n % 3 else None, 7, 8) for g, size in groups.items() for n in range(size)]
    df = spark.createDataFrame(rows, "lang string, id long, text string, tree int, digest int")
    made = manifest.build(df, "lang", "id", manifest.record(F.col("lang"), F.col("text")), arity)
    back = manifest.fold(manifest.fold(F.col("leaf"), F.col("at"), F.col("proof"), arity), F.col("tree"), F.col("top_proof"), arity)
    got = {(r.row.lang, r.row.id): (r.leaf.hex(), [p.hex() for p in r.proof], r.subroot.hex(), [p.hex() for p in r.top_proof], r.root.hex(), r.back.hex())
           for r in made.withColumn("back", back).collect()}

    def field(v):
        return "-" if v is None else f"{len(v.encode())}:{v}"
    leaves = {g: [h(field(g), field(r[2])) for r in rows if r[0] == g] for g in groups}
    tops = {g: tree(nodes, arity) for g, nodes in leaves.items()}
    root, above = tree([top for top, _ in tops.values()], arity)
    want = {(g, n): (leaves[g][n], tops[g][1][n], tops[g][0], up, root, root) for (g, size), up in zip(groups.items(), above) for n in range(size)}
    assert got == want


def test_empty_tables_equal_rows_and_rows_without_order(spark):
    df = spark.createDataFrame([(None, None, None)] * 3, "lang string, id long, text string")
    leaf = manifest.record(F.col("text"))
    assert manifest.build(df.limit(0), "lang", "id", leaf).count() == 0
    made = manifest.build(df, "lang", "id", leaf).collect()
    top = h(h(h("-"), h("-")), h(h("-")))
    assert sorted(r["at"] for r in made) == [0, 1, 2] and {r.root.hex() for r in made} == {top}
