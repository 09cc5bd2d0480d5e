"""Conversations brought into a legal order of roles at least cost, and rendered.

A conversation may open with a system turn; user and assistant then take
turns. Where the roles say otherwise, a turn is merged with the one before,
gets another role, or an empty turn is put in before it. Dynamic programming
over the last role finds the cheapest repair. Long conversations are cut
into segments: each is first solved for every role it may begin with, and
the solutions are chained, so that no task has to hold a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tapledger.llm.frames import cut

ROLES = ("", "system", "user", "assistant")  # "" before the first turn
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5  # NAME: a role for a turn that has none of the three
SEGMENT = 2_000
OPEN, CLOSE = "<|im_start|>{}\n", "\n<|im_end|>\n"


def _choices(last: str, role: str | None) -> Iterator[tuple[float, str, str, str]]:
    """``(cost, role, repair, role of an inserted turn)`` for a turn that follows a turn of role ``last``."""
    named = role in ROLES[1:]
    for new in ROLES[1:]:
        change = 0.0 if role == new else RELABEL if named else NAME
        repair = "relabel" if change else "keep"
        if new in NEXT[last]:
            yield change, new, repair, ""
        elif new == last:
            yield change + MERGE, new, "merge", ""
        elif not change:
            for between in NEXT[last]:
                if new in NEXT[between]:
                    yield INSERT, new, "insert", between


CHOICES = {(last, role): sorted(_choices(last, role)) for last in ROLES for role in (*ROLES[1:], None)}


def solve(roles: list[str | None], first: str) -> list[dict[str, tuple]]:
    """After each turn, the least cost for each last role, and the choice and role it comes from."""
    states, out = {first: (0.0,)}, []
    for role in roles:
        reached: dict[str, tuple] = {}
        for last, (cost, *_) in states.items():
            for more, new, repair, between in CHOICES[last, role if role in ROLES[1:] else None]:
                if new not in reached or cost + more < reached[new][0]:
                    reached[new] = (cost + more, last, repair, between)
        out.append(states := reached)
    return out


def repairs(roles: list[str | None], first: str = "", end: str | None = None) -> list[tuple[str, str, str]]:
    """``(role, repair, role of an inserted turn)`` for each turn; ties go to the earlier role in ``ROLES``."""
    solved = solve(roles, first)
    role = end or min(solved[-1], key=lambda r: (solved[-1][r][0], ROLES.index(r)))
    out = []
    for states in reversed(solved):
        _, last, repair, between = states[role]
        out.append((role, repair, between))
        role = last
    return out[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _segments(batches: Iterator[pa.RecordBatch], by: tuple[str, ...]) -> Iterator[tuple[tuple, list[dict]]]:
    """Runs of sorted rows that agree in ``by``, also across batches."""
    rows = _rows(batches)
    return ((key, list(run)) for key, run in groupby(rows, lambda row: tuple(row[c] for c in by)))


def _borders(turns: DataFrame) -> DataFrame:
    """``conv, segment, first, end``: with which roles the segments of long conversations begin and end."""
    long = turns.groupBy("conv").agg(F.min("segment").alias("least"), F.max("segment").alias("most")).where("least < most").select("conv")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, segment), rows in _segments(batches, ("conv", "segment")):
            roles = [r["role"] for r in rows]
            costs = [(first, end, s[0]) for first in ROLES for end, s in solve(roles, first)[-1].items()]
            yield pa.RecordBatch.from_pylist([{"conv": conv, "segment": segment, "first": f, "end": e, "cost": c} for f, e, c in costs])

    def chained(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["segment"])
        states, steps = {"": 0.0}, []
        for segment, run in groupby(rows, lambda r: r["segment"]):
            reached: dict[str, tuple] = {}
            for r in sorted(run, key=lambda r: ROLES.index(r["first"])):
                if r["first"] in states and (r["end"] not in reached or states[r["first"]] + r["cost"] < reached[r["end"]][0]):
                    reached[r["end"]] = (states[r["first"]] + r["cost"], r["first"])
            steps.append((segment, reached))
            states = {role: cost for role, (cost, _) in reached.items()}
        role, out = min(states, key=lambda r: (states[r], ROLES.index(r))), []
        for segment, reached in reversed(steps):
            out.append({"conv": rows[0]["conv"], "segment": segment, "first": reached[role][1], "end": role, "last": len(out) == 0})
            role = reached[role][1]
        return pa.Table.from_pylist(out)

    rows = turns.select("conv", "segment", "turn", "role", "text").join(long, "conv").repartition("conv", "segment").sortWithinPartitions("conv", "segment", "turn", "role", "text")
    return rows.drop("text").mapInArrow(solved, "conv string, segment long, first string, end string, cost double").groupBy("conv").applyInArrow(
        chained, "conv string, segment long, first string, end string, last boolean")


def format_chats(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per turn: ``(key, turn, role, repair, rendered)``.

    The ``rendered`` pieces of a conversation, in the order of ``turn``, make
    up its text; a piece also holds the empty turn put in before it and the
    marker that ends the turn before. Rows with the same turn number follow
    each other by role and text. A null text is empty, and an unknown or null
    role is chosen. A row without a conversation or a turn number has no
    neighbours and is rendered as a conversation of its own.
    """
    named = turns.select(F.col(key).alias("id"), F.col(key).cast("string").alias("conv"), F.floor(F.col("turn") / SEGMENT).cast("long").alias("segment"),
                         F.col("turn").cast("long").alias("turn"), "role", "text")
    known, lone = named.where("conv is not null and turn is not null"), named.where("conv is null or turn is null")
    borders = cut(_borders(known))
    rows = known.join(borders, ["conv", "segment"], "left") if not borders.isEmpty() else known.selectExpr(
        "*", "string(null) first", "string(null) end", "boolean(null) last")
    lone = lone.selectExpr("*", "string(null) first", "string(null) end", "boolean(null) last")

    def render(runs: Iterator[list[dict]]) -> Iterator[pa.RecordBatch]:
        out = []
        for run in runs:
            first, end, last = run[0]["first"], run[0]["end"], run[0]["last"]
            previous = first or ""
            for n, (row, (role, repair, between)) in enumerate(zip(run, repairs([r["role"] for r in run], previous, end))):
                text = row["text"] or ""
                if repair == "merge":
                    text = "\n" + text
                else:
                    text = (CLOSE if n or previous else "") + (OPEN.format(between) + CLOSE if between else "") + OPEN.format(role) + text
                if n == len(run) - 1 and last is not False:
                    text += CLOSE
                out.append({"id": row["id"], "turn": row["turn"], "role": role, "repair": repair, "rendered": text})
            if len(out) > 2_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("repair", pa.string()), ("rendered", pa.string())])
    kind = StructType([StructField("id", LongType()), StructField("turn", LongType()), *(StructField(n, StringType()) for n in ("role", "repair", "rendered"))])
    placed = rows.repartition("conv", "segment").sortWithinPartitions("conv", "segment", "turn", "role", "text").mapInArrow(
        lambda batches: render(run for _, run in _segments(batches, ("conv", "segment"))), kind)
    return placed.unionByName(lone.mapInArrow(lambda batches: render([row] for row in _rows(batches)), kind)).withColumnRenamed("id", key)
