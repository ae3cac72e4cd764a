"""Repairing the turns of conversations at the least cost.

A chat model learns from conversations whose turns alternate: perhaps a system
turn, then user and assistant in pairs. Every conversation is a lattice of
nodes (turns read, last role written) whose arcs are edits with integer costs.
An auction finds the cheapest way through: a path grows from the start along
arcs that its node's price pays for, and shrinks wherever a price must rise
first. Once prices have settled, every arc of every cheapest way costs exactly
the difference of its ends' prices, so the first of these ways in the order
of the letters is read off node by node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import lookup, small
from txscore.session import cut_lineage

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 2, 2, 3, 1
# What was written last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Turns whose prices settle together, and turns for each task.
BLOCK = 8
TASK_TURNS = 200_000
NEVER = 1 << 60


def edits(state: int, initial: str, fault: str) -> list[tuple[str, int, int, int]]:
    """The arcs that leave ``state`` before a turn: letter, cost, turns read and
    the new state, in the order of the letters.

    ``initial`` is that of the turn's role and ``fault`` one of ``b``lank,
    ``d``uplicate, ``t``runcated or a space; both are empty behind the last turn.
    """
    arcs = [("D", DELETE, 1, state)] if initial else []
    arcs.append(("I", INSERT, 0, NEXT[state]))
    if initial and fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if initial == "s" and state == START:
            arcs.append(("K", KEEP + extra, 1, SYSTEM))
        elif initial == ROLE[NEXT[state]][0]:
            arcs.append(("K", KEEP + extra, 1, NEXT[state]))
        arcs.append(("R", REROLE + extra, 1, NEXT[state]))
    return arcs


def settle(arcs: list[list[list]], price: list[list[int]], origin: tuple[int, int]) -> int:
    """Raise prices until that of ``origin`` is the cost of the cheapest way from it.

    ``price`` has a row more than ``arcs``, whose prices are final. At every
    moment a node's price is at most an arc's cost plus the price of its end.
    """
    path = [origin]
    while path[-1][0] < len(arcs):
        turn, state = path[-1]
        best, end = min((cost + price[turn + read][to], (turn + read, to)) for _, cost, read, to in arcs[turn][state])
        if best > price[turn][state]:
            price[turn][state] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(end)
    return price[origin[0]][origin[1]]


@lru_cache(maxsize=20_000)
def block_arcs(initials: str, faults: str) -> list[list[list]]:
    return [[edits(state, i, f) for state in range(4)] for i, f in zip(initials, faults)]


def cheapest_edits(initials: str, faults: str) -> tuple[int, list[str]]:
    """The cost of the cheapest repair and its edits, the first in the order of
    their letters.

    There is one string for each turn, such as ``"IK"`` for an insertion before
    a turn that is kept; insertions behind the last turn stand in one more
    string. Prices settle in blocks from the end, so the work grows in
    proportion to the turns.
    """
    ends = [0 if state in COMPLETE else NEVER for state in range(4)]
    for state in (USER, SYSTEM):
        ends[state] = INSERT + ends[NEXT[state]]
    blocks = []
    for at in reversed(range(0, len(initials), BLOCK)):
        arcs = block_arcs(initials[at : at + BLOCK], faults[at : at + BLOCK])
        price = [[min(ends)] * 4 for _ in arcs] + [ends]
        ends = [settle(arcs, price, (0, state)) for state in range(4)]
        blocks.append((arcs, price))
    state, found = START, []
    for arcs, price in reversed(blocks):
        turn, letters = 0, ""
        while turn < len(arcs):
            for letter, cost, read, to in arcs[turn][state]:
                # An arc is on a cheapest way if it is still tight once the price of its end has settled.
                if price[turn][state] == cost + price[turn + read][to] and price[turn][state] == cost + settle(arcs, price, (turn + read, to)):
                    break
            turn, state, letters = turn + read, to, letters + letter
            if read:
                found.append(letters)
                letters = ""
    tail = ""
    while state not in COMPLETE:
        state, tail = NEXT[state], tail + "I"
    return ends[START], [*found, tail]


def steps(found: list[str], initials: str) -> list[str]:
    """The edits of ``cheapest_edits`` with the role that each writes, such as
    ``"Iuser Kassistant"``; those behind the last turn join it."""
    state, named = START, []
    for letters, initial in zip(found, [*initials, ""]):
        turn = []
        for letter in letters:
            if letter == "K" and initial == "s":
                state = SYSTEM
                turn.append("K")
            elif letter != "D":
                state = NEXT[state]
                turn.append(letter + (ROLE[state] if letter != "K" else ""))
        named.append(" ".join(turn))
    if len(named) > 1:
        tail = named.pop()
        named[-1] = f"{named[-1]} {tail}".strip()
    return named


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Number the rows of ``turns(conv_id, turn, role, text)`` by ``at`` in the
    order of conversation, turn, role and text, nulls first, and save them.

    The order is cut into ranges of about equal size, so a long conversation
    lies in several tasks; ``piece`` tells them apart.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = turns.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(ranged.withColumns({"at": F.monotonically_increasing_id(), "piece": F.spark_partition_id()}))


def turn_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, piece, at, turn, initial, fault`` of ``ordered_turns``, with the first fault of each."""
    said = F.sha2(F.to_json(F.struct("conv_id", "role", F.sha2("text", 256).alias("text"))), 256)
    narrow = cut_lineage(
        rows.select(
            "conv_id",
            "piece",
            "at",
            "turn",
            F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise(" ").alias("initial"),
            said.alias("said"),
            F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"),
        )
    )
    repeated = narrow.groupBy("said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(F.col("last") == "", "b").when(F.col("at") > F.col("first"), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(" ")
    )
    return lookup(narrow, repeated, "said").select("conv_id", "piece", "at", "turn", "initial", fault.alias("fault"))


REPORT = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns(conv_id, turn, role, text, ...)`` and its repaired turns.

    The report has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: missing numbers between the first and the last turn, turns by
    their first fault, neighbours whose roles may not follow each other, the
    cost of the cheapest repair and its edits, one letter each (Delete, Insert,
    Keep, Rerole). The repaired turns are ``conv_id, at, part, role, text``, in
    the order of ``at`` and ``part``.

    Turns are ordered by ``turn``, then role and text, nulls first. A null role
    or text counts as one space, so such a text is blank. Blank and duplicate
    turns are always deleted; a repeated row is a duplicate. A null ``conv_id``
    is a conversation of its own. Texts of any length are read whole. Other
    columns are ignored, and an empty table gives two empty results.

    Texts stay spread over all tasks, however long a conversation is. Only two
    letters for each turn meet in one task, about as much as ``audit`` holds.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = ordered_turns(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), space("role"), space("text")))
    marked = cut_lineage(turn_faults(rows))
    listed = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    joined = lambda field: F.array_join(F.transform("turns", lambda t: t[field]), "")
    pieces = marked.groupBy("conv_id", "piece").agg(listed.alias("turns"), F.min("at").alias("at"))
    pieces = pieces.select("conv_id", "at", joined("initial").alias("initials"), joined("fault").alias("faults"))
    listed = F.array_sort(F.collect_list(F.struct("at", "initials", "faults")))
    tasks = max(turns.sparkSession.sparkContext.defaultParallelism, marked.count() // TASK_TURNS)
    whole = pieces.repartition(tasks, "conv_id").groupBy("conv_id").agg(listed.alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch.column("pieces").to_pylist():
                initials, faults = ("".join(p[f] for p in parts) for f in ("initials", "faults"))
                cost, letters = cheapest_edits(initials, faults)
                named, start, done = steps(letters, initials), [], 0
                for p in parts:
                    n = len(p["initials"])
                    start.append({"at": p["at"], "steps": named[done : done + n]})
                    done += n
                legal = sum(initials[i : i + 2] in ("su", "ua", "au") for i in range(len(initials) - 1))
                found.append(
                    dict(zip(("blank", "duplicate", "truncated"), map(faults.count, "bdt")))
                    | {"illegal": len(initials) - 1 - legal, "cost": cost, "audit": "".join(letters), "pieces": start}
                )
            columns = pa.RecordBatch.from_pylist(found, schema=out)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns.columns], ["conv_id", *out.names])

    kind = dict(turns.dtypes)["conv_id"]
    long = ("blank", "duplicate", "truncated", "illegal", "cost")
    piece = pa.struct([("at", pa.int64()), ("steps", pa.list_(pa.string()))])
    out = pa.schema([*((c, pa.int64()) for c in long), ("audit", pa.string()), ("pieces", pa.list_(piece))])
    solved = cut_lineage(whole.mapInArrow(run, f"conv_id {kind}, {REPORT}, pieces array<struct<at: bigint, steps: array<string>>>"))

    spans = marked.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    spans = spans.withColumn("gaps", F.coalesce("gaps", F.lit(0).cast("bigint")))
    same = F.col("s.conv_id").eqNullSafe(F.col("g.conv_id"))
    report = solved.alias("s").join(spans.alias("g"), same).select("s.conv_id", "gaps", *long, "audit")

    each = solved.select(F.explode("pieces").alias("p")).select("p.at", F.posexplode("p.steps").alias("i", "steps"))
    each = cut_lineage(each.where("steps != ''").select((F.col("at") + F.col("i")).alias("at"), "steps"))
    written = rows.join(small(each) or each, "at").select("conv_id", "at", "role", "text", F.posexplode(F.split("steps", " ")).alias("part", "step"))
    letter, role = F.substring("step", 1, 1), F.substring("step", 2, 9)
    return report, written.select(
        "conv_id",
        "at",
        "part",
        F.when(letter == "K", F.col("role")).otherwise(role).alias("role"),
        F.when(letter == "I", "").otherwise(F.col("text")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, digest``: the SHA-256 of the lines ``role:text`` of each
    conversation of ``turns(conv_id, at, part, role, text)``, joined by line breaks.

    A digest can only be computed in order, so a conversation's turns pass
    through one task, one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "digest"]
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != conv_id:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], names)

    kind = dict(turns.dtypes)["conv_id"]
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, digest string")
