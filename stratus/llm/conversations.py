"""Repair of damaged conversations with the fewest changes.

A sound conversation is empty, or opens with an optional system turn and then
alternates between user and assistant, ending with the assistant.  Its
turns have text and none repeats.  Edits cost: keep 0, give a turn another role
2, delete 3, insert an empty turn 2, and 1 more for each unfinished turn that
stays.

The edits of a conversation are paths through a lattice of (turns read, last
role).  The cheapest one is found by a search from both ends that meets in the
middle.  Long conversations are cut into stretches of ``STRETCH`` turns, which are
searched on their own for every pair of first and last roles.  One pass from the last
stretch to the first and one back then join them, with one stretch in
memory, so no conversation is too long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import running_totals

STRETCH = 500
BLANK = r"[^\x20\x09-\x0D]"
OPEN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(OPEN, "s"): SYSTEM, (OPEN, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def _due(role: int) -> int:
    """The role that a changed or inserted turn takes after ``role``."""
    return ASSISTANT if role == USER else USER


@lru_cache(maxsize=None)
def _edits(turn: str) -> list[tuple[int, str, int, int]]:
    """All edits of a turn as (role before, edit, cost, role after).

    A turn is written as the initial of its role, in upper case if it is unfinished, or
    as ``-`` if it has to go.
    """
    found = [(role, "D", 3, role) for role in range(4)]
    if turn != "-":
        extra = int(turn.isupper())
        found += [(role, "R", 2 + extra, _due(role)) for role in range(4)]
        found += [(role, "K", extra, after) for (role, initial), after in KEPT.items() if initial == turn.lower()]
    return found


@lru_cache(maxsize=1 << 14)
def cheapest(turns: str, first: int, ends: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Least cost and, of the cheapest edits, the first in ASCII order, from role ``first`` before the turns to one of ``ends``.

    Turns may be inserted after the others only in the ``last`` stretch.
    """
    known = [{(0, first): (0, "")}, {(len(turns), role): (0, "") for role in ends}]
    heaps = [[(0, 0, first)], [(0, 0, role) for role in ends]]
    done = [set(), set()]
    best = None

    def steps(side: int, at: int, role: int) -> Iterator[tuple[tuple[int, int], str, int]]:
        """Edges that leave a node, for the backward search those that reach it."""
        if side == 0:
            if at < len(turns) or last:
                yield (at, _due(role)), "I", 2
            if at < len(turns):
                yield from (((at + 1, after), edit, cost) for before, edit, cost, after in _edits(turns[at]) if before == role)
        else:
            if at < len(turns) or last:
                yield from (((at, before), "I", 2) for before in range(4) if _due(before) == role)
            if at:
                yield from (((at - 1, before), edit, cost) for before, edit, cost, after in _edits(turns[at - 1]) if after == role)

    while heaps[0] or heaps[1]:
        near = [heap[0][0] if heap else 0 for heap in heaps]
        if best and sum(near) > best[0]:
            break
        side = 0 if heaps[0] and (not heaps[1] or near[0] <= near[1]) else 1
        _, read, role = heappop(heaps[side])
        node = (read if side == 0 else len(turns) - read, role)
        if node in done[side]:
            continue
        done[side].add(node)
        cost, audit = known[side][node]
        for other, edit, more in steps(side, *node):
            path = (cost + more, audit + edit if side == 0 else edit + audit)
            if other in done[1 - side]:
                rest = known[1 - side][other]
                whole = (path[0] + rest[0], path[1] + rest[1] if side == 0 else rest[1] + path[1])
                best = whole if best is None else min(best, whole)
            if other not in done[side] and path < known[side].get(other, (path[0] + 1,)):
                known[side][other] = path
                heappush(heaps[side], (path[0], other[0] if side == 0 else len(turns) - other[0], other[1]))
    return best


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last stretch of each conversation to the first: the best edits for each role that may come before a stretch."""
    current, ahead = None, []
    choice = pa.struct([("total", pa.int64()), ("audit", pa.string()), ("end", pa.int64()), ("cost", pa.int64())])
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            last = row["conversation"] != current
            current, choices = row["conversation"], []
            for first in range(4 if row["stretch"] else 1):
                if last:
                    found = cheapest(row["turns"], first, (OPEN, ASSISTANT), True)
                    choices.append({"total": found[0], "audit": found[1], "end": OPEN, "cost": found[0]})
                    continue
                options = [(end, cheapest(row["turns"], first, (end,), False)) for end in range(4)]
                choices.append(min(({"total": f[0] + ahead[end]["total"], "audit": f[1], "end": end, "cost": f[0]} for end, f in options if f), key=lambda c: (c["total"], c["audit"])))
            row["choices"] = ahead = choices
        if rows:
            yield pa.RecordBatch.from_pylist(rows, batch.schema.append(pa.field("choices", pa.list_(choice))))


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first stretch to the last: the edits that were chosen, turn by turn."""
    current, role, before = None, OPEN, None
    schema = pa.schema([("conversation", pa.int64()), ("stretch", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()),
                        ("edits", pa.list_(pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])))])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["conversation"] != current:
                current, role, before = row["conversation"], OPEN, None
            choice, place, edits = row["choices"][role], row["start"], []
            for edit in choice["audit"]:
                if edit in "IR":
                    role = _due(role)
                elif edit == "K":
                    role = KEPT[role, row["turns"][place - row["start"]].lower()]
                edits.append({"place": None if edit == "I" else place, "edit": edit, "role": ROLES[role] if edit in "IR" else None})
                place += edit != "I"
            said = row["initials"] if before is None else before + row["initials"]
            before = said[-1]
            rows.append({"conversation": current, "stretch": row["stretch"], "audit": choice["audit"], "cost": choice["cost"], "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:])), "edits": edits})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _examined(conversations: DataFrame) -> DataFrame:
    """All turns in order, with the first fault of each: ``blank``, ``duplicate`` or ``truncated``."""
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    placed = materialize(running_totals(turns, order, {"place": F.lit(1)}, "conversation-order"), "conversation-turns")
    starts = placed.groupBy(F.col("conv_id").alias("id")).agg(F.min("place").alias("conversation"))
    placed = placed.join(starts, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    first = placed.groupBy("conversation", "role", "digest").agg(F.min("place").alias("first_place"))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("place") > F.col("first_place"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return materialize(placed.join(first, ["conversation", "role", "digest"]).withColumn("fault", fault).drop("digest", "first_place"), "conversation-faults")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns a report and the repaired turns.

    The report has one row for each ``conv_id``: ``gaps`` (turn numbers missing
    between the smallest and the largest), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns (a turn's first fault counts), of
    ``illegal`` neighbours (other than system-user, user-assistant and
    assistant-user), and ``cost`` and ``audit`` of the repair.  The audit has one
    letter for each edit: K, R, D or I.  Of equally cheap audits the first in
    ASCII order is taken.  The repaired turns have ``conv_id``, ``stretch`` and ``nth``
    (their order), ``role``, ``text`` and ``edit``.

    Null roles and texts count as one space.  Null turn numbers come first,
    and turns with equal numbers are ordered by role and text.  Rows with a null
    ``conv_id`` form one conversation.  Other columns are not read.
    """
    turns = _examined(conversations)
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "-").otherwise(initial)
    stretches = turns.groupBy("conversation", F.floor((F.col("place") - F.col("conversation")) / STRETCH).alias("stretch"))
    stretches = stretches.agg(F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), initial.alias("initial")))).alias("all"))
    stretches = stretches.select("conversation", "stretch", "start", F.array_join("all.letter", "").alias("turns"), F.array_join("all.initial", "").alias("initials"))
    schema = "conversation long, stretch long, start long, turns string, initials string"
    chosen = stretches.repartition("conversation").sortWithinPartitions("conversation", F.desc("stretch"))
    chosen = chosen.mapInArrow(_backward, schema + ", choices array<struct<total: long, audit: string, end: long, cost: long>>")
    chosen = chosen.repartition("conversation").sortWithinPartitions("conversation", "stretch")
    plans = materialize(chosen.mapInArrow(_forward, "conversation long, stretch long, audit string, cost long, illegal long, edits array<struct<place: long, edit: string, role: string>>"), "conversation-edits")

    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    span = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("stretch", "audit"))), lambda s: s["audit"]), "").alias("audit")
    costs = plans.groupBy("conversation").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit)
    report = turns.groupBy("conversation", "conv_id").agg(span, *faults).join(costs, "conversation").drop("conversation")

    edits = plans.select("conversation", "stretch", F.posexplode("edits").alias("nth", "edit")).where("edit.edit != 'D'")
    edits = edits.select("conversation", "stretch", "nth", "edit.place", "edit.edit", F.col("edit.role").alias("new_role"))
    kept = edits.where("place IS NOT NULL").join(turns.select("place", "conv_id", "role", "text"), "place")
    ids = turns.where("place = conversation").select("conversation", "conv_id")
    added = edits.where("place IS NULL").join(ids, "conversation").withColumn("role", F.lit(None).cast("string")).withColumn("text", F.lit(""))
    columns = ["conv_id", "stretch", "nth", F.coalesce("new_role", "role").alias("role"), "text", "edit"]
    return report, kept.select(*columns).unionByName(added.select(*columns))


def checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation, written as ``role:text`` lines; reads one turn after the other."""

    def digest(batches):
        current, sha = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if sha is None or conv_id != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv_id, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([sha.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "stretch", "nth", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "nth").mapInArrow(digest, f"conv_id {kind}, sha256 string")
