"""Repair of conversations whose turns are lost, repeated, empty or under the wrong role.

A training conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. A generalised LR parser reads the turns as they are and, at each of them, tries
every edit: keep it, give it another role, delete it, or insert an empty turn before it. All
readings share one graph of stack nodes. Readings whose stacks end in an equal top go on as one:
the cheapest, and among equally cheap ones that with the least list of edits.

What can follow depends only on the tops that are alive, on how their costs differ and on how
their edits compare. These are few combinations, so each step is worked out once and then looked
up. A conversation is read as a sorted stream, whatever its length: kept of it are the letters of
its edits and a running digest of the repaired text for each top.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regevents.llm.staging import BLANKS

#: Role grammar over the roles' first letters: ``(s? (ua)+)?``.
GRAMMAR = [("talk", ()), ("talk", ("pairs",)), ("pairs", ("open", "a")),
           ("open", ("u",)), ("open", ("s", "u")), ("open", ("pairs", "u"))]
ROLES = {"s": "system", "u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Node(NamedTuple):
    """A stack top and the node below it; equal stacks are one node."""

    items: frozenset
    below: Node | None


def _closure(items: set[tuple[int, int]]) -> frozenset:
    """LR items ``(rule, dot)`` together with the rules of every symbol that may come next."""
    todo, done = list(items), set(items)
    while todo:
        rule, dot = todo.pop()
        right = GRAMMAR[rule][1]
        new = {(i, 0) for i, (left, _) in enumerate(GRAMMAR) if dot < len(right) and left == right[dot]} - done
        done |= new
        todo += new
    return frozenset(done)


def _after(items: frozenset, symbol: str) -> frozenset:
    return _closure({(r, dot + 1) for r, dot in items if GRAMMAR[r][1][dot:dot + 1] == (symbol,)})


START = Node(_closure({(i, 0) for i, (left, _) in enumerate(GRAMMAR) if left == "talk"}), None)


@lru_cache(None)
def shifted(node: Node, role: str) -> Node | None:
    """The stack after a turn of this role and the reductions it completes; none if it can't follow."""
    items = _after(node.items, role)
    if not items:
        return None
    node = Node(items, node)
    while True:
        whole = [r for r, dot in node.items if dot == len(GRAMMAR[r][1]) and GRAMMAR[r][0] != "talk"]
        if not whole:
            return node
        left, right = GRAMMAR[whole[0]]
        for _ in right:
            node = node.below
        node = Node(_after(node.items, left), node)


def complete(node: Node) -> bool:
    return any(GRAMMAR[r][0] == "talk" and dot == len(GRAMMAR[r][1]) for r, dot in node.items)


class Reading(NamedTuple):
    """The best way to a top: its cost, the place of its edits among all tops', and what led here.

    ``edits`` are the letters since the reading number ``source`` of the turn before, ``roles``
    the turns that they put out; the last of these is the turn itself unless it was deleted.
    """

    cost: int
    source: int
    edits: str
    roles: str
    top: Node


def _with_inserts(readings: list[Reading]) -> list[Reading]:
    """All readings with any number of inserted turns after them, the best for each top."""
    best: dict[frozenset, Reading] = {}
    todo = sorted(readings, key=lambda r: r[:3])
    while todo:
        now = todo.pop(0)
        if now.top.items in best:
            continue
        best[now.top.items] = now
        for role in "ua":
            top = shifted(now.top, role)
            if top:
                todo.append(Reading(now.cost + INSERT, now.source, now.edits + "I", now.roles + role, top))
        todo.sort(key=lambda r: r[:3])
    return list(best.values())


@lru_cache(None)
def step(column: tuple[tuple[int, Node], ...], role: str, bad: bool, truncated: bool) -> tuple[int, tuple[Reading, ...]]:
    """The readings after one more turn, in the order of their edits, and the cost common to all.

    ``column`` holds the tops alive before it, in the same order, with the rest of their costs.
    Every reading of a turn ends in a letter other than ``I`` and has one such letter for each
    turn. So no list of edits starts another one, and their order never changes afterwards.
    """
    found: dict[frozenset, Reading] = {}
    for old in _with_inserts([Reading(cost, i, "", "", top) for i, (cost, top) in enumerate(column)]):
        ways = [(DELETE, "D", "", old.top)]
        if not bad:
            extra = TRUNCATED if truncated else 0
            ways += [(KEEP + extra, "K", role, shifted(old.top, role))] if role in ROLES else []
            ways += [(REROLE + extra, "R", new, shifted(old.top, new)) for new in "ua" if new != role]
        for cost, letter, new, top in ways:
            if top:
                reading = Reading(old.cost + cost, old.source, old.edits + letter, old.roles + new, top)
                known = found.get(top.items)
                if known is None or reading[:3] < known[:3]:
                    found[top.items] = reading
    least = min(r.cost for r in found.values())
    return least, tuple(r._replace(cost=r.cost - least) for r in sorted(found.values(), key=lambda r: r[1:3]))


class Repair:
    """One conversation as it is read: faults so far, and for each live top its edits and digest."""

    BEGIN = ((0, START),)

    def __init__(self):
        self.cost, self.column = 0, self.BEGIN
        self.settled: list[str] = []  # edits that all readings share
        self.open = [("", None)]  # further edits and digest of the repaired text, for each top

    @staticmethod
    def _digest(before, roles: str, kept: tuple[str, str] | None):
        """The running digest with one more line for each role; ``kept`` is role and text of the last."""
        if not roles:
            return before
        lines = [f"{ROLES[r]}:" for r in roles]
        if kept:
            lines[-1] = f"{kept[0] or ROLES[roles[-1]]}:{kept[1]}"
        data = "\n".join(lines).encode("utf-8", "surrogatepass")
        if before is None:
            return hashlib.sha256(data)
        after = before.copy()
        after.update(b"\n" + data)
        return after

    def add(self, role: str, text: str, bad: bool, truncated: bool) -> None:
        least, readings = step(self.column, role[:1], bad, truncated)
        self.cost += least
        self.column = tuple((r.cost, r.top) for r in readings)
        now = []
        for r in readings:
            edits, digest = self.open[r.source]
            last = r.edits[-1]
            kept = None if last == "D" else (role if last == "K" else "", text)
            now.append((edits + r.edits, self._digest(digest, r.roles, kept)))
        self.open = now
        if len(now[0][0]) > 256:
            shared = len(os.path.commonprefix([edits for edits, _ in now]))
            self.settled.append(now[0][0][:shared])
            self.open = [(edits[shared:], digest) for edits, digest in now]

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the best whole conversation."""
        ends = [r for r in _with_inserts([Reading(c, i, "", "", top) for i, (c, top) in enumerate(self.column)])
                if complete(r.top)]
        best = min(ends, key=lambda r: r[:3])
        edits, digest = self.open[best.source]
        digest = self._digest(digest, best.roles, None) or hashlib.sha256()
        return self.cost + best.cost, "".join([*self.settled, edits, best.edits]), digest.hexdigest()


class Report:
    """Counts of one conversation and its repair."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.repair = Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, done = None, []
    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
        for conv_id, turn, role, text, fault in zip(*columns):
            if report is None or report.conv_id != conv_id:
                done += [report.row()] if report else []
                report = Report(conv_id)
            if fault != "lost":
                report.add(turn, role, text, fault)
        yield flushed()
        done = []
    if report:
        done = [report.row()]
        yield flushed()


def repair(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation, one row each.

    ``turns`` holds ``conv_id, turn, role, text`` and ``lost`` (true: the turn is gone, but its
    conversation is still reported). Further columns are ignored. Turns are read by number, NULL
    first; equal numbers by role and text. A role is known by its first letter. A NULL role or text is one space: such a role fits
    nowhere, such a text is blank. Rows with a NULL ``conv_id`` are one conversation. A turn has at
    most one fault: blank, a copy of an earlier turn, or cut off before its last sentence ends.
    Blank turns and copies are always deleted. An empty table gives no rows.

    One shuffle brings a conversation together. Finding copies and reading in order are sorts that
    can spill, so that a conversation of any length passes through a task without being held there.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    clean = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                         F.coalesce("lost", F.lit(False)).alias("lost")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "lost", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = clean.withColumn("digest", F.sha2("text", 256)).withColumn("place", F.row_number().over(copies))
    end = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    fault = (F.when(F.col("lost"), "lost").when(end == "", "blank").when(F.col("place") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    return marked.select("conv_id", "turn", "role", "text", fault.alias("fault")) \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(_read, RESULT)


def damaged(turns: DataFrame) -> DataFrame:
    """Turns with known faults, to try a repair on: about one in twenty of each kind.

    The checksum of ``conv_id:turn`` decides. A turn is lost, or its text is emptied, or loses all
    ends of sentences, or the turn is repeated, or its role becomes ``user``.
    """
    def shown(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))

    draw = F.crc32(F.concat(shown("conv_id"), F.lit(":"), shown("turn")).cast("binary")) % 20
    text = F.when(draw == 1, "").when(draw == 2, F.regexp_replace(shown("text"), "[.!?]", "")).otherwise(shown("text"))
    role = F.when(draw == 4, "user").otherwise(shown("role"))
    copies = F.when(draw == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), (draw == 0).alias("lost"),
                        F.explode(copies).alias("copy")).drop("copy")


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs of all ``conversations`` after known damage."""
    return repair(damaged(spark.read.parquet(f"{folder}/conversations.parquet")))
