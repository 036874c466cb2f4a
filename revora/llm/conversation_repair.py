"""Repairing the structure of conversations by their cheapest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant. A Viterbi search
over these states finds the cheapest edits turn by turn. Its backpointers form
a tree whose nodes count what still refers to them: once all surviving states
share an ancestor, the edits up to it are final and leave memory. A
conversation is thus read as a stream, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated turn that stays
# A state can go on like any other after edits of this cost: at most a user and
# an assistant turn are inserted. Dearer survivors can't win any more.
SWITCH_COST = 2 * COST[INSERT]

# The state is the initial of the last turn kept, "" before the first one.
NEXT_ROLE = {"": "user", "s": "user", "a": "user", "u": "assistant"}
ENDS = ("", "a")
ROWS_OUT = 10_000  # rows of a batch that goes back to Spark


class Node:
    """An edit, after the edits of its ancestors."""

    __slots__ = ("parent", "edit", "role", "row", "depth", "refs", "children")

    def __init__(self, parent: Node | None, edit: str, role: str | None = None, row: tuple | None = None):
        self.parent, self.edit, self.role, self.row = parent, edit, role, row
        self.depth = parent.depth + 1 if parent else 0
        self.refs = 0  # children and surviving states
        self.children: list[Node] = []
        if parent:
            parent.refs += 1
            parent.children.append(self)

    def release(self) -> None:
        """Take back one reference; a branch that nothing refers to goes."""
        node = self
        node.refs -= 1
        while not node.refs and node.parent:
            parent, node.parent = node.parent, None
            parent.children.remove(node)
            parent.refs -= 1
            node = parent


def _comes_first(x: Node, last_x: str, y: Node, last_y: str) -> bool:
    """Whether the initials of x's edits, then last_x, sort before y's.

    Both are compared from their last common ancestor on, whatever its distance.
    Edits of equal cost are never the beginning of one another.
    """
    a, b = [last_x[:1]], [last_y[:1]]
    while x is not y:
        if x.depth >= y.depth:
            a.append(x.edit[0])
            x = x.parent
        else:
            b.append(y.edit[0])
            y = y.parent
    return "".join(reversed(a)) < "".join(reversed(b))


class Repair:
    """The search over one conversation; final edits go to ``out``."""

    def __init__(self, out: list[tuple]):
        self.out = out
        self.root = Node(None, "")
        self.alive: dict[str, tuple[int, Node]] = {}
        self._survive({"": (0, self.root, "", None)}, None)

    def add(self, role: str, fault: str | None, row: tuple) -> None:
        best: dict[str, tuple] = {}
        for state, (cost, node) in self.alive.items():
            self._offer(best, state, cost + COST[DELETE], node, DELETE, role)
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + TRUNCATED_COST * (fault == "truncated")
            following = NEXT_ROLE[state]
            if role[:1] == following[0] or (role[:1] == "s" and state == ""):
                self._offer(best, role[0], stays, node, KEEP, role)
            self._offer(best, following[0], stays + COST[REROLE], node, REROLE, following)
        self._survive(best, row)
        self._emit()

    def finish(self) -> None:
        best: dict[str, tuple] = {}
        for state in ENDS:
            if state in self.alive:
                cost, node = self.alive[state]
                self._offer(best, "", cost, node, "", None)
        self._survive(best, None, insert=False)
        self._emit()

    @staticmethod
    def _offer(best: dict, state: str, cost: int, node: Node, edit: str, role: str | None) -> None:
        old = best.get(state)
        if old is None or cost < old[0] or cost == old[0] and _comes_first(node, edit, old[1], old[2]):
            best[state] = (cost, node, edit, role)

    def _survive(self, best: dict[str, tuple], row: tuple | None, insert: bool = True) -> None:
        alive = {s: (cost, Node(node, edit, role, row) if edit else node) for s, (cost, node, edit, role) in best.items()}
        if insert:
            for state in ("", "s", "a", "u"):
                if state in alive:
                    cost, node = alive[state]
                    role = NEXT_ROLE[state]
                    offer = {role[0]: (*alive[role[0]], "", None)} if role[0] in alive else {}
                    self._offer(offer, role[0], cost + COST[INSERT], node, INSERT, role)
                    if offer[role[0]][2]:
                        old = alive.get(role[0])
                        alive[role[0]] = (cost + COST[INSERT], Node(node, INSERT, role))
                        if old:
                            self._forget(old[1])
        least = min(cost for cost, _ in alive.values())
        for state in [s for s, (cost, _) in alive.items() if cost > least + SWITCH_COST]:
            self._forget(alive.pop(state)[1])
        for _, node in alive.values():
            node.refs += 1
        for _, node in self.alive.values():
            node.release()
        self.alive = alive

    @staticmethod
    def _forget(node: Node) -> None:
        """Drop a node that no state has been counted for."""
        node.refs += 1
        node.release()

    def _emit(self) -> None:
        """Pass on the edits that all survivors share."""
        while self.root.refs == 1 and self.root.children:
            self.root = self.root.children[0]
            self.root.parent = None
            self.out.append((self.root.edit, self.root.role, self.root.row))
            self.root.row = None


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns by conversation and in order, each with its first fault.

    blank: no text; duplicate: role and text of an earlier turn; truncated: the
    text doesn't end with a full stop, an exclamation or a question mark.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
    )
    end: Column = F.substring(F.btrim("text", F.lit(BLANK)), -1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(end == "", "blank").when(F.col("seen"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return (
        rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).drop("seen")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )


EDITS = "conv_id BIGINT, edit STRING, role STRING, text STRING, turn BIGINT, old_role STRING, fault STRING"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    Conversations are read by turn (null first, then role and text). Costs: keep
    a turn 0, change its role to user or assistant 1, delete it 2, insert an
    empty user or assistant turn 5; a truncated turn that stays costs 5 more,
    and blank or duplicate turns must go. Of equally cheap edits the first by
    their initials are taken. A null role or text is one space; turns without
    conv_id are one conversation. Other columns are ignored.

    Returns a row per edit: conv_id, edit, role and text after it, and turn,
    old_role and fault of the turn edited (null if inserted). Without the rows
    to delete, the result is the repaired conversations. The rows of one
    conversation stand together and in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, search = None, None
        edits: list[tuple] = []
        ready: list[tuple] = []

        def collect() -> None:
            for edit, role, row in edits:
                text, turn, old, fault = row or ("", None, None, None)
                ready.append((key[0], edit, role, text, turn, old, fault))
            edits.clear()

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (conv_id,):
                    if search:
                        search.finish()
                        collect()
                    key, search = (conv_id,), Repair(edits)
                search.add(role, fault, (text, turn, role, fault))
                if edits:
                    collect()
                if len(ready) >= ROWS_OUT:
                    yield _batch(ready, EDITS)
                    ready.clear()
        if search:
            search.finish()
            collect()
        yield _batch(ready, EDITS)

    return with_faults(turns).select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, EDITS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"BIGINT": pa.int64(), "STRING": pa.string()}
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


REPORT = (
    "conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
    "audit STRING, repaired_sha256 STRING"
)
SOUND_PAIRS = ("su", "ua", "au")


class Report:
    """What one conversation's edits come to."""

    def __init__(self):
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit = bytearray()
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, role: str, text: str, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit += edit[0].encode()
        self.cost += COST[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != DELETE:
            self.text.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False
        if edit == INSERT:
            return
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in SOUND_PAIRS
        self.role = old_role

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its edits and a digest of the result.

    gaps counts missing turn numbers, illegal the neighbours whose roles can't
    follow one another. cost and audit (the initials) describe the edits of
    ``repair_conversations``; repaired_sha256 covers the repaired turns as
    ``role:text`` lines. ``conversations`` has every conv_id to report; one
    without turns gets zeros, an empty audit and the digest of an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, report = None, None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (conv_id,):
                    if report:
                        done.append((*key, *report.row()))
                    key, report = (conv_id,), Report()
                report.add(*edit)
            yield _batch(done, REPORT)
        if report:
            yield _batch([(*key, *report.row())], REPORT)

    found = repair_conversations(turns).mapInArrow(run, REPORT)
    every = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    names = found.columns[1:]
    nothing = dict(zip(names, Report().row()))
    return every.join(found, every["id"].eqNullSafe(found["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(n, F.lit(nothing[n])).alias(n) for n in names)
    )
