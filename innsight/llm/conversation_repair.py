"""Repair of damaged conversations by a Viterbi search with bounded memory.

A sound conversation is one optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted at
a cost, and the cheapest edits that make the conversation sound are applied.

The search keeps one survivor for each state of the pattern. Survivors are leaves
of a tree of back pointers whose nodes count their children. A node that no
survivor descends from is freed, and as soon as all survivors share an ancestor,
the edits up to it are final and leave memory. Of edits with equal costs, the first in
order of characters wins. Survivors keep the order of their whole edit texts from
turn to turn, so that ties never need the edits that have already left.

Turns are dealt by conversation and read in order, so a task holds only the
undecided end of one conversation, however long that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: States are the initial of the last turn written; "" is the empty conversation.
#: FOLLOWS gives the user or assistant turn that may come next.
STATES = ("", "s", "u", "a")
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: The most that it can cost to go on from the second state as planned from the first.
DETOURS = {
    ("", "s"): 6, ("", "u"): 7, ("", "a"): 4,
    ("s", ""): 0, ("s", "u"): 3, ("s", "a"): 0,
    ("u", ""): 3, ("u", "s"): 3, ("u", "a"): 3,
    ("a", ""): 0, ("a", "s"): 6, ("a", "u"): 3,
}


def _inserted(state: str, n: int) -> str:
    for _ in range(n):
        state = FOLLOWS[state]
    return state


def _moves(initial: str, fault: str | None) -> dict[str, list[tuple[str, int, str]]]:
    """For each state after a turn: the states before it, with the cheapest cost and edits between."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for before, n in product(STATES, range(3)):
        state = _inserted(before, n)
        options = [(DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            options.append((REROLE, FOLLOWS[state]))
            if initial == FOLLOWS[state] or (initial, state) == ("s", ""):
                options.append((KEEP, initial))
        for edit, after in options:
            late = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            found = (n * COSTS[INSERT] + COSTS[edit] + late, INSERT * n + edit)
            best[before, after] = min(found, best.get((before, after), found))
    return {after: [(b, *best[b, a]) for b, a in best if a == after] for after in {a for _, a in best}}


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, BLANK, DUPLICATE, TRUNCATED)}
#: Inserts that complete the last pair.
ENDINGS = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}


class _Node:
    """Edits of one turn, with the edits before them."""

    __slots__ = ("parent", "edits", "turn", "children")

    def __init__(self, parent: _Node | None, edits: str, turn: tuple[str, str] | None):
        self.parent, self.edits, self.turn, self.children = parent, edits, turn, set()


class Repair:
    """The search over one conversation. ``add`` and ``finish`` return the edits that have
    become final, as (edit, role, text); role and text are None for a deleted turn."""

    def __init__(self) -> None:
        self.root = _Node(None, "", None)
        #: State -> (cost, order among the survivors' whole edit texts, leaf).
        self.survivors = {"": (0, 0, self.root)}
        self.last = ""

    def add(self, role: str | None, text: str | None, fault: str | None) -> list[tuple]:
        initial = (role or "")[:1]
        moves = MOVES[initial if initial in STATES else "", fault]
        old, found = self.survivors, {}
        for after, ways in moves.items():
            options = [(old[b][0] + cost, old[b][1], edits, b) for b, cost, edits in ways if b in old]
            if options:
                found[after] = min(options)
        kept = {s: way for s, way in found.items() if not any(
            other != s and found[other][0] + DETOURS[s, other] < way[0] for other in found)}
        order = {s: k for k, s in enumerate(sorted(kept, key=lambda s: kept[s][1:3]))}
        self.survivors = {}
        for state, (cost, _, edits, before) in kept.items():
            leaf = _Node(old[before][2], edits, (role, text))
            leaf.parent.children.add(leaf)
            self.survivors[state] = (cost, order[state], leaf)
        for _, _, node in old.values():
            while node.parent and not node.children:
                node.parent.children.discard(node)
                node = node.parent
        final = []
        while len(self.root.children) == 1:
            self.root = self.root.children.pop()
            self.root.parent = None
            final += self._written(self.root.edits, self.root.turn)
        return final

    def finish(self) -> tuple[int, list[tuple]]:
        """The total cost, and the edits not returned before."""
        cost, _, edits, state = min(
            (c + len(ENDINGS[s]) * COSTS[INSERT], order, ENDINGS[s], s) for s, (c, order, _) in self.survivors.items())
        path, node = [], self.survivors[state][2]
        while node is not self.root:
            path.append(node)
            node = node.parent
        final = [step for node in reversed(path) for step in self._written(node.edits, node.turn)]
        return cost, final + self._written(edits, None)

    def _written(self, edits: str, turn: tuple[str, str] | None) -> list[tuple]:
        out = []
        for edit in edits:
            if edit == DELETE:
                out.append((edit, None, None))
                continue
            role = turn[0] if edit == KEEP else ROLES[FOLLOWS[self.last]]
            out.append((edit, role, "" if edit == INSERT else turn[1]))
            self.last = role[:1]
        return out


def turn_faults(turns: DataFrame) -> DataFrame:
    """Adds ``fault``, the first that holds: blank, duplicate (an earlier turn of the
    conversation has the same role and text) or truncated (no end mark at the end).

    The rows are dealt by conversation.
    """
    ends = F.rtrim(F.col("text"), F.lit(SPACES))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    blank: Column = F.coalesce(ends, F.lit("")) == ""
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn(
        "fault", F.when(blank, BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), TRUNCATED))


class _Summary:
    """Counts, cost and edits of one conversation, with a digest of the repaired turns."""

    FIELDS = {"gaps": "long", BLANK: "long", DUPLICATE: "long", TRUNCATED: "long", "illegal": "long", "cost": "long",
              "audit": "string", "repaired_sha256": "string"}

    def __init__(self) -> None:
        self.repair, self.digest, self.audit = Repair(), hashlib.sha256(), []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.turns, self.first, self.latest = 0, 0, None, None
        self.initial, self.written = None, False

    def _take(self, edits: list[tuple]) -> None:
        for edit, role, text in edits:
            self.audit.append(edit)
            if edit != DELETE:
                self.digest.update(f"{'\n' if self.written else ''}{role}:{text}".encode())
                self.written = True

    def add(self, turn, role, text, fault) -> list[tuple]:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.turns = turn, self.turns + 1
        initial = (role or "")[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        self._take(self.repair.add(role, text, fault))
        return []

    def finish(self) -> list[tuple]:
        cost, edits = self.repair.finish()
        self._take(edits)
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return [(gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())]


class _Turns:
    """The edits of one conversation, numbered."""

    FIELDS = {"position": "long", "edit": "string", "role": "string", "text": "string"}

    def __init__(self) -> None:
        self.repair, self.position = Repair(), 0

    def _numbered(self, edits: list[tuple]) -> list[tuple]:
        first, self.position = self.position, self.position + len(edits)
        return [(first + k, *edit) for k, edit in enumerate(edits)]

    def add(self, turn, role, text, fault) -> list[tuple]:
        return self._numbered(self.repair.add(role, text, fault))

    def finish(self) -> list[tuple]:
        return self._numbered(self.repair.finish()[1])


def _read_through(turns: DataFrame, reader: type[_Summary] | type[_Turns]) -> DataFrame:
    names = ["conv_id", *reader.FIELDS]
    types = [pa.int64() if t == "long" else pa.string() for t in reader.FIELDS.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, id_type = None, None, None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(columns, [id_type, *types])], names)

        for rows in batches:
            out, id_type = [], rows.schema.field("conv_id").type
            for conv, *turn in zip(*(column.to_pylist() for column in rows.columns)):
                if state is None or conv != current:
                    if state is not None:
                        out += [(current, *row) for row in state.finish()]
                    state, current = reader(), conv
                out += [(conv, *row) for row in state.add(*turn)]
            if out:
                yield batch(out)
        if state is not None and (out := [(current, *row) for row in state.finish()]):
            yield batch(out)

    ordered = turn_faults(turns).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").asc_nulls_first())
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, ", ".join([f"conv_id {id_type}", *(f"{n} {t}" for n, t in reader.FIELDS.items())]))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> one row per edit: conv_id, position, edit, role, text.

    Rows without a role are deleted turns; the others, in order of position, are the
    repaired conversation. Turns are read by number, null first; turns with the same
    number by role and text. A null text is blank. A turn whose role starts with none
    of s, u and a is given another role or deleted. Rows with a null conv_id form one
    conversation. An empty table gives no rows.
    """
    return _read_through(turns, _Turns)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: the turn numbers missing (``gaps``), how many turns are
    blank, duplicate or truncated, how many neighbours have roles that may not follow each
    other (``illegal``), the ``cost`` of the edits, their initials (``audit``) and the
    SHA-256 of the repaired turns, written as role:text and joined by line feeds.

    Odd rows count as in :func:`repaired_turns`.
    """
    return _read_through(turns, _Summary)
