"""Repair of conversations whose turns were lost, emptied, cut short or repeated.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Turns can be kept, given another role, deleted or
inserted, each at a cost, and the cheapest edits that give a sound conversation
are found by dynamic programming over the turns: there are four states (nothing
yet, system, user, assistant) and the best edits that lead to each.

The edits of the states are strings that mostly begin alike, so they are kept
as linked nodes which share their beginnings.  Each node has a rolling hash and
links to ancestors at distances of powers of two.  Of two equally cheap strings
the first in ASCII order counts; where they part is searched over those links
by comparing hashes, and equal hashes are checked letter by letter.  Beginnings
that all states agree on are put aside as the scan goes on.

Spark brings the turns of a conversation together in order, first without and
then with their texts.  So the edits are known before the first text comes by,
and no text is held: a task's memory does not grow with the texts, and a long
conversation takes it a few bytes a turn.  A conversation is read by one task,
as its checksum depends on all texts in order.

Results for unusual input: a null role or text counts as one space; turns
without a number come first; turns with one number are ordered by role and
checksum; repeated rows are duplicates; a null conversation id is an id like
others; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELABEL, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# State after a turn whose role begins with the letter.
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# What it costs at most to go on from the first state as one could from the second.
REPLACES = {
    (NOTHING, SYSTEM): 0, (NOTHING, USER): 5, (NOTHING, ASSISTANT): 0,
    (SYSTEM, NOTHING): 12, (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 10,
    (USER, NOTHING): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
    (ASSISTANT, NOTHING): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACES = " \t\n\x0b\f\r"
PRIME, BASE = (1 << 61) - 1, 1_000_003


class EditStrings:
    """Strings that share their beginnings; a string is the number of its last node, and 0 is the empty one."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [()]

    def extend(self, node: int, letter: str) -> int:
        """The string ``node`` with one more letter."""
        depth, up, step = self.depth[node] + 1, [node], 1
        while depth % (2 * step) == 0:  # links as long as the depth's powers of two: two a node on average
            up.append(self.up[up[-1]][len(up) - 1])
            step *= 2
        self.letter.append(letter)
        self.depth.append(depth)
        self.hash.append((self.hash[node] * BASE + ord(letter)) % PRIME)
        self.up.append(tuple(up))
        return len(self.letter) - 1

    def cut(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of a string."""
        while self.depth[node] > depth:
            node = next(a for a in reversed(self.up[node]) if self.depth[a] >= depth)
        return node

    def same(self, a: int, b: int) -> bool:
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def part(self, a: int, b: int) -> tuple[int, int]:
        """The beginnings of two strings up to and including their first difference; equal if one begins the other."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.cut(a, depth), self.cut(b, depth)
        if self.same(a, b):
            return a, b
        while True:
            for x, y in zip(reversed(self.up[a]), reversed(self.up[b])):
                if not self.same(x, y):
                    a, b = x, y
                    break
            else:
                return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``."""
        x, y = self.part(a, b)
        return self.depth[a] < self.depth[b] if x == y or self.same(x, y) else self.letter[x] < self.letter[y]

    def text(self, node: int, start: int = 0) -> str:
        letters = []
        while self.depth[node] > start:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


class CheapestEdits:
    """The cheapest edits of the turns seen so far, for each state that they can end in."""

    def __init__(self) -> None:
        self.strings, self.settled, self.room = EditStrings(), [], 8192
        self.best = self._with_inserts({NOTHING: (0, 0)})

    def _offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> bool:
        """Take the edits ``node`` and ``letter`` for ``state`` if they are cheaper, or as cheap and first in order."""
        if state in best and best[state][0] < cost:
            return False
        longer = self.strings.extend(node, letter)
        if state in best and best[state][0] == cost and not self.strings.before(longer, best[state][1]):
            return False
        best[state] = (cost, longer)
        return True

    def _with_inserts(self, best: dict) -> dict:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(best.items()):
                after = ASSISTANT if state == USER else USER
                if after not in best or best[after][0] >= cost + INSERT:
                    changed |= self._offer(best, after, cost + INSERT, node, "I")
        cheap = lambda state: all(
            best[state][0] <= best[other][0] + REPLACES[other, state] for other in best if other != state
        )
        return {state: best[state] for state in best if cheap(state)}

    def turn(self, initial: str, fault: int) -> None:
        best: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += CUT_SHORT * (fault == TRUNCATED)
            if (state, initial) in NEXT:
                self._offer(best, NEXT[state, initial], cost, node, "K")
            self._offer(best, ASSISTANT if state == USER else USER, cost + RELABEL, node, "R")
        self.best = self._with_inserts(best)
        if len(self.strings.letter) > self.room:
            self._settle()

    def _settle(self) -> None:
        """Put aside the beginning that all states share, and drop edits that none uses."""
        nodes = [node for _, node in self.best.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            x, y = self.strings.part(shared, node)
            shared = x if self.strings.same(x, y) else self.strings.up[x][0]
        old, self.strings = self.strings, EditStrings()
        self.settled.append(old.text(shared))
        for state, (cost, node) in self.best.items():
            longer = 0
            for letter in old.text(node, old.depth[shared]):
                longer = self.strings.extend(longer, letter)
            self.best[state] = (cost, longer)
        self.room = 2 * len(self.strings.letter) + 8192

    def result(self) -> tuple[int, str]:
        """Cost and edits of the cheapest sound conversation."""
        ends = [self.best[state] for state in (NOTHING, ASSISTANT) if state in self.best]
        least = min(cost for cost, _ in ends)
        nodes = [node for cost, node in ends if cost == least]
        first = nodes[0] if len(nodes) == 1 or self.strings.before(*nodes) else nodes[1]
        return least, "".join(self.settled) + self.strings.text(first)


class Conversation:
    """One conversation as its turns come by: first their faults, then their texts."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], 0)
        self.edits, self.audit, self.last, self.turns = CheapestEdits(), None, None, None
        self.at, self.state, self.written, self.checksum = 0, NOTHING, 0, hashlib.sha256()

    def fault(self, turn: int | None, role: str, fault: int, seen_before: bool, checksum: str) -> None:
        initial = role[:1]
        if fault != BLANK and (seen_before or (self.last and self.last[1:] == (turn, role, checksum))):
            fault = DUPLICATE
        if fault:
            self.counts[("", "blank", "duplicate", "truncated")[fault]] += 1
        if self.last and self.last[0] + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None:
            first, previous, distinct = self.turns or (turn, None, 0)
            self.turns = first, turn, distinct + (turn != previous)
        self.last = (initial, turn, role, checksum)
        self.edits.turn(initial, fault)

    def decide(self) -> None:
        if self.audit is None:
            self.cost, self.audit = self.edits.result()
            self.edits = None
            if self.turns:
                first, last, distinct = self.turns
                self.counts["gaps"] = last - first + 1 - distinct

    def _write(self, role: str | None, text: bytes) -> tuple[int, str, bytes]:
        """The next repaired turn; without a role it has the one that is due."""
        initial = role[:1] if role is not None else "a" if self.state == USER else "u"
        role = role if role is not None else "assistant" if initial == "a" else "user"
        self.state = NEXT[self.state, initial]
        self.checksum.update((b"\n" if self.written else b"") + role.encode() + b":" + text)
        self.written += 1
        return self.written, role, text

    def text(self, role: str, text: bytes) -> Iterator[tuple[int, str, bytes]]:
        """The repaired turns up to this one."""
        self.decide()
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._write(role if edit == "K" else None, text)

    def inserted(self) -> Iterator[tuple[int, str, bytes]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._write(None, b"")


def _scan(turns: DataFrame, conversations: DataFrame | None, id_column: str, want_turns: bool, schema: str) -> DataFrame:
    """Run every conversation through :class:`Conversation`."""
    role, text = (F.coalesce(x, F.lit(" ")) for x in ("role", "text"))
    body = F.btrim(text, F.lit(SPACES))
    fault = (
        F.when(F.length(body) == 0, BLANK).when(~F.substring(body, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    whole = turns.select(
        F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(text.cast("binary")).alias("checksum"), fault.alias("fault"),
    )
    faults = whole.drop("text")
    key = ["id", "role", "checksum"]
    # Texts that a role repeats, with their first turn: one row each, however often they occur.
    repeated = (
        faults.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(*[F.col(x).alias(f"r_{x}") for x in key], F.col("first.turn").alias("first_turn"))
    )
    same = [F.col(x).eqNullSafe(F.col(f"r_{x}")) for x in key]
    marked = faults.join(repeated, same, "left").select(
        "id", F.lit(1).alias("step"), "turn", "role", "checksum", "fault",
        (F.col("r_role").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first_turn"))).alias("seen_before"),
        F.lit(None).cast("binary").alias("text"),
    )
    texts = whole.select(
        "id", F.lit(2).alias("step"), "turn", "role", "checksum", "fault", F.lit(False).alias("seen_before"), F.col("text").cast("binary").alias("text")
    )
    rows = marked.unionByName(texts)
    if conversations is not None:
        known = conversations.select(F.col(id_column).alias("id"), F.lit(0).alias("step")).distinct()
        rows = rows.unionByName(known, allowMissingColumns=True)
    names = [x.split()[0] for x in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, at, now = [], 0, None, None
        types = None

        def finish() -> Iterator[tuple]:
            now.decide()
            for repaired in now.inserted():
                if want_turns:
                    yield at[0], *repaired
            if not want_turns:
                yield at[0], *now.counts.values(), now.cost, now.audit, now.checksum.hexdigest()

        def packed() -> pa.RecordBatch:
            columns = zip(*found) if found else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

        for batch in batches:
            types = [batch.schema.field("id").type, *fixed]
            for id_, step, turn, role, checksum, fault, seen_before, text in zip(*(x.to_pylist() for x in batch.columns)):
                if now is None or at[0] != id_:
                    if now:
                        found += finish()
                    at, now = (id_,), Conversation()
                if step == 1:
                    now.fault(turn, role, fault, seen_before, checksum)
                elif step == 2:
                    repaired = list(now.text(role, text))
                    if want_turns:
                        found += [(id_, *x) for x in repaired]
                        size += len(text)
                if len(found) >= 10_000 or size > 1 << 24:
                    yield packed()
                    found, size = [], 0
        if now:
            found += finish()
            yield packed()

    fixed = [pa.int64(), pa.string(), pa.binary()] if want_turns else [*[pa.int64()] * 6, pa.string(), pa.string()]
    id_type = T.StructType([T.StructField(names[0], turns.schema[id_column].dataType)])
    output = T.StructType([*id_type.fields, *T.DataType.fromDDL(schema).fields[1:]])
    return rows.repartition("id").sortWithinPartitions("id", "step", "turn", "role", "checksum").mapInArrow(scan, output)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """Faults of every conversation, and the edits that repair it.

    ``turns`` has the columns turn, role and text beside the id.  ``gaps``
    counts missing turn numbers, ``illegal`` neighbouring turns whose roles do
    not follow each other.  Of a turn's faults the first counts: ``blank``,
    ``duplicate`` (role and text occurred before), ``truncated`` (does not end
    with a full stop, exclamation or question mark).  ``audit`` has a letter per
    edit: Keep, Relabel, Delete, Insert; ``repaired_sha256`` is the checksum of
    the repaired ``role:text`` lines.  Ids of ``conversations`` that have no
    turns left get a row as well.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _scan(turns, conversations, id_column, False, f"{id_column} long, {counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations, numbered from 1, with role and text."""
    repaired = _scan(turns, None, id_column, True, f"{id_column} long, turn long, role string, text binary")
    return repaired.withColumn("text", F.decode("text", "UTF-8"))
