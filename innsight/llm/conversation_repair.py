"""Repair the structure of conversations with the fewest and smallest edits.

A well-formed conversation may begin with a system turn and then alternates
between user and assistant, who has the last word. A Viterbi search follows, turn
by turn, the cheapest edits that lead to each state. The edits form a tree of
back pointers in which every edit counts what still refers to it. Edits that no
survivor needs are dropped at once, and those that all survivors share are final
and leave the tree. So a conversation of any length streams through a task that
holds only the turns still undecided. Where two ways cost the same, their whole
undecided ends are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: b"user", ASSISTANT: b"assistant"}
# The state after a turn of each role, by the state before it.
_NEXT = {
    EMPTY: {b"s": SYSTEM, b"u": USER},
    SYSTEM: {b"u": USER},
    USER: {b"a": ASSISTANT},
    ASSISTANT: {b"u": USER},
}
_WHOLE = (EMPTY, ASSISTANT)
COST = {"K": 0, "I": 2, "R": 2, "D": 3}
TRUNCATED_COST = 1
# Whatever follows, going on from an assistant turn costs at most so much more than from these states: a system turn
# that could still begin the conversation is deleted instead. A state that is behind by more cannot win.
_LEAD = {EMPTY: COST["D"], SYSTEM: 0}
_WHITE_SPACE = b" \t\n\v\f\r"

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Edit:
    """An edit, the one before it, and how many later edits and survivors refer to it."""

    __slots__ = ("before", "letter", "line", "references")

    def __init__(self, before: Edit | None, letter: str, line: bytes | None):
        self.before, self.letter, self.line, self.references = before, letter, line, 0
        if before:
            before.references += 1


class Repair:
    """The cheapest edits of one conversation, found while its turns pass by."""

    def __init__(self):
        self.root = Edit(None, "", None)
        self.best: dict[int, tuple[int, Edit]] = {}
        self.audit, self.digest, self.lines = bytearray(), hashlib.sha256(), 0
        self._keep(self._with_insertions({EMPTY: (0, self.root, None, None)}))

    def turn(self, role: bytes, text: bytes, unusable: bool, truncated: bool) -> None:
        """Take the next turn, which must be deleted if it is unusable."""
        ways: dict[int, tuple] = {}
        for state, (cost, edit) in self.best.items():
            self._offer(ways, state, (cost + COST["D"], edit, "D", None))
            if unusable:
                continue
            extra = TRUNCATED_COST if truncated else 0
            if (kept := _NEXT[state].get(role[:1])) is not None:
                self._offer(ways, kept, (cost + extra, edit, "K", role + b":" + text))
            for changed in _NEXT[state].values():
                if name := _ROLES.get(changed):
                    self._offer(ways, changed, (cost + extra + COST["R"], edit, "R", name + b":" + text))
        self._keep(self._with_insertions(ways))
        self._emit()

    def finish(self) -> tuple[int, str, str]:
        """Cost and letters of all edits, and the SHA-256 of the repaired conversation."""
        ways: dict[int, tuple] = {}
        for state in _WHOLE:
            if state in self.best:
                self._offer(ways, EMPTY, (*self.best[state], None, None))
        cost, last, *_ = ways[EMPTY]
        self._keep({EMPTY: (cost, last)})
        self._emit()
        return cost, self.audit.decode(), self.digest.hexdigest()

    def _suffix(self, way: tuple) -> str:
        """The undecided edits of a way, first to last."""
        _, edit, letter, _ = way
        letters = [letter or ""]
        while edit is not self.root:
            letters.append(edit.letter)
            edit = edit.before
        return "".join(reversed(letters))

    def _offer(self, ways: dict[int, tuple], state: int, way: tuple) -> None:
        known = ways.get(state)
        if known is None or way[0] < known[0] or (way[0] == known[0] and self._suffix(way) < self._suffix(known)):
            ways[state] = way

    def _with_insertions(self, ways: dict[int, tuple]) -> dict[int, tuple[int, Edit]]:
        """Turn each state's best way into edits, after empty turns put in where that is cheaper.

        One user and one assistant turn are enough: more would lead back to the same state.
        """
        found = {state: (way[0], Edit(way[1], way[2], way[3]) if way[2] else way[1]) for state, way in ways.items()}
        for state, sources in ((USER, (EMPTY, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            offers = {state: (*found[state], None, None)} if state in found else {}
            for source in sources:
                if source in found:
                    cost, edit = found[source]
                    self._offer(offers, state, (cost + COST["I"], edit, "I", _ROLES[state] + b":"))
            if state in offers:
                cost, edit, letter, line = offers[state]
                if letter:
                    self._release(found.get(state, (0, None))[1])
                    edit = Edit(edit, letter, line)
                found[state] = (cost, edit)
        for state, lead in _LEAD.items():
            if state in found and found[state][0] > found[ASSISTANT][0] + lead:
                self._release(found.pop(state)[1])
        return found

    def _keep(self, best: dict[int, tuple[int, Edit]]) -> None:
        """Make these the survivors and drop what only the previous ones needed."""
        for _, edit in best.values():
            edit.references += 1
        previous, self.best = self.best, best
        for _, edit in previous.values():
            edit.references -= 1
            self._release(edit)

    def _release(self, edit: Edit | None) -> None:
        while edit and edit is not self.root and not edit.references:
            edit = edit.before
            edit.references -= 1

    def _emit(self) -> None:
        """Make the edits final that all survivors share."""
        if self.root.references != 1:
            return
        _, edit = next(iter(self.best.values()))
        shared = []
        while edit is not self.root:
            shared.append(edit)
            edit = edit.before
        while shared and self.root.references == 1:
            final = shared.pop()
            self.audit += final.letter.encode()
            if final.line is not None:
                self.digest.update(b"\n" * (self.lines > 0) + final.line)
                self.lines += 1
            self.root, final.before, final.line = final, None, None


class Conversation:
    """Counts of faults and the repair of one conversation, turn by turn."""

    def __init__(self):
        self.repair = Repair()
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.role: bytes | None = None
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0

    def turn(self, number: int | None, role: bytes, text: bytes, seen: bool) -> None:
        if number is not None and number != self.last_turn:
            self.first_turn = number if self.first_turn is None else self.first_turn
            self.last_turn = number
            self.distinct_turns += 1
        if self.role is not None:
            self.counts["illegal"] += self.role[:1] + role[:1] not in (b"su", b"ua", b"au")
        self.role = role
        end = text.rstrip(_WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end not in b".!?" else None
        if fault:
            self.counts[fault] += 1
        self.repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def result(self) -> tuple:
        if self.distinct_turns:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct_turns
        self.counts["cost"], audit, digest = self.repair.finish()
        return *(self.counts[c] for c in _COUNTS), audit, digest


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns arrive one after the other, over any number of batches."""
    key, conversation, kind = None, None, None

    def finished(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
        return pa.record_batch(columns, names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])

    for batch in batches:
        rows, kind = [], batch.schema.field("conv_id").type
        for conv_id, number, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
            if conversation is None or conv_id != key:
                if conversation:
                    rows.append((key, *conversation.result()))
                key, conversation = conv_id, Conversation()
            conversation.turn(number, role, text, seen)
        yield finished(rows, kind)
    if conversation:
        yield finished([(key, *conversation.result())], kind)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, ``cost``, edits and digest of the repaired text of each ``conv_id`` in ``turns`` (conv_id, turn, role, text).

    Turns come in order of ``turn``, nulls first, then of role and text. A null
    role or text is a single space; turns without a ``conv_id`` form one
    conversation. ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles may not follow each other. A turn is ``blank``, else ``duplicate`` if
    its role and text came before, else ``truncated`` if it lacks an end mark.

    ``audit`` has a letter for each edit in order: K keep, R change the role, D
    delete, I insert an empty turn. The cheapest edits win, then the first in the
    alphabet. ``repaired_sha256`` is that of the lines ``role:text``.
    ``conversations`` may name further ``conv_id``s, which then have no turns.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    # One exchange serves both the search for repeated texts and the repair; each sorts a partition and may spill.
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", *order)
    key = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    repaired = rows.select(
        "conv_id", F.col("turn").cast("long"), F.col("role").cast("binary"), F.col("text").cast("binary"), "seen"
    ).mapInArrow(_repair, f"conv_id {key}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return repaired
    every = conversations.select(F.col("conv_id").alias("known")).distinct()
    return every.join(repaired, F.expr("known <=> conv_id"), "left").select(
        F.col("known").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
