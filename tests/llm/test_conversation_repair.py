"""Conversation repair against a search through all edit sequences. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest
from texts import WORD

from innsight.llm import conversation_repair

COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(turns, state="", cost=0, audit="", lines=()):
    """Every repair with at most two inserted turns in a row: cost, letters, lines."""
    inserted = len(audit) - len(audit.rstrip("I"))
    if not turns and re.fullmatch("(s?(ua)+)?", state):
        yield cost, audit, lines
    follows = "a" if state.endswith("u") else "u"
    name = {"a": "assistant", "u": "user"}[follows]
    if inserted < 2:
        yield from all_repairs(turns, state + follows, cost + 2, audit + "I", (*lines, f"{name}:"))
    if turns:
        (role, text, unusable, truncated), rest = turns[0], turns[1:]
        yield from all_repairs(rest, state, cost + 3, audit + "D", lines)
        if not unusable:
            if role[:1] == follows or (role[:1] == "s" and not state):
                yield from all_repairs(rest, state + role[:1], cost + truncated, audit + "K", (*lines, f"{role}:{text}"))
            yield from all_repairs(rest, state + follows, cost + truncated + 2, audit + "R", (*lines, f"{name}:{text}"))


def plain_result(rows):
    """Faults and cheapest repair of (turn, role, text) rows in order."""
    seen, faults, turns = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    rows = [(turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    for _, role, text in rows:
        words = WORD.findall(text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = min(all_repairs(turns))
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversation(rng, length):
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    rows = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(length)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] if r[1] is not None else " ", r[2] if r[2] is not None else " "))


def test_repairs_equal_the_best_of_all_edit_sequences(spark):
    rng = random.Random(8)
    conversations = {number: conversation(rng, number % 5 + 1) for number in range(120)}
    conversations[None] = conversation(rng, 3)
    rows = [(conv_id, *row, "x") for conv_id, turns in conversations.items() for row in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string")
    known = spark.createDataFrame([(i,) for i in [*conversations, 500, 500]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, known).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv_id: plain_result(turns) for conv_id, turns in conversations.items()} | {500: nothing}
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def undecided(repair):
    """Edits in the tree: all those that a survivor still leads to."""
    found = set()
    for _, edit in repair.best.values():
        while edit is not repair.root:
            found.add(edit)
            edit = edit.before
    return len(found)


@pytest.mark.parametrize("damage", [0, 0.3])
def test_a_long_conversation_keeps_few_edits_in_memory(damage):
    rng, repair, most = random.Random(2), conversation_repair.Repair(), 0
    for number in range(20_000):
        role = b"user" if number % 2 == 0 or rng.random() < damage else b"assistant"
        repair.turn(role, b"word.", rng.random() < damage / 3, rng.random() < damage)
        most = max(most, undecided(repair))
    cost, audit, _ = repair.finish()
    assert most < 200 and len(audit.replace("I", "")) == 20_000
    assert cost > 0 if damage else (cost, audit) == (0, "K" * 20_000)
