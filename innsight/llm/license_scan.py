"""Find licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over a text's words. What follows a tag is read as a licence expression: a
shunting-yard parser puts its ``and``, ``or`` and ``with`` into evaluation order,
and the evaluation tells how freely the text may be used.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innsight.llm.tables import utf8
from innsight.llm.words import blocks

# How freely texts under a licence may be used: 1 with credit at most, 0.5 if results stay under the same licence,
# 0 if commercial use, changes or any use is reserved.
FREEDOM = {
    "apache": 1.0, "bsd": 1.0, "cc-by": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "agpl": 0.5, "cc-by-sa": 0.5, "epl": 0.5, "gpl": 0.5, "lgpl": 0.5, "mpl": 0.5, "odbl": 0.5,
    "cc-by-nc": 0.0, "cc-by-nc-nd": 0.0, "cc-by-nc-sa": 0.0, "cc-by-nd": 0.0, "reserved": 0.0, "other": 0.0,
}

# Words of a notice, and the licence that it names.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "isc license": "isc",
    "zlib license": "zlib",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "all rights reserved": "reserved",
}

# Words of the tags before a licence expression.
TAGS = ("spdx license identifier", "license expression")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t:=\"']*([()]|[a-z0-9][a-z0-9.+:-]*)")
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_WORDS = bytes(c if c in _KEPT else 32 for c in bytes(range(256)).lower())

_FOUND = pa.list_(pa.struct([
    ("phrase", pa.string()), ("label", pa.string()), ("places", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())
]))
_SCHEMA = (
    "n_words long, notices array<struct<phrase:string,label:string,places:long,first_word:long,last_word:long>>, "
    "expressions array<string>, labels array<string>, freedom double"
)


def license_label(identifier: str) -> str:
    """The licence that an identifier such as ``gpl-2.0-or-later`` names, without its version; else ``other``."""
    fits = [label for label in FREEDOM if f"{identifier}-".startswith((f"{label}-", f"{label}+"))]
    return max(fits, key=len, default="other")


def in_evaluation_order(tokens: Iterable[str]) -> list[str]:
    """Operands and operators of an expression in postfix order, up to the first token that does not continue it."""
    output, waiting, open_ended = [], [], 0
    operand_next = True
    for token in tokens:
        if operand_next and token != ")" and token not in _PRECEDENCE:
            if token == "(":
                waiting.append(token)
                open_ended += 1
            else:
                output.append(token)
                operand_next, open_ended = False, 0
        elif not operand_next and token in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next, open_ended = True, 1
        elif not operand_next and token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        else:
            break
    del waiting[len(waiting) - open_ended :]  # operators that no operand follows
    return output + [operator for operator in reversed(waiting) if operator != "("]


def evaluate(postfix: list[str]) -> tuple[str, set[str], float] | None:
    """An expression in full brackets, its licences, and its freedom: the best of an ``or``, the worst of an ``and``.

    An exception after ``with`` goes half of the way to full freedom.
    """
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = license_label(token)
            stack.append((token, {label}, FREEDOM[label]))
            continue
        (right, more, b), (left, labels, a) = stack.pop(), stack.pop()
        freedom = {"or": max(a, b), "and": min(a, b), "with": (a + 1) / 2}[token]
        stack.append((f"({left} {token} {right})", labels if token == "with" else labels | more, freedom))
    return stack[0] if stack else None


class TaggedText:
    """Reads the expressions in a text that has identifier tags."""

    def __init__(self, text: bytes):
        inside = np.frombuffer(text.translate(_WORDS), np.uint8) != 32
        self.word_ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
        self.text = text.lower()

    def _tokens(self) -> Iterator[str]:
        while match := _TOKEN.match(self.text, self.at):
            self.at = match.end()
            yield match[1].decode().rstrip(".")
            if match[1].endswith(b"."):  # the sentence is over
                break

    def expression_after(self, word: int) -> tuple[tuple[str, set[str], float] | None, int]:
        """The evaluated expression after the word with this number, and the number of the first word behind it."""
        self.at = int(self.word_ends[word])
        found = evaluate(in_evaluation_order(self._tokens()))
        return found, int(np.searchsorted(self.word_ends, self.at, "right"))


@functools.cache
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (*phrases, *((tag, "") for tag in TAGS)):
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: bytes, phrases: tuple[tuple[str, str], ...]) -> dict:
    """Words, notices, expressions, licences and freedom of one text."""
    words = b" " + text.translate(_WORDS) + b" "
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    words = words.decode("latin-1")
    notices, expressions, outermost, labels = {}, {}, [], set()
    at = before = behind = 0
    tagged = None
    for end, (phrase, label) in _automaton(phrases).iter(words):
        begin = end + 1 - len(phrase) - 2
        before += words.count(" ", at, begin) if begin >= at else -words.count(" ", begin, at)
        at = begin
        if not label:
            tagged = tagged or TaggedText(text)
            found, behind = tagged.expression_after(before + phrase.count(" "))
            if found:
                expressions[found[0]] = found
            continue
        known = notices.setdefault(phrase, {"phrase": phrase, "label": label, "places": 0, "first_word": before})
        known |= {"places": known["places"] + 1, "last_word": before}
        if before < behind:
            continue  # the expression says how this licence applies
        # A phrase within a longer one does not name a licence of its own.
        if outermost and outermost[-1][1] <= begin:
            labels.update(name for _, _, name in outermost)
            outermost.clear()
        while outermost and outermost[-1][0] >= begin and outermost[-1][1] <= end:
            outermost.pop()
        if not outermost or outermost[-1][1] < end:
            outermost.append((begin, end, label))
    labels.update(name for _, _, name in outermost)
    freedoms = [FREEDOM.get(label, 0.0) for label in labels]
    for _, more, freedom in expressions.values():
        labels |= more
        freedoms.append(freedom)
    return {
        "n_words": words.count(" ") - 1,
        "notices": sorted(notices.values(), key=lambda n: n["phrase"]),
        "expressions": sorted(expressions),
        "labels": sorted(labels),
        "freedom": min(freedoms, default=0.0),
    }


def _scan(phrases: tuple[tuple[str, str], ...]):
    types = {"n_words": pa.int64(), "notices": _FOUND, "expressions": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "freedom": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = [scan_text(text or b"", phrases) for text in block["text"].to_pylist()]
                columns = {name: pa.array([f[name] for f in found], kind) for name, kind in types.items()}
                yield pa.record_batch({"doc_id": block["doc_id"]} | columns)

    return run


def scan_licenses(documents: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence notices and expressions of every row of (doc_id, text).

    ``notices`` maps phrases, as lower-case words with single spaces, to
    licences. Words are runs of letters, digits and non-ASCII characters; A-Z count as
    lower case. For each phrase found, ``notices`` has the number of its places
    and the numbers of the words at which the first and the last begin.
    ``expressions`` are those after identifier tags. ``labels`` names the licences of
    both, and ``freedom`` is that of the strictest, since all apply together; it is 0
    where nothing grants any use. A null text is empty; other columns are ignored.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8()).mapInArrow(_scan(tuple(notices.items())), f"doc_id {key}, {_SCHEMA}")
