"""Byte-level BPE encoding of whole texts, faster where words repeat.

A byte-level tokenizer cuts text before every single space between two
non-blank characters, whatever stands around it, so the tokens of a text are
the tokens of its space-separated pieces in order. Each distinct piece goes
through the tokenizers library once per Python worker and is then looked up.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

# Pieces remembered before the older half is given up: about 200 bytes each.
MAX_PIECES = 1_200_000

_UNEVEN_SPACE = re.compile(r" \s|\s ")
_WORD = re.compile("[a-z]+")
_SPACE = "\u0120"  # how byte-level vocabularies write a space
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Token ids of texts, equal to encoding each text whole with a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Texts that name one of these, such as an end mark, are encoded whole: it may run across pieces.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a byte-level token has one character for each byte
            self.token_bytes[number] = len(token)
        self.tokenize = self.tokenizer.model.tokenize
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.id_type)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces, each after its space.

        A piece of small letters only is one word, which goes to the model as it
        is. The others are encoded as one text, whose ids are cut at the pieces' borders.
        """
        others = []
        for piece in pieces:
            if _WORD.fullmatch(piece):
                self.pieces[piece] = np.array([token.id for token in self.tokenize(_SPACE + piece)], self.id_type).tobytes()
            else:
                others.append(piece)
        if not others:
            return
        text = " " + " ".join(others)
        ids = self._whole(text)
        data = np.frombuffer(text.encode(), np.uint8)
        borders = np.append(np.flatnonzero(data == 32), len(data))
        cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), borders, "right").tolist()
        raw, size = ids.tobytes(), self.id_type.itemsize
        self.pieces.update(zip(others, (raw[a * size : b * size] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text's tokens."""
        if any(token in text for token in self.special):
            return self._whole(text)
        first, *rest = text.split(" ")
        found = list(map(self.pieces.get, rest))
        new = {piece for piece, ids in zip(rest, found) if ids is None} if None in found else set()
        if first[-1:].isspace() or _UNEVEN_SPACE.search(f" {' '.join(new)} "):
            first, *rest = _SINGLE_SPACE.split(text)
            new = set(rest).difference(self.pieces)
            if any(" " in piece for piece in new):
                return self._whole(text)
            found = None
        if new:
            if len(self.pieces) + len(new) > MAX_PIECES // 2:
                self.pieces, self.older = {}, self.pieces
                new = set(rest)
            known = {piece for piece in new if piece in self.older}
            self.pieces.update((piece, self.older[piece]) for piece in known)
            if new := list(new - known):
                self._learn(new)
            found = None
        head = self._whole(first).tobytes() if first else b""
        return np.frombuffer(head + b"".join(found or map(self.pieces.__getitem__, rest)), self.id_type)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token of ``text``, and the one after its last.

        Tokens that share the bytes of one character all cover that character.
        """
        character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.token_bytes[ids])
        return character[ends - self.token_bytes[ids]], character[ends - 1] + 1


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so what it learns serves all of the worker's tasks."""
    return TextEncoder(path)
