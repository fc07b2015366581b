"""Words and word n-grams of whole Arrow text columns as NumPy arrays.

Texts are never split into Python strings: word borders and 64-bit word hashes
come from array operations on the column's UTF-8 bytes, a few megabytes at a
time. Words are maximal runs without ASCII white space, or, for comparisons
that should survive edits of case and punctuation, runs of letters, accents and
digits of any script after Unicode case folding.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(step: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, step, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


@dataclass
class Words:
    """All words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, the block's texts one after the other.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every n-gram that lies within one text, and the index of its first word."""
        last = np.repeat(self.first[1:], self.counts()) - n
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        grams = np.zeros(len(at), np.uint64)
        for k in range(n):
            grams = grams * _GRAM_STEP + self.hashes[at + k]
        return mix(grams), at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a binary or string array and where each text begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    column = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    if not len(batch):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    row = 0
    while row < len(batch):
        following = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield batch.slice(row, following - row)
        row = following


@functools.cache
def _word_characters() -> np.ndarray:
    """For every code point itself, or a space where it is no letter, accent or digit."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LMN" else 32 for c in range(0x110000)], np.uint32)


def _folded(texts: pa.Array) -> pa.Array:
    """The texts in Unicode case folding, with spaces for punctuation and symbols."""
    folded = [(t or b"").decode("utf-8", "replace").casefold() for t in texts.cast(pa.large_binary()).to_pylist()]
    codes = _word_characters()[np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)]
    ends = np.cumsum([0, *map(len, folded)])
    sizes = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[ends]
    data = codes.tobytes().decode("utf-32-le").encode()
    return pa.Array.from_buffers(pa.large_binary(), len(folded), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def find_words(texts: pa.Array, ignore_case_and_punctuation: bool = False, separators: str | None = None) -> Words:
    """Find and hash the words of a block of texts; a null or blank text has none.

    With ``separators``, the runs between these ASCII characters take the place of words.
    Where case and punctuation are ignored, byte positions are those in the folded texts.
    """
    data, offsets = text_bytes(_folded(texts) if ignore_case_and_punctuation else texts)
    separates = _WHITE_SPACE
    if separators is not None:
        separates = np.isin(np.arange(256), [ord(c) for c in separators])
    inside = ~separates[data]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[:-1][filled]
    begins[borders] = inside[borders]
    borders = offsets[1:][filled] - 1
    ends[borders] = inside[borders]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(np.zeros(0, np.uint64), first, start, end, data, offsets)
    lengths = end - start
    before = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(before, lengths)
    values = _BYTE_CODES[data[inside]] * _powers(_STEP, int(lengths.max()))[within]
    return Words(mix(np.add.reduceat(values, before) + lengths.astype(np.uint64)), first, start, end, data, offsets)


def sum_by_text(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sum ``values`` over the texts they belong to."""
    return np.bincount(text, weights=values, minlength=texts)


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: pa.Scalar, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a long text into arrays of about ``size`` bytes each, between words."""
    data, begin = memoryview(text.as_buffer() or b""), 0
    while begin < len(data):
        space = _SPACE.search(data, begin + size)
        end = space.start() if space else len(data)
        yield pa.array([data[begin:end]], pa.large_binary())
        begin = end


def count_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and of different words of each text; a long text on its own is read piece by piece."""
    if len(texts) == 1 and texts.nbytes > 2 * BLOCK_BYTES:
        count, seen = 0, np.zeros(0, np.uint64)
        for piece in pieces(texts[0]):
            hashes = find_words(piece).hashes
            count, seen = count + len(hashes), np.union1d(seen, hashes)
        return np.array([count]), np.array([len(seen)])
    words = find_words(texts)
    text = words.text_of_word()
    _, first = np.unique(mix(words.hashes + text.astype(np.uint64) * _STEP), return_index=True)
    return words.counts(), np.bincount(text[first], minlength=len(texts))
