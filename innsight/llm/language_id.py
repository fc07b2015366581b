"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds
its letters' vectors, each rotated by its place, by multiplication; a text's
profile is the sum over its n-grams. A language's prototype is the sum of the
profiles of its training texts, and a text gets the language whose prototype
has the largest cosine with its profile.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import utf8
from innsight.llm.words import blocks, mix, text_bytes

DIMENSIONS = 1024
N = 3
UNKNOWN = "und"
_COLUMNS = 16_384


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (character := chr(code)).isalpha():
            table[code] = ord(character.lower()[0])
    return table


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter, made from its code point alone."""
    words = mix(letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _number(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    if limit > 1 << 24:
        return np.unique(values, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(values, minlength=1))
    place = np.zeros(limit, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values].astype(np.int64)


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One profile per text, and whether the text has a letter.

    Runs of other characters count as one space, as do a text's two ends.
    """
    data, offsets = text_bytes(texts)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    number = np.arange(len(texts))
    ends = np.stack([starts[:-1], starts[1:]], axis=1).ravel()
    letters = np.insert(_letters()[codes], ends, 32)
    text = np.repeat(number, np.diff(starts) + 2)
    is_letter = letters != 32
    has_letter = np.bincount(text[is_letter], minlength=len(texts)) > 0
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    kept[starts[:-1] + 2 * number] = True
    letters, text = letters[kept], text[kept]
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(letters) < N:
        return result, has_letter
    # Letters are numbered by marking those present, which spares sorting them.
    present = np.zeros(0x110000, bool)
    present[letters] = True
    alphabet = np.flatnonzero(present)
    number = np.zeros(0x110000, np.int64)
    number[alphabet] = np.arange(len(alphabet))
    letter, size = number[letters], len(alphabet)
    inside = text[N - 1 :] == text[: len(text) - N + 1]
    grams = np.zeros(len(letters) - N + 1, np.int64)
    for k in range(N):
        grams = grams * size + letter[k : len(letters) - N + 1 + k]
    grams, text = grams[inside], text[: len(inside)][inside]
    distinct, gram = _number(grams, size**N)
    vectors = _letter_vectors(alphabet)
    order = np.argsort(gram, kind="stable") if len(distinct) > _COLUMNS else slice(None)
    gram, text = gram[order], text[order]
    for low in range(0, len(distinct), _COLUMNS):
        codes = distinct[low : low + _COLUMNS]
        a, b = np.searchsorted(gram, [low, low + _COLUMNS]) if len(distinct) > _COLUMNS else (0, len(gram))
        counts = np.bincount(text[a:b] * len(codes) + gram[a:b] - low, minlength=len(texts) * len(codes))
        bound = np.ones((len(codes), DIMENSIONS), np.float32)
        for place in range(N):
            bound *= np.roll(vectors, place, axis=1)[codes // size**place % size]
        result += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return result, has_letter


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the profiles of each language's texts over a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for block in blocks(batch, size=1 << 20):
            vectors, _ = profiles(block["text"])
            names = np.array(block["lang"].to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
    yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "profile"])


@dataclass
class LanguageModel:
    """Languages in alphabetical order and their prototypes, scaled to length 1."""

    languages: list[str]
    prototypes: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """Learn a prototype of each ``lang`` from all rows of ``documents`` (text, lang) that have one.

    The driver receives one vector per language.
    """
    sums = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(utf8(), "lang").mapInArrow(_bundle, "lang string, profile array<double>")
    rows = (
        sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]).alias("profile"))
        .orderBy("lang")
        .collect()
    )
    prototypes = np.array([r.profile for r in rows], np.float32).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    known = lengths[:, 0] > 0
    return LanguageModel([r.lang for r, k in zip(rows, known) if k], prototypes[known] / lengths[known])


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=1 << 20):
                vectors, has_letter = profiles(block["text"])
                names, scores = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
                if model.languages:
                    cosines = vectors @ model.prototypes.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                    best = cosines.argmax(axis=1)
                    names[has_letter] = np.array(model.languages, object)[best[has_letter]]
                    scores[has_letter] = np.clip(cosines.max(axis=1), 0, 1)[has_letter]
                columns = {name: block[name] for name in block.schema.names if name != "text"}
                yield pa.record_batch(columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return run


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every row.

    A null text, one without a letter, or any text while no language is known, is
    ``und`` with score 0; of equally close languages the first in the alphabet wins.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8()).mapInArrow(_predict(model), f"doc_id {key}, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, set aside to measure predictions on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def in_known_language(documents: DataFrame, min_score: float = 0.28, min_chars: int = 40, full_chars: int = 300) -> DataFrame:
    """Keep the documents whose text resembles a language that the labelled documents have.

    Texts without a letter go. From ``full_chars`` characters on, held-out texts of
    European languages score above ``min_score`` with their own language and below
    it with others, but for about one in a hundred. Shorter texts have fewer n-grams
    and score lower, so they need a part of it in proportion to their length; those
    under ``min_chars`` characters tell nothing, and stay. Rows without a ``doc_id``
    cannot be matched to their prediction and stay as well.
    """
    found = identify(documents.where("doc_id IS NOT NULL"), train(documents.where(~is_held_out())))
    unlike = found.groupBy("doc_id").agg(F.min("score").alias("score"), F.max(F.col("lang_pred") == UNKNOWN).alias("unknown"))
    unlike = unlike.where(F.col("unknown") | (F.col("score") < min_score)).alias("unlike")
    chars = F.length("documents.text")
    too_low = F.col("unlike.score") < F.least(chars / full_chars, F.lit(1.0)) * min_score
    rejected = F.col("unlike.unknown") | ((chars >= min_chars) & too_low)
    return documents.alias("documents").join(unlike, (F.col("documents.doc_id") == F.col("unlike.doc_id")) & rejected, "left_anti")
