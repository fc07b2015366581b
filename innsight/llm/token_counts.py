"""Tokens per section of a document, counted from one encoding of the whole text.

Encoding sections one by one would cut tokens at their borders and count too
many. Here the whole text is encoded once, every token knows the characters it
covers, and these spans are matched with the sections' spans. A token that
crosses a border belongs to the section that has most of its characters, and to
the earlier one if two have as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tokens import text_encoder
from innsight.llm.words import blocks


def section_of_token(start: np.ndarray, end: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section that each token belongs to; section ``i`` has the characters ``borders[i]`` up to ``borders[i + 1]``."""
    first = np.searchsorted(borders, start, "right") - 1
    last = np.searchsorted(borders, end - 1, "right") - 1
    section = first.copy()
    for token in np.flatnonzero(first < last):
        edges = np.clip(borders[first[token] : last[token] + 2], start[token], end[token])
        section[token] += np.diff(edges).argmax()
    return section


def _attribute(tokenizer: str, separator: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for block in blocks(batch):
                owner, number, begin, length, tokens = [], [], [], [], []
                for row, text in enumerate(block["text"].to_pylist()):
                    text = text or ""
                    parts = text.split(separator)
                    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + len(separator)
                    borders = np.concatenate([[0], np.cumsum(sizes)])
                    start, end = encoder.spans(text, encoder.encode(text))
                    owner.append(np.full(len(parts), row))
                    number.append(np.arange(len(parts)))
                    begin.append(borders[:-1])
                    length.append(sizes - np.append(np.zeros(len(parts) - 1, np.int64), len(separator)))
                    tokens.append(np.bincount(section_of_token(start, end, borders), minlength=len(parts)))
                columns = [pa.array(np.concatenate(c)) for c in (owner, number, begin, length, tokens)]
                columns[0] = block["doc_id"].take(columns[0])
                yield pa.record_batch(columns, names=["doc_id", "section", "start_char", "n_chars", "n_tokens"])

    return run


def tokens_by_section(documents: DataFrame, tokenizer: str, separator: str = "\n") -> DataFrame:
    """One row per section of every document: ``doc_id``, ``section``, ``start_char``, ``n_chars`` and ``n_tokens``.

    Sections are the lines of ``text``, or what another ``separator`` ends; each
    has its separator, so the counts of a document add up to the tokens of its
    whole text. A null or empty text has one empty section without tokens.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, section long, start_char long, n_chars long, n_tokens long"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(_attribute(tokenizer, separator), schema)
