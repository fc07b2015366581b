"""Text quality: simple repetition rules and a log-likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets, one of trusted texts and one of the whole corpus, give each
document the mean log ratio of its n-grams. All documents are judged by one
threshold, which follows from what trusted texts score that were held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import utf8
from innsight.llm.words import Words, blocks, find_words, mix, sum_by_text, text_bytes

BUCKETS = 10_000
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# N-grams of the corpus that the trusted texts are topped up with.
PRIOR_NGRAMS = 100_000

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and word pair."""
    pairs, at = words.ngrams(2)
    text = words.text_of_word()
    hashes = np.concatenate([words.hashes, pairs])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[at]])


@dataclass
class LogRatios:
    """Log ratio of each bucket's probability in trusted texts and in the whole corpus, and the lowest score to keep."""

    ratios: np.ndarray
    threshold: float = -0.06


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets in ascending order, as the gaps between them: a byte of 255 adds to the gap that follows."""
    for batch in batches:
        for block in blocks(batch):
            bucket, text = _features(find_words(block["text"]))
            text, bucket = np.divmod(np.sort(text * BUCKETS + bucket), BUCKETS)
            gaps = np.diff(bucket, prepend=0)
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            gaps[begins] = bucket[begins]
            ends = np.cumsum(gaps // 255 + 1)
            packed = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
            packed[ends - 1] = gaps % 255
            offsets = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(block) + 1))]
            ngrams = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield pa.record_batch({"doc_id": block["doc_id"], "ngrams": ngrams.cast(pa.binary())})


def _unpack(ngrams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram that ``_pack`` packed."""
    packed, offsets = text_bytes(ngrams)
    sums = np.concatenate([[0], np.cumsum(packed, dtype=np.int64)])
    text = np.repeat(np.arange(len(ngrams)), np.diff(offsets))
    last = packed < 255
    return (sums[1:] - sums[offsets[text]])[last], text[last]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of a task's texts: those of the corpus (half 0), and either half of the trusted ones."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        for block in blocks(batch, "ngrams"):
            bucket, text = _unpack(block["ngrams"])
            half = np.array(block["half"].to_pylist())[text]
            for number in range(3):
                counts[number] += np.bincount(bucket[half == number], minlength=BUCKETS)
    yield pa.record_batch([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], names=["bucket", "corpus", "one", "two"])


def _compare(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratios; few trusted texts tell little, so they are topped up with n-grams as the corpus has them."""
    shares = corpus / corpus.sum()
    trusted = trusted + shares * PRIOR_NGRAMS
    return np.log(trusted / trusted.sum()) - np.log(shares)


def log_ratios(documents: DataFrame, trusted_ids: DataFrame) -> LogRatios:
    """Learn the ratios from trusted texts and the whole corpus, and the threshold from the trusted texts alone.

    All documents count for the corpus, and all that ``trusted_ids`` names as
    trusted. Either half of these is scored by what the other half says. A text is
    too unlike them if it scores twice as far below the corpus's average as the
    lowest hundredth, with scores taken to five decimals.
    """
    half = (F.crc32(F.col("doc_id").cast("string")) % 2 + 1).cast("int")
    texts = documents.select("doc_id", utf8())
    trusted = trusted_ids.select("doc_id").distinct()
    # Only packed n-grams are moved to the ids, a fraction of the texts, and ids are never held in memory all at once.
    key = documents.schema["doc_id"].dataType.simpleString()
    packed = texts.mapInArrow(_pack, f"doc_id {key}, ngrams binary")
    chosen = packed.join(trusted.hint("shuffle_hash"), "doc_id").select("ngrams", half.alias("half"))
    counted = packed.select("ngrams", F.lit(0).alias("half")).union(chosen)
    counts = counted.mapInArrow(_count, "bucket long, corpus long, one long, two long")
    rows = counts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("corpus", "one", "two"))).collect()
    corpus, one, two = np.ones(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in rows:
        corpus[row.bucket] += row.corpus
        one[row.bucket], two[row.bucket] = row.one, row.two
    # All texts are scored where they lie: joining the scores to the ids moves far less than joining the texts again.
    held_out = [
        judge_quality(texts.where(half == number), LogRatios(_compare(others, corpus))).join(trusted, "doc_id", "left_semi")
        for number, others in ((1, two), (2, one))
    ]
    # Rounded scores have few different values, which is all that an exact percentile keeps in memory.
    scores = held_out[0].unionByName(held_out[1]).where("NOT base_failed").select(F.round("score", 5).alias("score"))
    lowest = scores.agg(F.percentile("score", F.lit(0.01))).first()[0]
    return LogRatios(_compare(one + two, corpus), 2 * min(lowest or 0.0, 0.0))


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of them are not the first there."""
    _, first, group, counts = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return counts[group] > 1, later


def text_measures(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    """Words, their characters, symbols, repeated lines and words in repeated windows, for each text."""
    words = find_words(texts)
    text = words.text_of_word()
    count = len(texts)
    character = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[words.data])])
    lines = find_words(texts, separators="\n")
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    line_text = lines.text_of_word()[filled]
    _, later = _repeated(lines.hashes[filled], line_text)
    windows, at = words.ngrams(WINDOW)
    twice, _ = _repeated(windows, text[at])
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return words, {
        "n_words": words.counts(),
        "word_chars": sum_by_text(character[words.end] - character[words.start], text, count),
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_dup_lines": np.bincount(line_text[later], minlength=count),
        "n_repeat_words": np.bincount(text[covered], minlength=count),
    }


def _judge(model: LogRatios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words, measures = text_measures(block["text"])
                bucket, text = _features(words)
                ngrams = np.bincount(text, minlength=len(block))
                score = sum_by_text(model.ratios[bucket], text, len(block)) / np.maximum(ngrams, 1)
                failed = (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])
                columns = {"doc_id": block["doc_id"]} | {k: pa.array(v.astype(np.int64)) for k, v in measures.items()}
                columns |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & (score >= model.threshold)), "score": pa.array(score)}
                yield pa.record_batch(columns)

    return run


def judge_quality(documents: DataFrame, model: LogRatios) -> DataFrame:
    """Measures, ``base_failed``, ``kept`` and the mean log ratio ``score`` of every row of (doc_id, text).

    A text fails the simple rules with fewer than 20 words, or with over 30% of
    its words in eight-word windows that occur at least twice in it. Others are
    kept if their score reaches the model's threshold. A null text has no words and
    score 0; extra columns are ignored.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"
    return documents.select("doc_id", utf8()).mapInArrow(_judge(model), schema)
