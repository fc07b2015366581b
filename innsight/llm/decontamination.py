"""Benchmark decontamination: find documents that hold a test item, whole or edited.

An item's rare word n-grams are its seeds; phrases that much of the corpus has are
left out as far as an edited copy can spare them. Each place where a document
shares a seed with an item is compared with the item by Smith-Waterman alignment
of words, which scores copies with words changed, added or left out. Places with too few of the item's words to reach the
threshold are passed over, as their alignment could not reach it either.
Case and punctuation are ignored throughout.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import stored, utf8
from innsight.llm.words import Words, blocks, find_words

# Size of the bitmap that spares most n-grams of the corpus the join with those of the items: 2 MB.
BITMAP_BITS = 1 << 24
BITMAP_BUCKET = 1 << 15
# Shared n-grams that put the item's start within so many words of each other stand for one place.
NEAR = 8
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
# An n-gram is common if the corpus has it so many times as often as the middle one of its item.
COMMON = 16


def _item_ngrams(n: int):
    """N-grams of the test items; an item shorter than ``n`` words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = find_words(block["text"], ignore_case_and_punctuation=True)
                grams, at = words.ngrams(n)
                item = words.text_of_word()[at]
                columns = [*(block[c].take(pa.array(item)) for c in ("item_id", "item_key")), pa.array(grams.view(np.int64)), pa.array(at - words.first[item])]
                yield pa.record_batch(columns, names=["item_id", "item_key", "gram", "item_word"])

    return run


def _hits(n: int, bitmap: np.ndarray):
    """Places in the documents whose n-gram may be one of a test item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = find_words(block["text"], ignore_case_and_punctuation=True)
                grams, at = words.ngrams(n)
                bit = grams % np.uint64(BITMAP_BITS)
                found = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                document = words.text_of_word()[at[found]]
                columns = [
                    block["doc_id"].take(pa.array(document)),
                    pa.array(grams[found].view(np.int64)),
                    pa.array(at[found] - words.first[document]),
                ]
                yield pa.record_batch(columns, names=["doc_id", "gram", "doc_word"])

    return run


def _bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each n-gram's hash; at most 512 rows of 4 KB reach the driver, however many items there are."""
    bit = F.pmod("gram", F.lit(BITMAP_BITS))  # equals the unsigned remainder, as the size is a power of two
    rows = (
        grams.select(F.floor(bit / BITMAP_BUCKET).cast("int").alias("bucket"), (bit % BITMAP_BUCKET).alias("position"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
        .collect()
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for bucket, bits in rows:
        begin = bucket * BITMAP_BUCKET // 8
        bitmap[begin : begin + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap


def rare_seeds(grams: DataFrame, hits: DataFrame, n: int, threshold: float) -> DataFrame:
    """The n-grams of each item without the common ones that a copy can spare.

    A copy that reaches the threshold has a limited number of changed words, each
    of which breaks ``n`` n-grams. Of those that are always left, all but one can
    be common ones, so as many of the item's commonest may be left out.
    """
    item = Window.partitionBy("item_id", "item_key")
    counted = grams.join(hits.groupBy("gram").agg(F.count("*").alias("places")), "gram", "left").fillna(0, "places")
    size = F.count("*").over(item)
    changed = F.floor((size + n - 1) * ((1 - threshold) * MATCH / (MATCH - MISMATCH)))
    ranked = counted.select(
        "*",
        (size - changed * n - 1).alias("spare"),
        F.row_number().over(item.orderBy(F.desc("places"), "gram", "item_word")).alias("place"),
        F.greatest(F.percentile("places", F.lit(0.5)).over(item), F.lit(1.0)).alias("middle"),
    )
    return ranked.where((F.col("place") > F.col("spare")) | (F.col("places") <= F.col("middle") * COMMON)).select(*grams.columns)


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of an item against each row of ``windows``, and where the best alignment ends.

    Items and windows hold word hashes, windows padded with 0.
    """
    steps = np.arange(windows.shape[1] + 1) * -GAP
    above = np.zeros((len(windows), windows.shape[1] + 1))
    best, end = np.zeros(len(windows)), np.zeros(len(windows), np.int64)
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = above[:, :-1] + np.where(windows == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above + GAP), 0)
        row = np.maximum.accumulate(row + steps, axis=1) - steps  # words left out of the item, any number of them
        highest = row.max(axis=1)
        end = np.where(highest > best, row.argmax(axis=1), end)
        best = np.maximum(best, highest)
        above = row
    return best, end


@functools.lru_cache(maxsize=10_000)
def _item_words(text: str) -> np.ndarray:
    return find_words(pa.array([text]), ignore_case_and_punctuation=True).hashes


def _score(threshold: float):
    """Align every candidate place of a block of documents with its item."""

    def windows(words: Words, document: int, begin: int, length: int) -> np.ndarray:
        slack = int((1 - threshold) * length * MATCH / -GAP) + NEAR  # more added words would cost too much
        first, last = words.first[document], words.first[document + 1]
        low = max(first, first + begin - slack)
        return np.arange(low, max(low, min(last, first + begin + length + slack)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = find_words(block["text"], ignore_case_and_punctuation=True)
                rows = []
                for document, places in enumerate(block["places"].to_pylist()):
                    for item_id, item_text in {(p["item_id"], p["item_text"]) for p in places}:
                        item = _item_words(item_text)
                        ranges = [windows(words, document, p["begins"], len(item)) for p in places if (p["item_id"], p["item_text"]) == (item_id, item_text)]
                        padded = np.zeros((len(ranges), max(map(len, ranges))), np.uint64)
                        for row, span in zip(padded, ranges):
                            row[: len(span)] = words.hashes[span]
                        enough = np.isin(padded, item).sum(axis=1) * MATCH >= threshold * len(item) * MATCH
                        if not enough.any():
                            continue
                        ranges, padded = [span for span, e in zip(ranges, enough) if e], padded[enough]
                        scores, ends = align(item, padded)
                        top = int(scores.argmax())
                        if scores[top] >= threshold * len(item) * MATCH:
                            last = int(ranges[top][0] + ends[top] - 1)
                            rows.append((document, item_id, scores[top] / (len(item) * MATCH), last - int(words.first[document]) + 1))
                document, item, score, end = map(list, zip(*rows)) if rows else ([], [], [], [])
                columns = [
                    block["doc_id"].take(pa.array(document, pa.int64())),
                    pa.array(item, pa.int64()), pa.array(score, pa.float64()), pa.array(end, pa.int64()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "score", "end_word"])

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, n: int = 3, threshold: float = 0.6) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``score`` and ``end_word``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``score`` is the alignment's share of the best possible one, 1 for
    an item found word for word, and at least ``threshold``; ``end_word`` counts
    the document's words up to the end of the passage. Null and blank texts, rows
    without an id and items of fewer than ``n`` words match nothing; extra
    columns are ignored.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    items = items.withColumn("item_key", F.xxhash64("text"))  # several texts may share an id
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    grams = stored(
        items.select("item_id", "item_key", utf8())
        .mapInArrow(_item_ngrams(n), "item_id long, item_key long, gram long, item_word long")
        .distinct(),
        "item-ngrams",
    )
    hits = stored(
        texts.select("doc_id", utf8()).mapInArrow(_hits(n, _bitmap(grams)), "doc_id long, gram long, doc_word long"), "ngram-hits"
    )
    begins = F.col("doc_word") - F.col("item_word")
    places = (
        hits.join(rare_seeds(grams, hits, n, threshold), "gram")
        .select("doc_id", "item_id", "item_key", begins.alias("begins"), F.floor(begins / NEAR).alias("near"))
        .groupBy("doc_id", "item_id", "item_key", "near")
        .agg(F.min("begins").alias("begins"))
        .join(items.withColumnRenamed("text", "item_text"), ["item_id", "item_key"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item_text", "begins")).alias("places"))
    )
    found = (
        texts.join(places, "doc_id")
        .select("doc_id", utf8(), "places")
        .mapInArrow(_score(threshold), "doc_id long, item_id long, score double, end_word long")
    )
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no test item was found; rows without a ``doc_id`` are kept."""
    return documents.join(contaminated(documents, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti")
