"""Score documents with a stupid-backoff n-gram model of the corpus they are in.

The probability of a word is the count of the n-gram it ends over the count of
the n-gram's context; where the rest of the corpus lacks the n-gram, a shorter
one takes its place at a discount. A document's own occurrences are taken out of
all counts, or each rare n-gram would prove itself.

Documents are dealt into blocks of bounded size. Each block lists its distinct
n-grams with their counts; the lists are cut by the n-grams' hashes, added up in
one count table for each range of hashes, and the totals go back to the blocks,
where they are joined to every position and summed per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import utf8
from innsight.llm.words import blocks, find_words, mix

BLOCK_BYTES = 8 << 20
DISCOUNT = 0.4
# The hash of an n-gram is its range's number and as many further bytes.
GRAM_BYTES = 5


class _Block:
    """All n-grams of a block's documents; ``gram[k][i]`` is the number of the k-gram that ends at word ``i``, or -1."""

    def __init__(self, texts: pa.Table, order: int):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in texts.select(["text"]).to_batches():
            for block in blocks(batch):
                words = find_words(block["text"])
                hashes.append(words.hashes)
                counts.append(words.counts())
        words, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        grams, running = [np.zeros(len(words), np.uint64)], np.zeros(len(words), np.uint64)
        for k in range(1, order + 1):
            running = mix(np.concatenate([[np.uint64(0)], running[:-1]]) + np.uint64(k)) + words if k > 1 else words
            grams.append(mix(running + np.uint64(k)))
        exists = [place >= k - 1 for k in range(order + 1)]
        flat = np.concatenate([g[e] for g, e in zip(grams, exists)])
        self.distinct, number, self.occurrences = np.unique(flat, return_inverse=True, return_counts=True)
        self.gram, begin = [], 0
        for there in exists:
            numbers = np.full(len(words), -1)
            numbers[there] = number[begin : begin + there.sum()]
            begin += there.sum()
            self.gram.append(numbers)

    def elsewhere(self, totals: np.ndarray, k: int) -> np.ndarray:
        """Occurrences, outside its own document, of the k-gram that ends at each word."""
        there = self.gram[k] >= 0
        pairs = self.document[there] * np.int64(len(self.distinct)) + self.gram[k][there]
        _, pair, own = np.unique(pairs, return_inverse=True, return_counts=True)
        result = np.zeros(len(there))
        result[there] = totals[self.gram[k][there]] - own[pair]
        return result


def _list_ngrams(order: int, range_bits: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, order)
        ranges = (block.distinct >> np.uint64(64 - range_bits)).astype(np.int64)
        rest = (block.distinct << np.uint64(range_bits)) >> np.uint64(64 - 8 * GRAM_BYTES)
        packed = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES]
        found, begins = np.unique(ranges, return_index=True)
        ends = np.append(begins[1:], len(ranges))
        counts = block.occurrences.astype("<u4")
        return pa.table(
            {
                "block": pa.array(np.full(len(found), key[0].as_py(), np.int64)),
                "range": pa.array(found),
                "grams": pa.array([packed[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
            }
        )

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total the n-grams of one range of hashes over all blocks, in the order in which each block lists them."""
    lists = [np.frombuffer(g, np.uint8).reshape(-1, GRAM_BYTES) for g in table["grams"].to_pylist()]
    grams = np.zeros((sum(map(len, lists)), 8), np.uint8)
    np.concatenate(lists, out=grams[:, :GRAM_BYTES])
    _, number = np.unique(grams.view("<u8").ravel(), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in table["counts"].to_pylist()])
    totals = np.bincount(number, weights=counts)[number].astype("<u8")
    ends = np.cumsum([len(g) for g in lists])
    parts = [totals[end - len(g) : end].tobytes() for end, g in zip(ends, lists)]
    return pa.table({"block": table["block"], "range": table["range"], "totals": pa.array(parts, pa.binary())})


def _score(order: int):
    def run(documents: pa.Table, totals: pa.Table) -> pa.Table:
        block = _Block(documents, order)
        parts = sorted(zip(totals["range"].to_pylist(), totals["totals"].to_pylist()))
        total = np.frombuffer(b"".join(part for _, part in parts), "<u8").astype(np.float64)
        lower = block.elsewhere(total, 0)
        probability = np.ones(len(lower))
        for k in range(1, order + 1):
            count = block.elsewhere(total, k)
            if k == 1:  # a word that no other document has counts as half an occurrence
                probability = np.maximum(count, 0.5) / np.maximum(lower, 1)
            else:
                context = np.concatenate([[0.0], lower[:-1]])
                probability = np.where(count > 0, count / np.maximum(context, 1), np.where(block.gram[k] >= 0, DISCOUNT, 1) * probability)
            lower = count
        sums = np.bincount(block.document, weights=np.log(probability), minlength=len(block.counts))
        scores = pa.array(sums / np.maximum(block.counts, 1), mask=block.counts == 0)
        return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(block.counts), "log_score": scores})

    return run


def score_documents(documents: DataFrame, order: int = 2) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` of every row of (doc_id, text).

    ``log_score`` is the mean natural logarithm of the words' backoff scores: the
    nearer to 0, the more the text is like the rest of the corpus. It is null for
    a text without words. Extra columns are ignored.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks_needed = size // BLOCK_BYTES + 1
    range_bits = max(1, int(blocks_needed - 1).bit_length())
    number = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks_needed))
    dealt = documents.select("doc_id", utf8(), number.alias("block"))
    lists = dealt.groupBy("block").applyInArrow(_list_ngrams(order, range_bits), "block long, range long, grams binary, counts binary")
    totals = lists.groupBy("range").applyInArrow(_add_up, "block long, range long, totals binary")
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_score(order), f"doc_id {key}, n_words long, log_score double")
