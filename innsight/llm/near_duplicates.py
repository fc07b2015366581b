"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding.

Two documents are linked if the sets of their word n-grams have a Jaccard
similarity of at least the threshold. The number of bands and rows follows from
the recall wanted for pairs exactly at the threshold; pairs above it are found
more surely still. Every candidate is verified on its full n-gram set.

Equal texts are joined once, through one representative. Buckets of any size are
compared completely: a large one is cut into blocks that are compared two by two
with matrix products, and only each document's number of links and its group
leave a comparison, never the single pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import stored, utf8
from innsight.llm.words import blocks, find_words, mix

BLOCK_DOCUMENTS = 256
_COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 96) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with at least this probability.

    More rows let fewer dissimilar pairs through, so the largest number of rows
    that ``max_hashes`` allows is taken.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams and the text each belongs to.

    A text of fewer than ``n`` words has one n-gram, all of its words; a text
    without words has none.
    """
    words = find_words(texts)
    grams, at = words.ngrams(n)
    text = words.text_of_word()
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < n))
    if not len(short):
        return grams, text[at]
    whole = counts[short].astype(np.uint64)
    for k in range(n - 1):
        longer = counts[short] > k
        whole[longer] = mix(whole[longer] + words.hashes[words.first[short[longer]] + k])
    owner = np.concatenate([text[at], short])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([grams, whole])[order], owner[order]


def _scattered(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of a family of cheap hash functions, each of which orders the n-grams anew."""
    values = values * factor
    return values ^ (values >> np.uint64(31))


def _signatures(n: int, bands: int, rows: int):
    random = np.random.Generator(np.random.PCG64(5))
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                grams, text = shingles(block["text"], n)
                if not len(grams):
                    continue
                begins = np.flatnonzero(np.diff(text, prepend=-1))
                keys = np.zeros((len(begins), bands), np.uint64)
                for k, factor in enumerate(factors):
                    lowest = np.minimum.reduceat(_scattered(grams, factor), begins)
                    keys[:, k // rows] = mix(keys[:, k // rows] + lowest)
                keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                flat = pa.array(keys.ravel())
                yield pa.record_batch(
                    [
                        block["doc_id"].take(pa.array(text[begins])),
                        block["digest"].take(pa.array(text[begins])),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(begins) + 1, dtype=np.int32) * bands), flat),
                    ],
                    names=["doc_id", "digest", "bands"],
                )

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                grams, text = shingles(block["text"], n)
                borders = np.searchsorted(text, np.arange(len(block) + 1))
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(borders, borders[1:])]
                columns = {name: block[name] for name in block.schema.names if name != "text"}
                yield pa.record_batch(columns | {"grams": pa.array(sets, pa.binary())})

    return run


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right set."""
    sizes = [len(s) for s in left + right]
    values, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    is_left = row < len(left)
    both = np.bincount(column[is_left], minlength=len(values)).astype(bool)
    both &= np.bincount(column[~is_left], minlength=len(values)).astype(bool)
    kept = both[column]
    column, row = (np.cumsum(both) - 1)[column[kept]], row[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    result = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(both.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        width = int(column[b - 1]) - low + 1
        has = np.zeros((len(sizes), width), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        result += has[: len(left)] @ has[len(left) :].T
    return result


def _compare(threshold: float):
    """Links within a bucket, or between two blocks of a large one.

    A pair that shares several buckets counts only in the one with the lowest
    number, so every link is counted once.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        bucket, low, high = (k.as_py() for k in key)
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        part = table["part"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()]
        buckets = [np.array([b for b in shared if b < bucket], np.int64) for shared in table["buckets"].to_pylist()]
        a = np.flatnonzero(part == low)
        b = np.flatnonzero(part == high)
        if not len(a) or not len(b):
            return pa.table({"doc_id": ids[:0], "links": copies[:0], "leader": ids[:0]})
        common = _common([sets[i] for i in a], [sets[i] for i in b])
        sizes = np.array([len(s) for s in sets], np.float32)
        linked = common >= threshold * (sizes[a][:, None] + sizes[b][None] - common) - 1e-4
        linked &= _common([buckets[i] for i in a], [buckets[i] for i in b]) == 0
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += linked @ copies[b]
        if low != high:
            links[b] += linked.T @ copies[a]
        leader = ids.copy()
        while True:  # the smallest id that links reach, within this comparison
            before = leader.copy()
            for rows, others, matrix in ((a, b, linked), (b, a, linked.T)):
                reached = np.where(matrix, leader[others][None], np.iinfo(np.int64).max).min(axis=1)
                leader[rows] = np.minimum(leader[rows], reached)
            if (leader == before).all():
                break
        found = links > 0
        return pa.table({"doc_id": ids[found], "links": links[found], "leader": leader[found]})

    return run


def connected_groups(edges: DataFrame) -> DataFrame:
    """The smallest id of each connected group, for every id that ``edges`` (a, b) name.

    Edges turn towards smaller ids, in turn from the larger and the smaller
    neighbours of each id, until every group is a star around its smallest id.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        small = small.select("e.a", F.col("e.low").alias("b")).where("a != b").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        state = now


def near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per ``doc_id``: ``class_id`` (smallest id of its group) and ``links`` (similar documents).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs without ASCII white space. A group is what links connect. A null or
    blank text has no links and is a group of its own; rows without a ``doc_id``
    are left out, and rows that repeat one are one document.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = stored(
        texts.select("doc_id", utf8(), F.unhex(F.md5("text")).alias("digest")).mapInArrow(
            _signatures(n, bands, rows), "doc_id long, digest binary, bands array<long>"
        ).distinct(),
        "signatures",
    )
    # Equal texts: one representative each.
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("same"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = stored(classes, "texts")
    # Buckets with at least two different texts; of buckets with the same members, one.
    members = classes.select("same", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("same")).alias("content"), F.min("same").alias("least")
    )
    buckets = buckets.where("size > 1").groupBy("size", "content", "least").agg(F.min("band").alias("band")).select("band", "size")
    candidates = stored(
        members.join(buckets, "band").groupBy("same").agg(F.collect_set(F.struct("band", "size")).alias("found")), "candidates"
    )
    sets = (
        texts.withColumnRenamed("doc_id", "same")
        .join(candidates.join(classes.select("same", "copies"), "same"), "same")
        .select(F.col("same").alias("doc_id"), utf8(), "copies", "found")
        .mapInArrow(_sets(n), "doc_id long, copies long, found array<struct<band:long,size:long>>, grams binary")
    )
    parts = F.ceil(F.col("bucket.size") / BLOCK_DOCUMENTS).cast("int")
    cut = (
        sets.select("doc_id", "copies", "grams", F.col("found.band").alias("buckets"), F.explode("found").alias("bucket"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            F.col("bucket.band").alias("bucket"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "doc_id", "copies", "part", "buckets", "grams",
        )
    )
    compared = stored(
        cut.groupBy("bucket", "low", "high").applyInArrow(_compare(threshold), "doc_id long, links long, leader long"), "links"
    )
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    groups = connected_groups(compared.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    known = (
        classes.select("digest", "same", "copies")
        .join(links.withColumnRenamed("doc_id", "same"), "same", "left")
        .join(groups.withColumnRenamed("doc_id", "same"), "same", "left")
        .select(
            "digest",
            F.coalesce("class_id", "same").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    found = signed.select("doc_id", "digest").join(known, "digest").select("doc_id", "class_id", "links")
    blank = texts.where(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(0)) == 0)
    blank = blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return found.unionByName(blank).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("links").alias("links"))


def one_of_each_group(documents: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share a ``doc_id`` are one document and stay together; rows
    without one are kept.
    """
    extra = near_duplicates(documents, **settings).where("doc_id != class_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti")
