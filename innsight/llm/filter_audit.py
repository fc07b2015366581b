"""How text filters overlap: what each one removes in any order, and what it alone would catch.

A document's failures form a mask with one bit per filter. The corpus is counted
once per mask; all further work is on these cells. A Gray-code walk visits every
set of filters by switching a single filter on or off. Each cell counts the
active filters that it fails, so only cells whose count leaves or reaches zero
change the number of survivors. The survivors of all sets are kept, and what a
filter removes at any place of any order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import utf8
from innsight.llm.words import blocks, count_distinct_words

# Few words; few different words; many capitals; symbols; the text of an earlier document.
FILTERS = "ABCDE"
_COPY = 1 << 4

_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            n_words, n_distinct = count_distinct_words(block["text"])
            columns = {name: block[name] for name in block.schema.names if name != "text"}
            yield pa.record_batch(columns | {"n_words": pa.array(n_words), "n_distinct": pa.array(n_distinct)})


def text_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, the text's ``digest`` and the ``mask`` of the first four filters for every row.

    A null text is empty, and a null ``lang`` belongs to the part with the empty name.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
        utf8(),
    )
    key = documents.schema["doc_id"].dataType.simpleString()
    counted = measured.mapInArrow(
        _count_words, f"doc_id {key}, part string, digest binary, capitals boolean, symbols boolean, n_words long, n_distinct long"
    )
    failures = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), F.col("capitals"), F.col("symbols")]
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))
    return counted.select("doc_id", "part", "digest", mask.alias("mask"))


def mask_cells(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``documents``, ``good`` and ``toxic`` ones per ``part`` and ``mask``, with the bit for copies set.

    Of the rows with one text, all but that with the smallest ``doc_id`` are
    copies. Copies are counted before they are brought together, so a text that
    occurs very often is a few rows by then.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = (
        failures.join(known, "doc_id", "left")
        .groupBy("digest", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("earliest"))
    )
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("earliest"), "part", "good", "toxic")
    original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = alike.withColumn("original", original).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("mask"), F.col("original").cast("long").alias("documents")),
            F.struct((F.col("mask") + _COPY).alias("mask"), (F.col("documents") - F.col("original")).alias("documents")),
        )),
    )
    counted = [F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    return split.groupBy("part", "mask").agg(F.sum("documents").alias("documents"), *counted)


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` (a row per mask) under every set of filters; row 0 is without any."""
    left = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = left
    failing = np.zeros(len(masks), np.int64)
    active = 0
    for step in range(1, 1 << filters):
        switched = step & -step
        active ^= switched
        on = bool(active & switched)
        concerned = masks & switched > 0
        failing[concerned] += 1 if on else -1
        moved = counts[concerned & (failing == (1 if on else 0))].sum(axis=0)
        left = left - moved if on else left + moved
        states[active] = left
    return states


def _steps(filters: str):
    def run(key: tuple, cells: pa.Table) -> pa.Table:
        counts = np.stack([cells[c].to_numpy() for c in ("documents", "good", "toxic")], axis=1)
        states = survivors(cells["mask"].to_numpy(), counts, len(filters))
        everything, rows, shapley = len(states) - 1, [], dict.fromkeys(filters, 0)
        for order in permutations(filters):
            active = 0
            for step, name in enumerate(order, 1):
                bit = 1 << filters.index(name)
                removed, good, toxic = (states[active] - states[active | bit]).tolist()
                active |= bit
                redundant = int(states[0, 0] - states[bit, 0]) - removed
                alone = int(states[everything ^ bit, 0] - states[everything, 0])
                shapley[name] += removed
                rows.append((key[0].as_py(), "".join(order), step, int(states[active, 0]), removed, redundant, alone, good, toxic))
        columns = [pa.array(c) for c in zip(*rows)] + [pa.array([shapley[order[step - 1]] for _, order, step, *_ in rows])]
        names = [field.split()[0] for field in _STEPS.split(", ")]
        return pa.table([c.cast(pa.int32()) if n == "step" else c for n, c in zip(names, columns)], names=names)

    return run


def filter_steps(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``; bit i of a cell's ``mask`` is filter i.

    ``kept`` documents are left after the step and ``removed`` ones went with it;
    ``redundant`` ones fail its filter but had gone before, and ``unique_fails``
    fail no other. ``good_lost`` and ``toxic_lost`` are labelled ones among the
    removed. ``shapley`` adds up what the step's filter removes over all orders.
    """
    return cells.groupBy("part").applyInArrow(_steps(filters), _STEPS)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The steps of all orders of the five filters, for each ``lang`` of ``documents``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A row without a ``doc_id``
    comes after those with one and has no labels; a row that repeats one counts as
    a further document. An empty table has no parts and gives no rows.
    """
    return filter_steps(mask_cells(text_failures(documents), labels))
