"""Benchmark leaks: exact and edited copies are found, other texts left alone."""

import numpy as np
from texts import ODD_TEXTS, documents, edited, invented, rows, with_clashing_columns

from innsight.llm import decontamination


def plain_alignment(a, b):
    """Smith-Waterman cell by cell."""
    table, best = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)], 0.0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -0.5), table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_the_plain_one():
    rng = np.random.default_rng(1)
    item, windows = rng.integers(1, 5, 12).astype(np.uint64), rng.integers(1, 5, (20, 25)).astype(np.uint64)
    scores, _ = decontamination.align(item, windows)
    assert scores.tolist() == [plain_alignment(item, w) for w in windows]


def test_finds_exact_and_edited_copies_only(spark):
    items = [invented(s, 40, 5000) for s in range(6)]
    around = [invented(s, 300, 5000) for s in range(10, 20)]
    texts = [
        f"{around[0]} {items[0]} {around[1]}",
        f"{around[2]} {edited(items[1], 8)} {around[3]}",
        f"{around[4]}. {items[2].upper().replace(' ', ', ')}! {items[3]}",
        *around[5:], *ODD_TEXTS,
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (None, around[5]), (0, items[0])], "item_id long, text string")
    df = with_clashing_columns(documents(spark, texts), "item_id", "places", "score")
    found = decontamination.contaminated(df, benchmark)
    assert rows(found, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 2), (2, 3)]
    assert {r.doc_id: round(r.score, 2) for r in found.collect() if r.item_id < 2}[0] == 1
    clean = decontamination.without_benchmark(df, benchmark)
    assert clean.columns == df.columns and rows(clean, "doc_id") == [(i,) for i in sorted(range(3, len(texts)), key=lambda i: repr((i,)))]
    assert decontamination.contaminated(df, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(df.limit(0), benchmark).count() == 0


def test_finds_heavily_edited_copies_beside_exact_ones(spark):
    items = [invented(s, 40, 5000) for s in range(3)]
    around = [invented(s, 100, 5000) for s in range(10, 15)]
    spread = " ".join(f"{word} new{i}" if i < 28 else word for i, word in enumerate(items[2].split(" ")))
    copies = [edited(items[0], 5), edited(items[1], 4), items[1], edited(items[1], 5), spread]
    df = documents(spark, [f"{text} {copy} {text}" for text, copy in zip(around, copies)])
    found = decontamination.contaminated(df, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert rows(found, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 2)]


def test_common_phrases_are_no_seeds(spark, monkeypatch):
    items = [f"{invented(s, 20, 5000)} once upon a time {invented(s + 50, 16, 5000)}" for s in range(2)]
    texts = [f"{invented(s, 30, 5000)} once upon a time {invented(s + 500, 30, 5000)}" for s in range(100, 400)]
    texts += [f"{texts[0]} {edited(items[0], 4)}", f"{items[1]} {texts[1]}"]
    places, seeds = [], decontamination.rare_seeds

    def watched(grams, hits, *settings):
        places.append((hits.join(grams, "gram").count(), hits.join(seeds(grams, hits, *settings), "gram").count()))
        return seeds(grams, hits, *settings)

    monkeypatch.setattr(decontamination, "rare_seeds", watched)
    found = decontamination.contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert rows(found, "doc_id", "item_id") == [(300, 0), (301, 1)]
    assert places[0][0] > 1200 and places[0][1] < 60


def test_a_small_corpus_agrees_with_aligning_every_pair(spark):
    items = [invented(s, 24, 300) for s in range(8)]
    copies = [edited(items[s % 8], 3 + s % 6) for s in range(24)]
    texts = [f"{invented(s + 100, 20, 300)} {copy} {invented(s + 200, 20, 300)}" for s, copy in enumerate(copies)]
    expected = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if plain_alignment(item.split(" "), text.split(" ")) >= 0.6 * 24
    }
    found = decontamination.contaminated(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 10 < len(expected) < 24


def test_case_and_punctuation_of_any_script_are_ignored(spark):
    item = "Où était l'été à Besançon — «Straße» über Ñandú, Δελφός ΟΔΟΣ и Москва зимой “naïve” élan"
    bare = "où était l été à besançon strasse über ñandú δελφός οδος и москва зимой naïve élan"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, [item.upper(), bare, item.replace(" ", "…"), None]), benchmark)
    assert rows(found, "doc_id", "score") == [(0, 1.0), (1, 1.0), (2, 1.0)]


def test_items_that_share_an_id_are_all_found(spark):
    items = [invented(s, 40, 5000) for s in range(2)]
    benchmark = spark.createDataFrame([(0, text) for text in items], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, [*items, " ".join(items)]), benchmark)
    assert rows(found, "doc_id", "item_id", "score") == [(0, 0, 1.0), (1, 0, 1.0), (2, 0, 1.0)]
