"""Language-model scores, quality rules and language prediction on small texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from texts import ODD_TEXTS, WORD, documents, invented, with_clashing_columns

from innsight.llm import language_id, language_model, quality_ratio


def backoff_score(texts, number, discount=0.4):
    """Mean log score of one text's words under counts of all other texts."""
    counts = [Counter(), Counter(), Counter()]
    for i, text in enumerate(texts):
        if i != number:
            words = WORD.findall(text or "")
            counts[0][()] += len(words)
            counts[1].update(words)
            counts[2].update(zip(words, words[1:]))
    words, total = WORD.findall(texts[number] or ""), 0.0
    for before, word in zip([None, *words], words):
        unigram = max(counts[1][word], 0.5) / max(counts[0][()], 1)
        pair = counts[2][before, word]
        total += math.log(unigram if before is None else pair / counts[1][before] if pair else discount * unigram)
    return total / len(words) if words else None


@pytest.mark.parametrize("block_bytes", [1 << 23, 2000])
def test_backoff_scores_equal_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    texts = [*[invented(s, 60 + s, 80) for s in range(25)], invented(1, 61, 80), *ODD_TEXTS]
    df = with_clashing_columns(documents(spark, texts), "block", "n_words")
    found = {r.doc_id: (r.n_words, r.log_score) for r in language_model.score_documents(df).collect()}
    for number, text in enumerate(texts):
        assert found[number][0] == len(WORD.findall(text or ""))
        assert found[number][1] == pytest.approx(backoff_score(texts, number))
    assert language_model.score_documents(df.limit(0)).count() == 0


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_quality_measures_and_verdicts(spark):
    good = [invented(s, 150, 12) for s in range(30)]
    junk = [" ".join(f"{random.Random(s + i).choice('#*$%')}zz{i % 7}" for i in range(60)) for s in range(10)]
    loops = [" ".join(f"r{i % 9}" for i in range(90)), "same line\n" * 6 + "other\n\n \nother"]
    texts = [*good, *junk, *loops, *ODD_TEXTS]
    df = with_clashing_columns(documents(spark, texts), "trusted", "chosen", "bucket")
    labels = spark.createDataFrame([(i,) for i in range(0, 30, 2)] + [(None,), (0,), (999,)], "doc_id long")
    found = {r.doc_id: r for r in quality_ratio.judge_quality(df, quality_ratio.log_ratios(df, labels)).collect()}
    for number, text in enumerate(texts):
        r, measures = found[number], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        assert r.kept == (number < 30)
    assert quality_ratio.judge_quality(df.limit(0), quality_ratio.log_ratios(df.limit(0), labels)).count() == 0


def test_junk_is_told_apart_by_thousands_of_trusted_texts(spark):
    good = [invented(s, 60, 300) for s in range(4000)]
    junk = [" ".join(f"zz{random.Random(s * 60 + i).randrange(40)}" for i in range(60)) for s in range(400)]
    df = documents(spark, [*good, *junk])
    model = quality_ratio.log_ratios(df, df.where("doc_id < 3000").select("doc_id"))
    kept = {r.doc_id for r in quality_ratio.judge_quality(df, model).where("kept").collect()}
    assert not kept & set(range(4000, 4400)) and len(kept & set(range(3000, 4000))) >= 995


def test_every_trusted_text_counts(spark):
    df = spark.range(40_000).selectExpr("id AS doc_id", "'ab' AS text")
    ratios = quality_ratio.log_ratios(df, df).ratios
    counts = np.zeros(quality_ratio.BUCKETS)
    counts[np.argmax(ratios)] = 40_000
    assert np.allclose(ratios, quality_ratio._compare(counts, counts + 1))


def test_packed_ngrams_are_complete_and_small():
    texts = pa.array([*ODD_TEXTS, *[invented(s, 300, 900) for s in range(9)], None, "ab " * 999])
    packed = pa.Table.from_batches(quality_ratio._pack([pa.record_batch({"doc_id": range(len(texts)), "text": texts})]))
    ngrams = packed["ngrams"].combine_chunks()
    found, expected = quality_ratio._unpack(ngrams), quality_ratio._features(quality_ratio.find_words(texts.cast(pa.binary())))
    assert sorted(zip(*map(np.ndarray.tolist, found))) == sorted(zip(*map(np.ndarray.tolist, expected)))
    assert ngrams.nbytes < texts.nbytes / 2


def test_texts_are_not_moved_to_find_the_trusted_ones(spark, monkeypatch):
    joined = []
    join = type(spark.range(1)).join
    monkeypatch.setattr(type(spark.range(1)), "join", lambda self, *a: joined.append(self.columns) or join(self, *a))
    df = documents(spark, [invented(s, 60, 300) for s in range(30)])
    quality_ratio.log_ratios(df, df)
    assert joined and not any("text" in columns for columns in joined)


def plain_profile(text):
    """Sum of the bound letter vectors of each 3-gram, one after the other."""
    text = " " + "".join(c.lower()[0] if c.isalpha() else " " for c in text or "") + " "
    text, total = re.sub(" +", " ", text), 0
    for i in range(len(text) - 2):
        vectors = language_id._letter_vectors(np.array([ord(c) for c in text[i : i + 3]], np.uint32))
        total = total + np.roll(vectors[0], 2) * np.roll(vectors[1], 1) * vectors[2]
    return total


def test_a_profile_does_not_depend_on_neighbouring_texts():
    texts = [" ab", "x", " ab", "x.", " ab", "", "ab", None, "é", "ß É ok 🙂!", "..", *[invented(s, 9) for s in range(9)], "The end."]
    together, _ = language_id.profiles(pa.array(texts))
    for text, profile in zip(texts, together):
        alone, _ = language_id.profiles(pa.array([text], pa.string()))
        assert (profile == alone[0]).all() and (profile == plain_profile(text)).all()


def test_language_of_held_out_texts(spark):
    endings = {"aa": ["ung", "heit", "schen"], "bb": ["tion", "ingly", "wh"], "cc": ["ção", "mente", "ez"]}
    rng, labelled = random.Random(4), []
    for number in range(300):
        lang = list(endings)[number % 3]
        labelled.append((number, " ".join(rng.choice("bdfgklmnprst") + rng.choice(endings[lang]) for _ in range(30)), lang))
    rows_ = [*labelled, *[(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)]]
    df = with_clashing_columns(spark.createDataFrame(rows_, "doc_id long, text string, lang string"), "score", "lang_pred")
    model = language_id.train(df.where(~language_id.is_held_out()))
    found = {r.doc_id: r for r in language_id.identify(df, model).collect()}
    assert all(found[number].lang_pred == lang for number, _, lang in labelled)
    assert [found[1000 + i].lang_pred == "und" for i in range(len(ODD_TEXTS))] == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = {r.doc_id for r in language_id.in_known_language(df).collect()}
    assert {number for number, _, _ in labelled} <= kept and 1003 in kept and not {1000, 1001, 1002, 1006} & kept
    nothing = language_id.train(df.limit(0))
    assert {r.lang_pred for r in language_id.identify(df, nothing).collect()} == {"und"}


def test_texts_in_a_language_without_labels_are_dropped(spark):
    endings = {"aa": ["ung", "heit", "schen"], "bb": ["tion", "ingly", "wh"], None: ["ijk", "uole", "aamse", "owicz", "zza", "ung"]}
    rng, texts = random.Random(5), []
    for number in range(300):
        lang = list(endings)[number % 3]
        words = 100 if number < 270 else 4
        texts.append((number, " ".join(rng.choice("bdfgklmnprst") + rng.choice(endings[lang]) for _ in range(words)), lang))
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    foreign = language_id.identify(df.where("lang IS NULL AND doc_id < 270"), language_id.train(df))
    assert all(r.score > 0.05 for r in foreign.collect())  # they share some n-grams with a known language
    kept = {r.doc_id for r in language_id.in_known_language(df).collect()}
    assert kept == {number for number, _, lang in texts if lang or number >= 270}
