"""The filter audit against filtering every document in every order."""

from collections import Counter
from itertools import permutations

from texts import ODD_TEXTS, WORD, invented, with_clashing_columns

from innsight.llm import filter_audit, words


def failures(text, earlier):
    text = text or ""
    found = WORD.findall(text)
    return {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier,
    }


def plain_steps(rows, labels):
    """Expected values by (part, order, step), from each document's own way through the filters."""
    earlier, failed = set(), []
    for doc_id, text, lang in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        failed.append((lang or "", failures(text, earlier), labels.get(doc_id, (0, 0))))
        earlier.add(text or "")
    found, shapley = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in permutations("ABCDE"):
            left = [(f, label) for p, f, label in failed if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [(f, label) for f, label in left if f[name]]
                left = [(f, label) for f, label in left if not f[name]]
                alone = sum(f[name] and sum(f.values()) == 1 for f, _ in everyone)
                redundant = sum(f[name] for f, _ in everyone) - len(gone)
                good, toxic = sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)
                found[part, "".join(order), step] = (len(left), len(gone), redundant, alone, good, toxic)
                shapley[part, name] += len(gone)
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_steps_equal_filtering_in_every_order(spark):
    texts = [invented(s, 100 + 10 * s, 60 * s + 50) for s in range(25)]
    texts += [t.upper() if i % 2 else f"{t} #{i}" for i, t in enumerate(texts[:12])] + texts[5:15] + [texts[20]] * 8 + ODD_TEXTS
    rows = [(i, text, ["en", "fr", None, ""][i % 4]) for i, text in enumerate(texts)] + [(None, texts[20], "en"), (None, "only here", None)]
    labels = {i: (i % 3 % 2, i % 5 == 0) for i in range(0, len(texts), 2)}
    df = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "part", "mask", "good")
    labelled = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in filter_audit.audit_filters(df, labelled).collect()} == plain_steps(rows, labels)
    assert filter_audit.audit_filters(df.limit(0), labelled).count() == 0


def test_words_of_a_long_text_are_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 1000)
    texts = [invented(1, 5000, 700), "x" * 5000, " " * 5000, f"{'y' * 3000} z " * 3]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    counted = [words.count_distinct_words(df.select("text").where(f"doc_id = {i}").toArrow()["text"].combine_chunks()) for i in range(4)]
    assert [(int(a[0]), int(b[0])) for a, b in counted] == [(len(WORD.findall(t)), len(set(WORD.findall(t)))) for t in texts]
