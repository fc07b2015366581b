"""Near-duplicate groups against all pairs compared one by one."""

from texts import ODD_TEXTS, WORD, documents, edited, invented, rows, with_clashing_columns

from innsight.llm import near_duplicates


def word_sets(text, n=5):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs(texts, threshold=0.8):
    """Group and number of links of each text, from every pair."""
    sets, links, group = [word_sets(t) for t in texts], [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, group[i], links[i]) for i in range(len(texts))]


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)  # so that one group fills several blocks
    base = invented(1, 300)
    near = [base.replace(base.split()[k * 9], f"changed{k}", 1) for k in range(30)]
    chain = [invented(2, 200)]
    for step in range(4):  # each like the one before, the ends no longer alike
        chain.append(edited(chain[-1], 67 - step))
    texts = [base, *near, base, base, *chain, *[invented(s, 80) for s in range(3, 20)], *ODD_TEXTS, "one"]
    found = near_duplicates.near_duplicates(with_clashing_columns(documents(spark, texts), "copies", "digest", "bands"))
    assert rows(found, "doc_id", "class_id", "links") == sorted(all_pairs(texts), key=repr)


def test_one_of_each_group_keeps_all_else(spark):
    text = invented(5, 60)
    df = spark.createDataFrame([(3, text), (1, text), (None, text), (7, None), (7, None), (8, "")], "doc_id long, text string")
    assert rows(near_duplicates.one_of_each_group(df)) == sorted([(1, text), (None, text), (7, None), (7, None), (8, "")], key=repr)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows_ = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows_) ** bands >= 0.999 and bands * rows_ <= 96
