"""URL verdicts, shard placement and source mixing."""

import math

import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, WORD, documents, invented, rows, with_clashing_columns

from innsight.llm import mixing, shard_tree, url_templates

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.mark.parametrize(
    "url, expected",
    [
        (None, ("", "", None, "allow")),
        ("no scheme/en/", ("", "", None, "allow")),
        ("http://M.Example.COM/en/1?x=/y", ("m.example.com", "/en/1", "example.com/en/", "block")),
        ("https://www.example.com/en/#a", ("www.example.com", "/en/", "www.example.com/en/", "allow")),
        ("https://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("https://example.com?q=://b.net/es/", ("example.com", "", None, "allow")),
        ("ftp://a.net/es/\nx", ("a.net", "/es/\nx", "net/es/", "block")),
        ("x://com/É", ("com", "/É", "com/", "allow")),
    ],
)
def test_host_path_and_longest_rule(spark, url, expected):
    pages = with_clashing_columns(spark.createDataFrame([(1, url)], "page_id long, url string"), "host", "template", "known")
    assert rows(url_templates.judge_urls(pages, RULES), "host", "path", "rule", "verdict") == [expected]


def test_templates_learn_from_ruled_urls(spark):
    rules = {"site.org/ads/x": "block", "site.org/news/x": "allow"}
    urls = [f"http://site.org/{part}/{mark}{i}" for part in ("ads", "news") for mark in "xy" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages, rules).where("rule IS NULL").collect()
    assert {(r.template, r.verdict) for r in found} == {("/ads/*", "block"), ("/news/*", "allow")}
    assert len(found) == 80 and url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_growth_moves_documents_only_into_the_new_shard(spark):
    texts = [*ODD_TEXTS, *["copy"] * 500, *[f"text {i}" for i in range(3500)]]
    df = with_clashing_columns(documents(spark, texts), "shard", "run", "size")
    found = shard_tree.place_documents(df, shard_tree.even_tree(8), shard_tree.even_tree(9)).collect()
    assert len(found) == len(texts) and all(r.grown_shard in (r.shard, 8) for r in found)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in found)


def test_changed_weight_moves_documents_only_across_its_branches(spark):
    before = shard_tree.even_tree(8)
    after = [shard_tree.Shard(s.number, s.region, s.rack, 0.25 if s.number == 5 else 1.0) for s in before]
    key = F.col("id")
    moved = spark.range(5000).select(shard_tree.shard_of(key, before).alias("a"), shard_tree.shard_of(key, after).alias("b")).where("a != b")
    found = moved.distinct().collect()
    assert found and all(r.a in range(4, 8) for r in found)  # only documents of the lighter region move
    assert all(r.a == 5 for r in found if r.b // 2 == 2)  # within its rack, only out of the lighter shard


def plain_targets(sizes, weights, total, most):
    """Share out by weight; fill what exceeds its bound and share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, result, rest = total * sum(sizes.values()), {}, set(names)
    while rest:
        share = left / sum(weight[n] for n in rest)
        full = {n for n in rest if share * weight[n] > most * sizes[n]}
        for name in full or rest:
            result[name] = most * sizes[name] if full else share * weight[name]
            left -= result[name] if full else 0
        rest = rest - full if full else set()
    return result


def tilted_rates(sizes, target, most):
    """Rates exp(m * size), at most ``most``, that add up to the target; halves the range of m again and again."""
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        rates = [min(most, math.exp(min(middle * size, 50))) for size in sizes]
        low, high = (middle, high) if sum(r * s for r, s in zip(rates, sizes)) < target else (low, middle)
    return rates


def test_rates_depend_on_size_and_agree_with_a_plain_solver(spark):
    texts = [(i, invented(i, 3 + i * i % 400), "abc"[i % 7 % 3]) for i in range(400)]
    found = mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), weights=(3, 1, 1), total=1.2).collect()
    for source in "abc":
        mine = [r for r in found if r.source == source]
        assert [r.rate for r in mine] == pytest.approx(tilted_rates([r.size for r in mine], mine[0].target, 2), rel=1e-3, abs=1e-6)
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 5
    assert len({round(r.rate, 3) for r in found}) > 50


def test_mix_meets_its_targets(spark):
    texts = [(i, invented(i, 5 + i * 7 % 90), f"s{i % 40 % 7}" if i % 11 else None) for i in range(900)]
    texts += [(900 + i, text, "odd") for i, text in enumerate(ODD_TEXTS)]
    df = with_clashing_columns(spark.createDataFrame(texts, "doc_id long, text string, source string"), "copies", "_copies", "rate", "size")
    found = mixing.mix_sources(df).collect()
    sizes = {}
    for _, text, source in texts:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    targets = plain_targets(sizes, [5, 2, 1], 1.5, 2)
    assert len(found) == len(texts) and all(0 <= r.copies <= 2 for r in found)
    for source, target in targets.items():
        mine = [r for r in found if r.source == source]
        assert mine[0].target == pytest.approx(target) and mine[0].source_size == sizes[source]
        assert abs(sum(r.copies * r.size for r in mine) - target) <= 5
    taken = mixing.mixed(df)
    copies = {r.doc_id: r.copies for r in found if r.copies}
    assert taken.columns == df.columns and {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == copies
    assert mixing.mixed(df.limit(0)).count() == 0


def test_two_margins_balance_together(spark):
    cells = [("a", "x", 100), ("a", "y", 300), ("b", "x", 200), ("b", "y", 50)]
    targets = {"a": 300.0, "b": 300.0, "x": 200.0, "y": 400.0}
    df = spark.createDataFrame([(s, l, w, targets[s], targets[l]) for s, l, w in cells], "source string, lang string, words long, t1 double, t2 double")
    rates = {(r.source, r.lang): r.rate for r in mixing.entropy_balance(df, {"source": "t1", "lang": "t2"}).collect()}
    for value, target in targets.items():
        assert sum(w * rates[s, l] for s, l, w in cells if value in (s, l)) == pytest.approx(target, rel=1e-4)
    assert rates["a", "x"] * rates["b", "y"] == pytest.approx(rates["a", "y"] * rates["b", "x"], rel=1e-4)  # rates are products
