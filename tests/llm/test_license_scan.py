"""Licence notices against a plain search over words, and expressions against hand-worked values."""

import random
import re

import pytest
from texts import ODD_TEXTS, documents, with_clashing_columns

from innsight.llm import license_scan

LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text):
    """Number of words, and first words of every place of each notice."""
    words = LICENSE_WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    places = {}
    for phrase, label in license_scan.NOTICES.items():
        parts = phrase.split(" ")
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        if at:
            places[phrase, label] = (len(at), at[0], at[-1])
    return len(words), places


def test_notices_equal_a_plain_search(spark):
    rng = random.Random(3)
    phrases = [*license_scan.NOTICES, "gnu", "cc", "by", "nc", "mit", "License,", "Ärger", "general", "public", "v2"]
    joins = [" ", ", ", "\n", "  -  ", "\x00", "/"]
    texts = ["".join(rng.choice([p, p.upper()]) + rng.choice(joins) for p in rng.choices(phrases, k=rng.randrange(40))) for _ in range(300)]
    texts += [*ODD_TEXTS, "MIT License " * 50_000, "mit licensed", "xmit license", "MIT License"]
    df = with_clashing_columns(documents(spark, texts), "labels", "n_words")
    found = {r.doc_id: r for r in license_scan.scan_licenses(df).collect()}
    for number, text in enumerate(texts):
        notices = {(n.phrase, n.label): (n.places, n.first_word, n.last_word) for n in found[number].notices}
        assert (found[number].n_words, notices) == plain_places(text)
        assert set(found[number].labels) <= {label for _, label in notices}
        assert 0 <= found[number].freedom <= 1
    assert license_scan.scan_licenses(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels", "freedom"),
    [
        ("Released under the MIT License.", ["mit"], 1),
        ("the GNU Lesser General Public License", ["lgpl"], 0.5),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 0),
        ("MIT License and GNU GPL", ["gpl", "mit"], 0.5),
        ("no licence at all", [], 0),
    ],
)
def test_a_phrase_inside_a_longer_one_names_no_licence(text, labels, freedom):
    found = license_scan.scan_text(text.encode(), tuple(license_scan.NOTICES.items()))
    assert (found["labels"], found["freedom"]) == (labels, freedom)


@pytest.mark.parametrize(
    ("expression", "read", "labels", "freedom"),
    [
        ("MIT", "mit", ["mit"], 1),
        ("MIT OR GPL-2.0-only AND CC-BY-NC-4.0", "(mit or (gpl-2.0-only and cc-by-nc-4.0))", ["cc-by-nc", "gpl", "mit"], 1),
        ("(MIT OR GPL-3.0+) AND Apache-2.0 */", "((mit or gpl-3.0+) and apache-2.0)", ["apache", "gpl", "mit"], 1),
        ("GPL-2.0 WITH Classpath-exception-2.0", "(gpl-2.0 with classpath-exception-2.0)", ["gpl"], 0.75),
        ("MIT. Or so they say", "mit", ["mit"], 1),
        ("MIT or (", "mit", ["mit"], 1),
        ("((BSD-3-Clause AND MPL-2.0\nnext line", "(bsd-3-clause and mpl-2.0)", ["bsd", "mpl"], 0.5),
        ("LicenseRef-House-Rules", "licenseref-house-rules", ["other"], 0),
        ("), or nothing", None, [], 0),
    ],
)
def test_expressions_after_a_tag(expression, read, labels, freedom):
    text = f"/* Header\n * SPDX-License-Identifier: {expression}\n".encode()
    found = license_scan.scan_text(text, tuple(license_scan.NOTICES.items()))
    assert (found["expressions"], found["labels"], found["freedom"]) == ([read] if read else [], labels, freedom)
