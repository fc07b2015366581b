"""Made-up texts for the tests: random words from a small vocabulary, and rows that real tables should not have."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed, words, vocabulary=600):
    """A text of random made-up words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(text, every):
    """The text with every so-manyth word replaced."""
    return " ".join(f"new{i}" if i % every == every - 1 else word for i, word in enumerate(text.split(" ")))


ODD_TEXTS = [None, "", " \n\t ", "one", "É 漢字 🙂 mixed", "a  b\u00a0c\x0bd", "1234 !!"]


def documents(spark, texts, columns="doc_id long, text string"):
    """Number the texts from 0."""
    return spark.createDataFrame(list(enumerate(texts)), columns)


def with_clashing_columns(df, *names):
    """Add columns named like the operators' own."""
    for name in names:
        df = df.selectExpr("*", f"'x' AS `{name}`")
    return df


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)
