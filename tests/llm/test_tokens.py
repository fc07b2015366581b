"""Token files and section counts against the tokenizers library on whole texts."""

import os
import zlib

import numpy as np
import pytest
from texts import ODD_TEXTS, documents, invented, rows, with_clashing_columns
from tokenizers import Tokenizer

from innsight.llm import token_counts, token_files
from innsight.llm.tokens import TextEncoder

TEXTS = [*ODD_TEXTS, "two  spaces \n and <|endoftext|> in text", "don't  stop\u3000here ", " leading", invented(1, 5000), "x" * 30_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def expected_rows(tokenizer, numbered):
    start, result = 0, []
    for doc_id, text in numbered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        result.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return sorted(result, key=repr)


def test_files_hold_the_ids_of_whole_texts(spark, path, tokenizer):
    df = with_clashing_columns(documents(spark, TEXTS), "file", "begin")
    assert rows(token_files.token_output(df, path)) == expected_rows(tokenizer, enumerate(TEXTS))


def test_repeated_documents_stand_one_after_the_other(spark, path, tokenizer):
    numbered = [(-5, "first"), (2, "a b"), (2, "a b"), (2, "a b"), (9, None)]
    df = spark.createDataFrame([*reversed(numbered), (None, "no id")], "doc_id long, text string")
    assert rows(token_files.token_output(df, path)) == expected_rows(tokenizer, numbered)
    assert token_files.token_output(df.limit(0), path).count() == 0


def test_key_index_is_minimal_and_knows_foreign_keys():
    keys = np.random.default_rng(3).permutation(50_000).astype(np.uint64)
    first = np.arange(len(keys))
    index = token_files.KeyIndex.from_bytes(token_files.KeyIndex.build(keys, first, first + 1, np.arange(len(keys) + 1)).to_bytes())
    assert sorted(index._slots(keys)) == list(range(len(keys)))
    found, after = index.find(keys)
    assert (found == first).all() and (after == first + 1).all()
    found, after = index.find(keys + np.uint64(1_000_000))
    assert (found == after).all()


def test_section_counts_add_up_and_follow_the_majority_rule(spark, path, tokenizer):
    found = token_counts.tokens_by_section(documents(spark, TEXTS), path).collect()
    for doc_id, text in enumerate(TEXTS):
        text = text or ""
        encoding, lines, begin = tokenizer.encode(text, add_special_tokens=False), text.split("\n"), 0
        spans = []
        for line in lines:
            spans.append((begin, begin + len(line) + 1))
            begin += len(line) + 1
        counts = [0] * len(lines)
        for a, b in encoding.offsets:
            counts[max(range(len(lines)), key=lambda i: (min(b, spans[i][1]) - max(a, spans[i][0]), -i))] += 1
        mine = sorted((r.section, r.start_char, r.n_chars, r.n_tokens) for r in found if r.doc_id == doc_id)
        assert mine == [(i, begin, min(end, len(text)) - begin, counts[i]) for i, (begin, end) in enumerate(spans)]
        assert sum(r[3] for r in mine) == len(encoding.ids)


def test_plain_words_skip_the_search_for_word_borders(path, tokenizer, monkeypatch):
    encoder = TextEncoder(path)
    searched = []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda text: searched.append(text) or whole(text))
    text = "One unheardofword here, another there"
    for _ in range(2):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert searched == [" here,", "One", "One"]
