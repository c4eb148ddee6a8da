"""The vocabulary file is one of the public ones in the folder TOKENIZER_DIR."""
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from storeledger.llm.bpe import Vocabulary, decode, encode, load

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def expected(tokenizer, texts):
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def as_numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_random_texts_match_the_library(tokenizer):
    rng = random.Random(1)
    bits = ["a", "b", "aa", "th", "the", "ing", "'s", "'", " ", "\n", "12", "!!", "é", "é", "Σ", "İ", "ß", "ﬁ", "中", "😀", "\x85", "\x1c", "　",
            "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "A", "T"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 30))) for _ in range(10_000)]
    texts += ["a" * 20_000, "ab" * 10_000, "!" * 5000, ""]
    found = Vocabulary(open(PATH, encoding="utf-8").read()).encode([t.encode() for t in texts])
    assert list(map(as_numbers, found)) == expected(tokenizer, texts)


def test_letters_of_all_kinds_match_the_library(tokenizer):
    letters = [c for c in range(0, 0x110000, 37) if not 0xD800 <= c < 0xE000]
    texts = [f"ab{chr(c)}cd1" for c in letters]
    found = Vocabulary(open(PATH, encoding="utf-8").read()).encode([t.encode() for t in texts])
    assert list(map(as_numbers, found)) == expected(tokenizer, texts)


def test_documents_are_encoded_and_decoded(spark, tokenizer):
    texts = [None, "", "Hello, wörld! It's 2024.", "same", "same", "word " * 50_000, "x" * 100_000]
    rows = spark.createDataFrame([(i % 6 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    vocabulary = load(spark, PATH)
    got = decode(encode(rows, vocabulary), vocabulary).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "ids", "decoded"}
    ids = dict(zip(texts, expected(tokenizer, [t or "" for t in texts])))
    assert len(got) == len(texts)
    for row in got:
        assert as_numbers(row.ids) == ids[row.text]
        assert row.decoded == tokenizer.decode(ids[row.text], skip_special_tokens=False)
    assert encode(rows, vocabulary, decoded=True).select(*got[0].asDict()).collect() == got
    assert encode(rows.limit(0), vocabulary).count() == 0
