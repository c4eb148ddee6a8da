import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from storeledger.llm import simhash
from storeledger.llm.components import components
from storeledger.llm.tables import Workspace


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    grams = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, bits=3):
    """Smallest index that links reach, by comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_rows_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)] + ["Ünder", "THE"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for base in texts[:20]:
        for _ in range(4):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    texts += [None, "", " \t ", "one", "one two", texts[0], texts[0], "x" * 300_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(prints)
    assert got == {i: (prints[i], expected[i]) for i in range(len(texts))}


def test_crowded_keys_are_split_and_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2**63, 3)
    values = {int(c) for c in centers}
    for c in centers:
        for _ in range(60):
            values.add(int(c) ^ sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(1, 6))}))
    values = sorted(values)
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 12)
    space = Workspace(spark, "test")
    links = simhash._links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), space, 3)
    got = {r.node: r.component for r in components(links, space).collect()}
    group = plain_components(values)
    assert [got.get(v, v) for v in values] == [values[g] for g in group]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links, Workspace(spark, "test")).collect()
    assert len(found) == 300 and {r.component for r in found} == {1}


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [7, 7, 7]
