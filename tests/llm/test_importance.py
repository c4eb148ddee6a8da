import hashlib
import math
import random
import re
from zlib import crc32

from storeledger.llm.importance import resample
from storeledger.llm.radix import radix_ranks
from storeledger.llm.tables import Workspace


def plain_features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_sample(docs, targets, share, least):
    def counted(texts):
        found = [0] * 10_000
        for text in texts:
            for feature in plain_features(text)[1]:
                found[crc32(feature.encode()) % 10_000] += 1
        return found

    s, t = counted(docs.values()), counted(targets)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows, long_enough = {}, []
    for i, text in docs.items():
        words, found = plain_features(text)
        weight = sum(gain[crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if len(words) >= least:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:math.floor(share * len(long_enough))], 1):
        rows[i][3] = rank
    return rows


def test_sample_matches_the_definition(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(60)] + ["Über", "don't", "THE", "12", "é1"]
    docs = {i * 7 - 500: " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for i in range(300)}
    docs |= {3: None, 4: "", 5: " ,. ", 6: "one", 8: "x" * 200_000, 9: "a b " * 50_000, 2**40: "word1 " * 30}
    targets = [" ".join(rng.choices(vocabulary[:20], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()] + [(None, "no id", 1), (6, "one", 1)], "doc_id long, text string, rank int")
    got = {r.doc_id: list(r)[1:] for r in resample(frame, spark.createDataFrame([(t,) for t in targets], "text string")).collect()}
    assert got == plain_sample(docs, targets, 0.25, 20)


def test_no_documents_and_no_target(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    some = spark.createDataFrame([(i, "a b c " * 10) for i in range(8)], "doc_id long, text string")
    assert sorted(r["rank"] or 9 for r in resample(some, empty).collect()) == [1, 2, 9, 9, 9, 9, 9, 9]


def test_ranks_follow_the_keys(spark, monkeypatch):
    monkeypatch.setattr("storeledger.llm.radix.BLOCK", 16)
    rng = random.Random(8)
    rows = [(rng.choice([-(2**62), -3, 0, 5, 70_000, 2**63 - 1]), rng.randint(-(10**12), 10**12)) for _ in range(500)] + [(0, 1)] * 40
    got = radix_ranks(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"], Workspace(spark, "test")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 541))
    assert [(r.a, r.b) for r in got] == sorted(rows)
