"""Texts and labels here are made up for the tests."""
import random

import numpy as np
from pyspark.sql import functions as F

from storeledger.llm import quality, toxicity
from storeledger.llm.labelled import held_out

RNG = random.Random(6)


def prose(n):
    return " ".join("".join(RNG.choices("etaoinshr", k=RNG.randint(2, 8))) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, starts, labels = rng.normal(size=(9, quality.N_FEATURES)), np.array([0, 2, 7]), np.array([1.0, 0, 1])
    model = quality.AttentionModel(5, 4)

    def loss():
        y = model.forward(x, starts)[0][:, 0]
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for w, g in zip(model.weights, model.gradients(x, starts, labels)):
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        down = loss()
        w[at] += 1e-5
        assert abs((up - down) / 2e-5 - g[at]) < 1e-6


def test_quality_finds_bad_passages_in_held_out_texts(spark):
    rows = []
    for i in range(400):
        bad, text = i % 3 == 0, prose(RNG.randint(20, 400))
        if bad:  # a junk passage within ordinary text
            text += "\n" + " ".join(["buy"] * 60 if i % 2 else [w.upper() + "!!" for w in prose(60).split()]) + "\n" + prose(100)
        rows.append((i, text, int(not bad)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(900, None, 0.0), (900, "", 0.0), (None, "x", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, None), (None, 1)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, labels).withColumn("out", held_out()).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    truth = {i: q for i, _, q in rows}
    tested = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in scored if r.out and r.doc_id in truth]
    assert len(tested) > 40 and np.mean(tested) > 0.95
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_word_forms_are_found_in_held_out_texts(spark):
    endings = ["", "en", "ung", "heit", "lich", "s"]
    rows = []
    for i in range(500):
        toxic = i % 4 == 0
        words = prose(RNG.randint(5, 200)).split()
        if toxic:
            words.insert(RNG.randrange(len(words)), RNG.choice(["blorgh", "zwickl"]) + RNG.choice(endings) + RNG.choice(["", ".", "!"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(900, None, 1), (None, "", 1)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, 1 - t * (i % 8 == 0), t) for i, _, t in rows] + [(0, None, None)], "doc_id long, quality int, toxic int")
    scored = toxicity.toxicity_scores(docs, labels, toxicity.label_categories()).withColumn("out", held_out()).collect()
    truth = {i: t for i, _, t in rows}
    tested = [(r.toxicity.toxic >= 0.5) == bool(truth[r.doc_id]) for r in scored if r.out and r.doc_id in truth]
    assert len(scored) == 502 and len(tested) > 60 and np.mean(tested) > 0.95
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == ["doc_id", "text"] and kept.where(F.col("doc_id").isNull() | F.col("text").isNull()).count() == 2
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 502


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 2, 600)
    x = np.stack([first, rng.integers(0, 2, 600)], axis=1).astype(np.float32)
    chain = toxicity.fit_chain(x, np.stack([first, first], axis=1), ["one", "two"])
    assert chain.earlier[1][0] > 1 and len(chain.earlier[0]) == 0
