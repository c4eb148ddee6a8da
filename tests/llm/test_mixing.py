import pytest
from pyspark.sql import functions as F

from storeledger.llm import mixing


def plain_split(budget, children):
    """Water-filling by repetition: (weight, capacity) of each child."""
    given, open_ = {}, dict(children)
    while open_:
        share = (budget - sum(given.values())) / sum(w for w, _ in open_.values())
        full = {c: cap for c, (w, cap) in open_.items() if cap <= share * w}
        if not full:
            return given | {c: share * w for c, (w, _) in open_.items()}
        given |= full
        open_ = {c: v for c, v in open_.items() if c not in full}
    return given


def test_shortages_go_to_siblings_before_other_branches(spark):
    held = {("a", "x"): 10, ("a", "y"): 300, ("a", "z"): 90, ("b", "x"): 40, ("b", "y"): 15, ("c", "x"): 1000}
    leaves = spark.createDataFrame([(*k, n) for k, n in held.items()], "top string, leaf string, tokens long")
    weights = {"top": {"a": 3.0, "b": 2.0}, "leaf": {"z": 2.0}}
    for total in (50, 400, 900, 5000):
        got = {(r.top, r.leaf): r.budget for r in mixing.budgets(leaves, ["top", "leaf"], weights, total, 2).collect()}
        top = plain_split(total, {t: (weights["top"].get(t, 1), sum(2 * n for k, n in held.items() if k[0] == t)) for t in "abc"})
        expected = {(t, c): b for t in "abc" for c, b in plain_split(top[t], {k[1]: (weights["leaf"].get(k[1], 1), 2 * n) for k, n in held.items() if k[0] == t}).items()}
        assert got == pytest.approx(expected)


def test_sources_fill_their_budgets_from_epochs(spark, monkeypatch):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "en" if i % 10 else None, i) for i in range(2000)] + [(3000, None, "en", 0), (3001, " ", "en", 0), (None, "a b", "en", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies long")
    for slices in (4, 65_536):
        monkeypatch.setattr(mixing, "SLICES", slices)
        mixed = mixing.mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 1.0}}, total=9000, epochs=4)
        assert mixed.columns == ["doc_id", "text", "lang", "copies"]
        drawn = {r.lang: (r.n, r.low, r.high) for r in mixed.groupBy("lang").agg(
            F.sum(F.size(F.split("text", " ")) * F.col("copies")).alias("n"), F.min("copies").alias("low"), F.max("copies").alias("high")).collect()}
        held = sum(len(t.split()) for _, t, lang, _ in rows if t and lang is None)
        assert drawn[None] == (4 * held, 4, 4)
        assert 9000 - 4 * held <= drawn["en"][0] <= 9000 - 4 * held + 7 and drawn["en"][2] == 1
    again = mixing.mix(docs, {"lang": F.col("lang")}, {}, total=9000, epochs=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0
